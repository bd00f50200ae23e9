"""Suffix-tree scores against plain word counts and a plain tree."""

import math
import re
from collections import Counter

import numpy as np

from stayfunnel.llm import suffix_tree_lm as lm

TEXTS = ["The cat sat on the mat.", "the CAT sat\ton É the hat", "", None, "dog " * 50, "the cat ☃ sat x\x1cy", "the cat sat on the mat."]


def plain_tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words] + [""]


def test_base_scores_match_plain_counts(spark):
    rows = [(i, t, "n") for i, t in enumerate(TEXTS)] + [(None, "unseen words", "n"), (1, TEXTS[1], "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    training = docs.where("doc_id < 5")
    counts = Counter(w for i, t, _ in rows if i is not None and i < 5 for w in plain_tokens(t))
    total = sum(counts.values())
    score = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in plain_tokens(t))
    got = sorted(lm.score_texts(docs, training).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    want = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    assert len(got) == len(rows)
    for r, (i, t, _) in zip(got, want):
        assert r.doc_id == i and r.train_tokens == total and r.n_tokens == len(plain_tokens(t))
        assert r.n_known == sum(w in counts for w in plain_tokens(t))
        assert abs(r.base_score - score(t)) < 1e-9 and r.score < 0
    assert lm.score_texts(docs.limit(0), docs.limit(0)).count() == 0
    assert lm.score_texts(docs.limit(1), docs.limit(0)).first().n_known == 0


def test_tree_gives_distributions():
    rows, counts = np.unique(lm.symbols([lm.tokens(t) for t in TEXTS]), return_counts=True)
    tree = lm.SuffixTree()
    for length in range(lm.DEPTH + 1):
        short, at = np.unique(lm.shorten(rows, length), return_inverse=True)
        tree.grow(short, np.bincount(at, counts), min_gain=0.5)
    assert len(tree.levels[2][0]) > 1
    for context in np.unique(rows >> np.uint64(8))[::9]:
        every = (context << np.uint64(8)) | np.arange(256, dtype="uint64")
        assert abs(np.exp(tree.log_probability(every)).sum() - 1) < 1e-9


def test_familiar_text_scores_higher(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat"), (2, "tqe czt sxt oq twe mvt")], "doc_id int, text string")
    training = spark.createDataFrame([("the cat sat on the mat " * 30,)] * 20, "text string")
    good, bad = lm.score_texts(docs, training).orderBy("doc_id").collect()
    assert good.score > bad.score + 5
