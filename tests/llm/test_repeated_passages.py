"""Removed passages against a plain search for every string."""

import hashlib
from collections import Counter

import numpy as np
from hypothesis import given, settings, strategies as st

from stayfunnel.llm import repeated_passages as rp


def plain(texts, size):
    counts = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - size + 1):
            if counts[t[i:i + size]] > 1:
                gone[i:i + size] = True
        out.append(bytes(np.frombuffer(t, "uint8")[~gone]))
    return out


def corpus():
    rng = np.random.default_rng(2)
    text = lambda n: "".join(rng.choice(list("abcdé \n"), n))
    passage, license_line = text(130), text(70)
    texts = [text(900), text(50), None, "", text(59), text(60), "ab" * 300, "x" * 500, "x" * 61]
    texts += [text(int(a)) + passage + text(int(b)) for a, b in rng.integers(0, 400, (12, 2))]
    texts += [license_line + text(200) + license_line, license_line, texts[0], texts[0][:400] + "!" + texts[0][400:], texts[5], texts[1]]
    return texts


def test_matches_plain_search(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i if i % 5 else None, t, "r", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, removed string, n long")
    got = {r.n: r for r in rp.remove_repeats(docs, min_bytes=60).collect()}
    assert len(got) == len(texts)
    body = [(t or "").encode() for t in texts]
    for i, want in enumerate(plain(body, 60)):
        assert bytes(got[i].kept_bytes) == want, i
        assert sum(s.end - s.start for s in got[i].removed) == len(body[i]) - len(want)
    assert rp.remove_repeats(docs.limit(0)).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text("ab", min_size=40, max_size=90), min_size=2, max_size=6))
def test_column_sort_finds_equal_windows(texts):
    size, body = 40, [t.encode() for t in texts]
    owner, anchor, at, first, last = rp.find_anchors(body, size)
    contexts = [body[o][f:l + size] for o, f, l in zip(owner, first, last)]
    found = rp.repeated_windows(contexts, at - first, size)
    counts = Counter(t[i:i + size] for t in body for i in range(len(t) - size + 1))
    got = {(int(o), int(p) + int(c) - (size - rp.ANCHOR_BYTES)) for o, p, row in zip(owner, at, found) for c in np.flatnonzero(row)}
    assert got == {(o, i) for o, t in enumerate(body) for i in range(len(t) - size + 1) if counts[t[i:i + size]] > 1}


def test_short_words_make_a_passage_too(spark):
    rng = np.random.default_rng(6)
    words = lambda n: " ".join(f"{c}{i}" for c, i in zip(rng.choice(list("aбé漢"), n), rng.integers(0, 999, n)))
    passage, short, two = words(51), words(50), [words(30), words(30)]
    alone = [words(n) for n in (60, 40, 70, 50, 20, 80, 33, 45, 90, 61)]
    texts = [f"{alone[0]} {passage}. {alone[1]}", f"\u00a0 {alone[2]}\n({passage.replace(' ', '  ')}, {alone[3]}", f"{alone[4]} {short} {alone[5]}",
             f"{alone[6]} {short} {alone[7]}", f"{alone[8]} {two[0]} {two[1]}", f"{two[1]} {alone[9]} {two[0]}", passage, "", None, "- " * 150, "| " * 150]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in rp.remove_repeats(docs, min_words=51).collect()}
    assert got == {**{i: t or "" for i, t in enumerate(texts)}, 0: f"{alone[0]}  {alone[1]}",
                   1: f"\u00a0 {alone[2]}\n {alone[3]}", 6: ""}
    kept = {r.doc_id: r.kept_text for r in rp.remove_repeats(docs).collect()}
    assert kept[0] == texts[0]


def test_job_returns_the_text_that_is_left(spark, scratch):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = words("shared", 60)
    texts = [f"{words('a', 30)} {passage}", f"{passage} {words('b', 30)}", words("c", 90), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/passages/documents.parquet")
    got = {r.doc_id: r for r in rp.repeated_passages_job(spark, f"{scratch}/passages").collect()}
    assert [got[i].text for i in range(4)] == [words("a", 30) + " ", " " + words("b", 30), texts[2], ""]
    assert all(r.n_bytes - r.n_removed == len(r.text) and r.kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in got.values())
