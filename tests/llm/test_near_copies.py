"""Near-copy classes against brute-force shingle overlap."""

from collections import Counter
from pathlib import Path

import numpy as np

from stayfunnel.llm import near_copies as nc


def overlap(a, b):
    grams = lambda t: Counter(tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4)))
    x, y = grams(a), grams(b)
    return sum((x & y).values()) / sum((x | y).values())


def edited(rng, text, edits):
    words = text.split()
    for i in rng.integers(0, len(words), edits):
        words[i] = f"new{i}"
    return " ".join(words)


def test_classes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 3000, n))
    texts = [text(300) for _ in range(30)]
    texts += [edited(rng, texts[i % 10], int(e)) for i, e in enumerate(rng.choice([1, 3, 5, 40], 40))]
    texts += [texts[0]] * 20 + ["", None, "one two", "one two", "one  two", "w " * 200, "w " * 205, texts[3] + " " + texts[4]]
    n = len(texts)
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or overlap(texts[i] or "", texts[j] or "") >= 0.8 and (texts[i] or "") and (texts[j] or ""):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, i, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, near_class long, _node int, root int")
    rows = nc.near_copy_classes(docs).select("doc_id", "near_class").collect()
    assert len(rows) == n
    name = {}
    for r in sorted(rows):
        name.setdefault(r.near_class, r.doc_id)
    assert [name[r.near_class] for r in sorted(rows)] == group
    kept = nc.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert nc.keep_one_of_each(docs.limit(0)).count() == 0


def test_chain_becomes_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in nc.connected(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_few_links_make_few_files(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 0)] * 9, "a long, b long")
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    old = {n: spark.conf.get(n) for n in names}
    stored = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(stored.rglob("part-*"))
    try:
        for name, value in zip(names, ("40", "false")):
            spark.conf.set(name, value)
        got = sorted(tuple(r) for r in nc.connected(links).select("node", "root").collect())
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert got == [(i, 0) for i in range(61)]
    assert 0 < len(set(stored.rglob("part-*")) - before) < 40  # all rounds together; one round has 40 partitions


def test_order_counts():
    a = " ".join(map(str, range(200)))
    b = " ".join(map(str, [*range(100, 200), *range(100)]))
    assert nc.aligned_similarity(a, a) == 1 and overlap(a, b) > 0.9 and nc.aligned_similarity(a, b) < 0.8


def test_near_copies_within_a_family_of_similar_texts(spark):
    rng = np.random.default_rng(5)
    frame = [f"frame{i}" for i in range(600)]

    def changed(words, blocks, name):
        words = list(words)
        for i in rng.choice(len(words) // 5, blocks, replace=False):
            words[5 * i] = f"{name}x{i}"
        return words

    firsts = [changed(frame, 9, f"t{i}") for i in range(120)]
    texts = [" ".join(w) for w in firsts] + [" ".join(changed(w, 12, f"u{i}")) for i, w in enumerate(firsts)]
    assert overlap(texts[0], texts[120]) > 0.8 > overlap(texts[0], texts[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    near = {r.doc_id: r.near_class for r in nc.near_copy_classes(docs).collect()}
    assert sum(near[i] != near[i + 120] for i in range(120)) == 0


def test_sketches_rule_out_pairs_but_no_link(spark):
    rng = np.random.default_rng(6)
    frame = " ".join(f"w{i}" for i in range(400))
    texts = [frame] + [edited(rng, frame, e) for e in range(1, 60) for _ in range(3)]
    hashes, sizes = nc.shingles(texts)
    sketches = nc.parity_sketches(hashes, sizes)
    table = spark.createDataFrame([(i, int(n), s.tolist()) for i, (n, s) in enumerate(zip(sizes, sketches))],
                                  "node long, size long, sketch array<long>")
    pairs = spark.createDataFrame([(i, j) for j in range(len(texts)) for i in range(0, j, 5)], "a long, b long")
    left = {tuple(r) for r in nc._possible(pairs, table, 0.8).collect()}
    similar = {(r.a, r.b) for r in pairs.collect() if nc.aligned_similarity(texts[r.a], texts[r.b]) >= 0.8}
    assert similar and similar <= left and len(left) < 1.5 * len(similar)
