"""Vector search against brute force, quality votes on held-out texts."""

import numpy as np
from pyspark.sql import functions as F

from stayfunnel.llm import quality_votes, vector_search


def brute_force(rows, k=5):
    good = {i: np.array(v, "float64") for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 24}
    out = {}
    for q in (i for i in good if i % 10 == 0):
        score = {i: float(good[q] @ v / np.linalg.norm(good[q]) / np.linalg.norm(v)) for i, v in good.items() if i != q}
        out[q] = sorted(score, key=lambda i: (-round(score[i], 12), i))[:k], score
    return out


def test_search_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(24).round(3).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(40)] + [(3000, rows[7][1]), (3010, [0.0] * 24), (3020, None),
             (3030, [None] + [1.0] * 23), (3040, [float("nan")] * 24), (None, [1.0] * 24), (3050, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in vector_search.nearest_vectors(df, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = r
    want = brute_force(rows)
    assert set(got) == set(want)
    hits = 0
    for q, (near, score) in want.items():
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
        found = [got[q][i].vec_id for i in range(1, 6)]
        assert found == sorted(found, key=lambda i: (-round(score[i], 12), i)) and len(set(found)) == 5
        assert all(abs(got[q][i].score - score[got[q][i].vec_id]) < 1e-12 for i in got[q])
        hits += len(set(found) & set(near))
    assert hits >= 0.9 * 5 * len(want)
    assert [got[3000][i].vec_id for i in range(1, 6)] == [7, 2000, 2001, 2002, 2003]


def test_ties_go_to_the_smallest_ids(spark):
    rows = [(i, [float(i == j) for j in range(32)]) for i in range(32)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(df, F.col("vec_id") % 10 == 0, probes=64).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {
        (q, n, i) for q in (0, 10, 20, 30) for n, i in enumerate([i for i in range(32) if i != q][:5], 1)}


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.2, 0.9]), (50, [1.0, 0.5])], "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0, tables=8, probes=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 50), (0, 1), (50, 0), (50, 1)]
    assert vector_search.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_votes_separate_held_out_texts(spark):
    # made-up good and bad texts
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("aeioubcdfgst"), 5)) for _ in range(400)]
    text = lambda bad: " ".join(w.upper() + "!!" if bad else w for w in rng.choice(words, 60))
    rows = [(i, text(i % 3 == 0), int(i % 3 != 0)) for i in range(300)] + [(300, None, None), (301, "", 1), (None, "x", 0), (5, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.where("doc_id < 200 or doc_id is null").select("doc_id", F.col("score").alias("quality"))
    got = quality_votes.score_quality(docs, quality_votes.fit_quality_votes(docs, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.7) == (r.doc_id % 3 != 0) for r in got if r.doc_id is not None and 200 <= r.doc_id < 300]
    assert np.mean(held) > 0.95
    none = quality_votes.fit_quality_votes(docs, labels.limit(0))
    assert {r.score for r in quality_votes.score_quality(docs, none).collect()} == {0.5}
    assert quality_votes.score_quality(docs.limit(0), none).count() == 0
