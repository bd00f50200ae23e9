"""One model over stored feature batches, and a saved model on later months."""

import math

from conftest import data_dir
from stayfunnel.plans.batches import monthly_batch_scoring_job, train_on_batches, train_on_feature_batches_job
from stayfunnel.plans.propensity import load_model


def test_training_on_two_stored_batches(spark, scratch):
    rows = {r["batch"]: r for r in train_on_feature_batches_job(spark, data_dir("sf0.001"), output=scratch).collect()}
    assert sorted(rows) == [1, 2]
    for number, start in ((1, "2025-01-01"), (2, "2025-07-01")):
        r = rows[number]
        assert r["n_rows"] == spark.read.parquet(f"{scratch}/features-{start}").count()
        n = r["n_train"] + r["n_test"]
        assert n == r["n_rows"] - r["n_dropped"]
        assert abs(r["n_test"] - 0.2 * n) <= 3 * math.sqrt(n)
        assert r["auc_score"] is None or 0 <= r["auc_score"] <= 1
    swapped = {r["batch"]: r for r in train_on_batches(
        spark, [f"{scratch}/features-2025-07-01", f"{scratch}/features-2025-01-01"], f"{scratch}/swapped").collect()}
    for a, b in ((1, 2), (2, 1)):
        assert (swapped[a]["n_rows"], swapped[a]["n_dropped"]) == (rows[b]["n_rows"], rows[b]["n_dropped"])


def test_months_scored_by_a_saved_model(spark, scratch):
    folder = data_dir("sf0.001")
    rows = monthly_batch_scoring_job(spark, folder, output=scratch).orderBy("month").collect()
    assert [r["month"].month for r in rows] == [7, 8, 9, 10, 11, 12]
    for r in rows:
        features = spark.read.parquet(f"{scratch}/features-{r['month']}")
        scored = load_model(f"{scratch}/model").transform(features).toPandas()
        assert (r["n_rows"], r["n_dropped"]) == (features.count(), features.count() - len(scored))
        assert r["booked"] == scored.pscore.sum()
        chance = scored.probability.map(lambda v: v[1])
        wins = [(p > q) + 0.5 * (p == q) for p in chance[scored.pscore == 1] for q in chance[scored.pscore == 0]]
        assert r["auc_score"] is None if not wins else abs(r["auc_score"] - sum(wins) / len(wins)) < 1e-9
    alone = monthly_batch_scoring_job(spark, folder, f"{scratch}/model", "2025-12-01").collect()
    assert alone == rows[-1:]
