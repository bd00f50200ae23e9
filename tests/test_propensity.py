"""Propensity model: metrics, saved codes, reload, per-segment AUC and the end-to-end run."""

import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from stayfunnel.plans import propensity
from stayfunnel.plans.features import features_from_folder
from stayfunnel.tables import write_table


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("propensity"))
    metric = propensity.train_booking_propensity_job(spark, data_dir("sf0.01"), output=out).first()
    return out, metric


def test_train_metrics_are_consistent(trained):
    _, m = trained
    assert m.n_train + m.n_test == m.n_rows - m.n_dropped
    share = m.n_test / (m.n_train + m.n_test)
    assert abs(share - 0.2) <= 0.01 + 0.02  # small sample: a few thousand rows
    assert 0.9 <= m.auc_score <= 1.0
    assert 0.0 <= m.auc_hard <= 1.0


def test_metric_table_and_model_are_stored(spark, trained):
    out, m = trained
    stored = spark.read.csv(f"{out}/metric", header=True, inferSchema=True).first()
    assert stored.n_rows == m.n_rows and stored.n_test == m.n_test
    model = propensity.load_model(f"{out}/model")
    assert len(model.stages) == 3  # category indexer, assembler, classifier


def test_reloaded_model_scores_identically_and_keeps_codes(spark, trained):
    out, _ = trained
    model = propensity.load_model(f"{out}/model")
    features = spark.read.parquet(f"{out}/session_features")
    a, auc_a = propensity.score_batch(model, features)
    b, auc_b = propensity.score_batch(propensity.load_model(f"{out}/model"), features)
    assert a.exceptAll(b).count() == 0 and auc_a == auc_b
    assert a.where("probability < 0 OR probability > 1").count() == 0
    assert a.where("(probability > 0.5) != (prediction = 1.0)").count() == 0
    # a batch with shifted category frequencies keeps the stored codes
    shifted = features.unionByName(features.where("asp_bucket = '>5000'")) \
                      .unionByName(features.where("asp_bucket = '>5000'"))
    idx = model.stages[0]
    recoded = idx.transform(shifted).select("asp_bucket", "asp_bucket_n").distinct()
    labels = {v: float(i) for i, v in enumerate(idx.labelsArray[1])}
    for row in recoded.collect():
        assert labels[row.asp_bucket] == row.asp_bucket_n


def test_scoring_skips_unseen_categories(spark, trained):
    out, _ = trained
    model = propensity.load_model(f"{out}/model")
    features = spark.read.parquet(f"{out}/session_features").limit(50)
    unseen = features.withColumn("city_type", F.lit("Unheard"))
    scored, _ = propensity.score_batch(model, unseen)
    assert scored.count() == 0


def test_leak_free_counts_equal_default(spark, trained):
    _, m = trained
    lf = propensity.train_leak_free_propensity_job(spark, data_dir("sf0.01")).first()
    assert (lf.n_rows, lf.n_dropped, lf.n_train, lf.n_test) == (m.n_rows, m.n_dropped, m.n_train, m.n_test)
    for v in (lf.auc_hard, lf.auc_score):
        assert v is None or 0.0 <= v <= 1.0


def test_grouped_auc_matches_pairwise_count(spark):
    rows = [("a", 0.1, 0), ("a", 0.4, 1), ("a", 0.35, 0), ("a", 0.8, 1), ("a", 0.4, 0),
            ("b", 0.2, 1), ("b", 0.2, 0), ("b", 0.9, 0), ("c", 0.5, 1), ("c", 0.7, 1)]
    df = spark.createDataFrame(rows, "g string, probability double, pscore int")
    got = {r.g: r.auc_score for r in propensity.grouped_auc(df, ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "p", "y"])
    for g, grp in pdf.groupby("g"):
        pos, neg = grp[grp.y == 1].p, grp[grp.y == 0].p
        if len(pos) == 0 or len(neg) == 0:
            assert got[g] is None
            continue
        pairs = [1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)]
        assert got[g] == pytest.approx(sum(pairs) / len(pairs))


def test_propensity_by_segment_counts_are_exact(spark, trained):
    out, _ = trained
    model = propensity.load_model(f"{out}/model")
    features = spark.read.parquet(f"{out}/session_features")
    scored, _ = propensity.score_batch(model, features)
    seg = propensity.propensity_by_segment(scored).toPandas()
    expected = scored.groupBy("loyalty_bucket", "activity").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("pscore").alias("booked")).toPandas()
    m = seg.merge(expected, on=["loyalty_bucket", "activity"], suffixes=("", "_x"))
    assert len(m) == len(seg) == len(expected)
    assert (m.rows == m.rows_x).all() and (m.booked == m.booked_x).all()
    assert m.mean_probability.between(0, 1).all()
    assert m.auc_score.dropna().between(0, 1).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_pass_codes_equal_chained_indexers(spark, scale):
    features = features_from_folder(spark, data_dir(scale))
    codes = propensity.category_codes(features).toPandas()
    chained = propensity.fit_chained_indexers(features)
    for col, stage in zip(propensity.CATEGORY_COLUMNS, chained.stages):
        mine = codes[codes.column_name == col].sort_values("code").value.tolist()
        assert mine == list(stage.labelsArray[0])
    one_pass = propensity.fit_encoder(features)
    a = one_pass.transform(features)
    b = chained.transform(features)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_features_table_written_equals_query(spark, tmp_path):
    folder = data_dir("sf0.01")
    stored = write_table(features_from_folder(spark, folder), str(tmp_path / "f"))
    assert stored.exceptAll(features_from_folder(spark, folder)).count() == 0


def _planted(spark, n=4000, all_unbooked=False):
    # made-up feature rows for the test: a session books exactly when it has 3 searches
    bands = ["0", "1", "2-5", "6-10", "11-30", "31-60", ">60"]
    rows = []
    for i in range(n):
        searches = 1 + i % 3
        booked = 0 if all_unbooked else int(searches == 3)
        rows.append((f"u{i % 97}", f"s{i}", bands[i % len(bands)], "NA" if not booked else "Leisure",
                     "NA" if not booked else "0-1000", "New", booked, searches, 0, 1, "Not_Available",
                     booked))
    schema = ("user_name string, session_key string, ap_bucket string, city_type string, asp_bucket string, "
              "loyalty_bucket string, txn int, searches bigint, fav_city int, city_search bigint, "
              "activity string, pscore int")
    return spark.createDataFrame(rows, schema)


def test_encoded_features_can_be_stored(spark, tmp_path):
    # the columns have different numbers of categories
    coded = propensity.encoded_features(_planted(spark, n=70))
    stored = write_table(coded, str(tmp_path / "encoded"))
    assert stored.count() == 70 and stored.exceptAll(coded).count() == 0
    assert stored.schema["city_type_n"].metadata["ml_attr"]["vals"] == ["NA", "Leisure"]


def test_leak_free_model_recovers_a_planted_signal(spark):
    model, metrics = propensity.train_propensity(_planted(spark), propensity.LEAK_FREE_FEATURES)
    assert metrics["n_dropped"] == 0
    assert metrics["auc_score"] > 0.95


def test_scoring_with_a_saved_model_stores_the_auc(spark, scratch):
    folder = data_dir("sf0.001")
    propensity.train_booking_propensity_job(spark, folder, f"{scratch}/trained")
    scored = propensity.score_booking_propensity_job(spark, folder, f"{scratch}/trained/model", f"{scratch}/scored")
    assert scored.count() > 0
    assert 0 <= spark.read.parquet(f"{scratch}/scored/batch_auc").first().auc_score <= 1
    segments = propensity.propensity_by_segment_job(spark, folder, f"{scratch}/trained/model", f"{scratch}/segments")
    assert segments.agg({"rows": "sum"}).first()[0] == scored.count()


def test_first_scoring_builds_the_features_once(spark, monkeypatch, tmp_path):
    built = []

    def build(spark, folder):
        built.append(folder)
        return _planted(spark, n=700)
    monkeypatch.setattr(propensity, "features_from_folder", build)
    folder = str(tmp_path)  # no model is stored for it yet
    first = propensity.score_booking_propensity_job(spark, folder, output=f"{folder}/scored")
    assert first.count() == 700 and built == [folder]
    again = propensity.score_booking_propensity_job(spark, folder, output=f"{folder}/again")
    assert again.exceptAll(first).count() == 0 and built == [folder] * 2
