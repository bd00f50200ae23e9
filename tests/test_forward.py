"""The forward model uses every row, saves all its steps and ranks later searches."""

from conftest import data_dir
from stayfunnel.plans.forward import train_forward, train_forward_propensity_job
from stayfunnel.plans.propensity import auc_or_null, load_model


def test_forward_model(spark, scratch):
    metric = train_forward_propensity_job(spark, data_dir("sf0.01"), output=scratch).first()
    rows = spark.read.parquet(f"{scratch}/features")
    assert metric["n_train"] + metric["n_test"] == rows.count()
    assert metric["booked_train"] + metric["booked_test"] == rows.where("booked = 1").count()
    assert 0.55 <= metric["auc_score"] <= 0.9
    later = rows.where("ts >= '2025-10-01'").selectExpr("*", "double(booked) AS label")
    assert abs(auc_or_null(load_model(f"{scratch}/model").transform(later), "probability") - metric["auc_score"]) < 1e-9


def test_one_class_of_later_searches_has_no_auc(spark, scratch):
    train_forward_propensity_job(spark, data_dir("sf0.001"), output=scratch)
    rows = spark.read.parquet(f"{scratch}/features").where("ts < '2025-10-01' OR booked = 0")
    metric = train_forward(rows)[1].first()
    assert metric["booked_test"] == 0 and metric["auc_score"] is None
