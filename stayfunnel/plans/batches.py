"""Models over several feature batches, each built from the logs of one period.

A batch sees only the searches and bookings whose time lies in its period, as
if the period had been scored on its own. Batches are stored tables, so
training and scoring never rebuild them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.functions import month_start
from stayfunnel.operators.sampling import DEFAULT_SEED, assign_split
from stayfunnel.plans.features import HALF_YEAR_EDGES, period_features, union_feature_batches
from stayfunnel.plans.propensity import (
    DEFAULT_FEATURES, grouped_auc, load_model, metrics_frame, save_model, train_propensity,
)
from stayfunnel.session import fresh_dir
from stayfunnel.sources.files import write_metric
from stayfunnel.tables import Tables, write_table

SCORED_FROM = "2025-07-01"


def _with_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability", vector_to_array("probability")[1])


def train_on_batches(spark: SparkSession, paths: list[str], output: str, feature_cols=DEFAULT_FEATURES,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Train one model on stored feature batches; one row per batch, numbered from 1 in the order given.

    Saves the model with its category codes and the metric of all batches together.
    """
    features = union_feature_batches([spark.read.parquet(path).withColumn("batch", F.lit(number))
                                      for number, path in enumerate(paths, start=1)])
    model, metrics = train_propensity(features, feature_cols, seed=seed)
    save_model(model, f"{output}/model")
    write_metric(metrics_frame(spark, metrics), f"{output}/metric")

    scored = assign_split(_with_probability(model.transform(features)), "session_key", seed)
    is_test = F.col("part") == "test"
    rows = features.groupBy("batch").agg(F.count(F.lit(1)).alias("n_rows"))
    parts = scored.groupBy("batch").agg(F.count_if(~is_test).alias("n_train"), F.count_if(is_test).alias("n_test"))
    none = F.lit(0).cast("long")
    return (rows.join(parts, "batch", "left").join(grouped_auc(scored.where(is_test), ["batch"]), "batch", "left")
            .select("batch", "n_rows",
                    (F.col("n_rows") - F.coalesce("n_train", none) - F.coalesce("n_test", none)).alias("n_dropped"),
                    F.coalesce("n_train", none).alias("n_train"), F.coalesce("n_test", none).alias("n_test"),
                    "auc_score"))


def score_months(spark: SparkSession, features: DataFrame, model_path: str) -> DataFrame:
    """How a saved model ranks each ``month`` of a feature table; nothing is fitted."""
    scored = _with_probability(load_model(model_path).transform(features))
    rows = features.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"))
    results = scored.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("pscore").cast("long").alias("booked"),
                                          F.avg("probability").alias("mean_probability"))
    hard = grouped_auc(scored, ["month"], score="prediction").withColumnRenamed("auc_score", "auc_hard")
    none = F.lit(0).cast("long")
    return (reduce(lambda a, b: a.join(b, "month", "left"), [rows, results, hard, grouped_auc(scored, ["month"])])
            .select("month", "n_rows", (F.col("n_rows") - F.coalesce("n", none)).alias("n_dropped"),
                    F.coalesce("booked", none).alias("booked"), "mean_probability", "auc_hard", "auc_score"))


def train_on_feature_batches_job(spark: SparkSession, folder: str, edges=HALF_YEAR_EDGES,
                                 output: str | None = None) -> DataFrame:
    """Store a feature batch per period between ``edges`` and train on all of them."""
    out = output or fresh_dir(spark, "feature_batches")
    paths = []
    for start, end in zip(edges[:-1], edges[1:]):
        paths.append(f"{out}/features-{start}")
        write_table(period_features(Tables(spark, folder), start, end), paths[-1])
    return train_on_batches(spark, paths, out)


def monthly_batch_scoring_job(spark: SparkSession, folder: str, model_path: str | None = None,
                              first_month: str = SCORED_FROM, output: str | None = None) -> DataFrame:
    """Score each month's batch from ``first_month`` on by a saved model.

    Without ``model_path`` a model is trained on everything before
    ``first_month`` and saved first.
    """
    out = output or fresh_dir(spark, "monthly_scores")
    t = Tables(spark, folder)
    if model_path is None:
        model_path = f"{out}/model"
        features = write_table(period_features(t, None, first_month), f"{out}/training_features")
        save_model(train_propensity(features)[0], model_path)
    months = [r["month"] for r in t.search_log.select(month_start("ts").alias("month")).distinct()
              .where(F.col("month") >= F.lit(first_month).cast("date")).orderBy("month").collect()]
    batches = []
    for month in months:
        following = (month + dt.timedelta(days=31)).replace(day=1)
        batches.append(write_table(period_features(t, month.isoformat(), following.isoformat()),
                                   f"{out}/features-{month}").withColumn("month", F.lit(month)))
    if not batches:
        batches = [period_features(t, first_month, first_month).withColumn("month", F.lit(None).cast("date"))]
    return score_months(spark, union_feature_batches(batches), model_path)
