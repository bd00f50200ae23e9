"""The booking model trained and applied on feature files handed over as CSV.

Teams that share no tables pass feature batches on as CSV files without a
header line. A file pattern picks the batches to train on and those to score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stayfunnel.plans.features import FEATURE_COLUMNS, period_features
from stayfunnel.plans.propensity import load_model, metrics_frame, save_model, score_batch, train_propensity
from stayfunnel.session import fresh_dir
from stayfunnel.sources.files import append_csv_batch, read_csv_table, write_metric
from stayfunnel.tables import Tables, write_table

#: Fields of a feature file, in their order: counts and flags, all others text.
_COUNTS = {"txn": T.IntegerType(), "searches": T.LongType(), "fav_city": T.IntegerType(), "city_search": T.LongType(),
           "pscore": T.IntegerType()}
FEATURE_FIELDS = T.StructType([T.StructField(name, _COUNTS.get(name, T.StringType())) for name in FEATURE_COLUMNS])
QUARTERS = {"q1": ("2025-01-01", "2025-04-01"), "q2": ("2025-04-01", "2025-07-01"),
            "q3": ("2025-07-01", "2025-10-01"), "q4": ("2025-10-01", "2026-01-01")}


def store_feature_files(spark: SparkSession, folder: str, files: str, periods=None) -> None:
    """Write the feature batch of each named period below ``files`` as ``features-<name>``, CSV without headers."""
    for name, (start, end) in (periods or QUARTERS).items():
        append_csv_batch(period_features(Tables(spark, folder), start, end), f"{files}/features-{name}", header=False)


def score_feature_files(spark: SparkSession, training: str, scoring: str, output: str) -> DataFrame:
    """Train on the files that match ``training``, then score those that match ``scoring``.

    Fields are taken by position, in the order of the session features. The
    model, with its category codes, the metric of its training and the AUC of
    the scored rows are saved under ``output``; scoring loads the saved model.
    """
    features = write_table(read_csv_table(spark, training, FEATURE_FIELDS, header=False), f"{output}/training_features")
    model, metrics = train_propensity(features)
    save_model(model, f"{output}/model")
    write_metric(metrics_frame(spark, metrics), f"{output}/metric")
    batch = write_table(read_csv_table(spark, scoring, FEATURE_FIELDS, header=False), f"{output}/scored_features")
    scored, auc = score_batch(load_model(f"{output}/model"), batch)
    write_metric(spark.createDataFrame([(auc,)], "auc_score double"), f"{output}/batch_auc")
    return scored.select("user_name", "session_key", "pscore", "probability", "prediction")


def score_feature_files_job(spark: SparkSession, folder: str, training: str | None = None, scoring: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Store the quarters' feature files, train on the first half of the year and score the second.

    With both patterns given, nothing is stored and the files they match are used.
    """
    out = output or fresh_dir(spark, "feature_files")
    if training is None or scoring is None:
        store_feature_files(spark, folder, f"{out}/files")
    return score_feature_files(spark, training or f"{out}/files/features-q[12]/*.csv",
                               scoring or f"{out}/files/features-q[34]/*.csv", out)
