"""Booking model trained on past searches and tested on later ones.

Every feature was known at the time of the search, and every row is used. A
count enters by its logarithm and the time since the last search or booking as
``1 / (1 + days)``, which is 0 for a user without one. The saved pipeline holds
these steps, so it scores rows of ``point_in_time_features`` as they are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.plans.moments import point_in_time_features
from stayfunnel.plans.propensity import LR_PARAMS, auc_or_null, save_model
from stayfunnel.session import fresh_dir
from stayfunnel.tables import Tables, write_table

DEFAULT_CUTOFF = "2025-10-01"

NUMBERS = {
    "searches_log": "ln(1 + prior_searches)",
    "bookings_log": "ln(1 + prior_bookings)",
    "city_searches_log": "ln(1 + prior_city_searches)",
    "search_recency": "coalesce(1 / (1 + days_since_search), 0)",
    "booking_recency": "coalesce(1 / (1 + days_since_booking), 0)",
    "is_gold": "int(loyalty_bucket = 'Gold')",
    "is_silver": "int(loyalty_bucket = 'Silver')",
    "is_bronze": "int(loyalty_bucket = 'Bronze')",
    "lead_days": "coalesce(lead, 0)",
    "lead_unknown": "int(lead IS NULL)",
}


def train_forward(rows: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[PipelineModel, DataFrame]:
    """Fit on rows before ``cutoff``; the model and one row with the size and AUC of both parts.

    ``rows`` should be a stored table: every solver iteration reads it when it does not fit in memory.
    """
    label = rows.withColumn("label", F.col("booked").cast("double"))
    is_past = F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")
    past = label.where(is_past).persist(StorageLevel.MEMORY_AND_DISK)
    columns = ", ".join(f"double({expression}) AS {name}" for name, expression in NUMBERS.items())
    model = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=list(NUMBERS), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", **LR_PARAMS),
    ]).fit(past)
    past.unpersist()
    sizes = label.agg(F.count_if(is_past).alias("n_train"), F.count_if(~is_past).alias("n_test"),
                      F.count_if(is_past & (F.col("booked") == 1)).alias("booked_train"),
                      F.count_if(~is_past & (F.col("booked") == 1)).alias("booked_test")).first()
    auc = auc_or_null(model.transform(label.where(~is_past)), "probability",
                      positives=sizes["booked_test"], total=sizes["n_test"])
    metric = rows.sparkSession.createDataFrame(
        [(*sizes, auc)], "n_train long, n_test long, booked_train long, booked_test long, auc_score double")
    return model, metric


def train_forward_propensity_job(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF,
                                 output: str | None = None) -> DataFrame:
    """Store the features and the fitted model; return the sizes and the test AUC."""
    out = output or fresh_dir(spark, "forward_propensity")
    t = Tables(spark, folder)
    rows = write_table(point_in_time_features(t.search_log, t.booking_log), f"{out}/features")
    model, metric = train_forward(rows, cutoff)
    save_model(model, f"{out}/model")
    return metric
