"""Booking-propensity model on the session feature table.

Encoding: the five categorical features are coded by frequency (most
frequent value 0; ties by text), each column counted on the rows that the
earlier columns keep, as chained ``StringIndexer`` fits would do -- but in
one aggregate instead of one pass per column. Rows with a NULL (or, when
scoring, an unseen) category are skipped. The fitted indexer is saved
inside the model, so scoring reuses the training codes.

Training: the coded rows are split 80/20 by a hash of the session key
(repeatable whatever the partitioning, rows of a session kept together) and
a binomial elastic-net logistic regression is fitted on the training part.
The default feature list contains ``asp_bucket`` and ``city_type``, which
are only known for booked sessions and so leak the label; the leak-free
list uses search counts and the lead band only.

Evaluation reports two areas under the ROC curve on the test part:
``auc_hard`` from the 0/1 predictions (equal to the mean of the true-
positive and true-negative rates) and ``auc_score`` from the probability.
Both are NULL when the test part has a single class.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.operators.sampling import DEFAULT_SEED, assign_split
from stayfunnel.plans.features import features_from_folder
from stayfunnel.tables import is_stored, write_table
from stayfunnel.session import fresh_dir, job_dir
from stayfunnel.sources.files import write_metric

CATEGORY_COLUMNS = ["ap_bucket", "asp_bucket", "city_type", "loyalty_bucket", "activity"]
DEFAULT_FEATURES = ["searches", "city_search", "ap_bucket_n", "asp_bucket_n", "city_type_n"]
LEAK_FREE_FEATURES = ["searches", "city_search", "ap_bucket_n"]
ENCODED_COLUMNS = ["pscore", "searches", "fav_city", "city_search"] + [f"{c}_n" for c in CATEGORY_COLUMNS]
METRIC_COLUMNS = ["n_rows", "n_dropped", "n_train", "n_test", "auc_hard", "auc_score"]

# Rows per partition of the cached training data: each solver iteration runs
# one task per partition, so tiny inputs use few partitions and large inputs
# use the whole cluster.
ROWS_PER_TRAINING_PARTITION = 200_000

# Model settings: at most 100 iterations, regularisation 0.02, elastic-net mixing 0.8.
LR_PARAMS = {"maxIter": 100, "regParam": 0.02, "elasticNetParam": 0.8, "family": "binomial"}


def category_indexers(columns=CATEGORY_COLUMNS) -> list[StringIndexer]:
    return [StringIndexer(inputCol=c, outputCol=f"{c}_n", handleInvalid="skip",
                          stringOrderType="frequencyDesc") for c in columns]


def fit_encoder(features: DataFrame, columns=CATEGORY_COLUMNS) -> PipelineModel:
    """Frequency codes of the category columns, as chained indexers would assign them.

    Chained ``StringIndexer`` fits would read the table once per column;
    :func:`category_codes` computes the same codes (each column counted on
    the rows the earlier columns keep) in one aggregate, and the fitted
    indexer is built from those labels. Rows with a NULL or unseen category
    are skipped when it transforms.
    """
    codes = category_codes(features, columns).collect()
    labels = {c: [] for c in columns}
    for row in sorted(codes, key=lambda r: (r["column_name"], r["code"])):
        labels[row["column_name"]].append(row["value"])
    model = StringIndexerModel.from_arrays_of_labels(
        [labels[c] for c in columns], inputCols=list(columns), outputCols=[f"{c}_n" for c in columns],
        handleInvalid="skip")
    return PipelineModel(stages=[model])


def fit_chained_indexers(features: DataFrame, columns=CATEGORY_COLUMNS) -> PipelineModel:
    """The same codes from chained ``StringIndexer`` fits (one pass per column)."""
    return Pipeline(stages=category_indexers(columns)).fit(features)


def category_codes(features: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, rows, code) exactly as the chained indexers assign them.

    Column k is counted on the rows where columns 0..k-1 are non-NULL. One
    pass unpivots those cells; the ranking then runs over the few aggregated
    (column, value) rows.
    """
    cells = []
    alive = F.lit(True)
    for c in columns:
        cells.append(F.when(alive & F.col(c).isNotNull(),
                            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))))
        alive = alive & F.col(c).isNotNull()
    counts = (features.select(F.explode(F.array(*cells)).alias("cell"))
              .where(F.col("cell").isNotNull()).select("cell.*")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("double"))


def encoded_features(features: DataFrame, encoder: PipelineModel | None = None) -> DataFrame:
    """Model-ready rows: counts, the favourite flag and the five category codes."""
    encoder = encoder or fit_encoder(features)
    coded = encoder.transform(features)
    for stage in encoder.stages:
        # an indexer of several columns pads the shorter label lists with NULLs, and no file takes NULLs in column metadata
        for name, labels in zip(stage.getOutputCols(), stage.labelsArray):
            values = [v for v in labels if v is not None]
            coded = coded.withMetadata(name, {"ml_attr": {"name": name, "type": "nominal", "vals": values}})
    return coded.select(*ENCODED_COLUMNS)


def auc_or_null(predictions: DataFrame, score_col: str, label_col: str = "label",
                positives: int | None = None, total: int | None = None) -> float | None:
    """Area under ROC of ``score_col``; None when the rows hold a single class."""
    if positives is None or total is None:
        row = predictions.agg(F.count(F.lit(1)).alias("n"), F.sum(label_col).alias("p")).first()
        total, positives = row["n"], row["p"] or 0
    if total == 0 or positives in (0, total):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(predictions))


def booked_label(df: DataFrame, mode: str = "identity") -> DataFrame:
    """Add the double ``label``: ``pscore`` itself, or (``mode="frequency"``) its
    frequency index, where 0.0 is the more common class, so 1.0 means "rarer"
    and flips meaning when bookings are the majority."""
    if mode == "identity":
        return df.withColumn("label", F.col("pscore").cast("double"))
    indexer = StringIndexer(inputCol="pscore", outputCol="label", stringOrderType="frequencyDesc")
    return indexer.fit(df).transform(df)


def train_propensity(features: DataFrame, feature_cols=DEFAULT_FEATURES, seed: int = DEFAULT_SEED,
                     test_share: float = 0.2, key: str = "session_key",
                     lr_params: dict | None = None, label_mode: str = "identity") -> tuple[PipelineModel, dict]:
    """Encode, split, fit and evaluate; returns the full fitted pipeline and metrics.

    ``features`` should be a stored table (or checkpointed): it is read by
    the encoder fit, the counts and every solver iteration.
    """
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    n_rows = features.count()
    encoder = fit_encoder(features)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    coded = assign_split(assembler.transform(encoder.transform(features)), key, seed, test_share)
    coded = booked_label(coded, label_mode)
    spark = features.sparkSession
    wanted = max(1, math.ceil(n_rows / ROWS_PER_TRAINING_PARTITION))
    if wanted < coded.rdd.getNumPartitions():
        coded = coded.coalesce(wanted)
    coded = coded.persist(StorageLevel.MEMORY_AND_DISK)
    parts = {r["part"]: (r["n"], r["p"] or 0)
             for r in coded.groupBy("part").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("label").alias("p")).collect()}
    n_train, _ = parts.get("train", (0, 0))
    n_test, test_pos = parts.get("test", (0, 0))
    lr = LogisticRegression(featuresCol="features", labelCol="label", **(lr_params or LR_PARAMS))
    lr_model = lr.fit(coded.where(F.col("part") == "train"))
    test = lr_model.transform(coded.where(F.col("part") == "test"))
    metrics = {
        "n_rows": n_rows,
        "n_dropped": n_rows - n_train - n_test,
        "n_train": n_train,
        "n_test": n_test,
        "auc_hard": auc_or_null(test, "prediction", positives=test_pos, total=n_test),
        "auc_score": auc_or_null(test, "probability", positives=test_pos, total=n_test),
    }
    coded.unpersist()
    features.unpersist()
    model = PipelineModel(stages=list(encoder.stages) + [assembler, lr_model])
    return model, metrics


def metrics_frame(spark: SparkSession, metrics: dict) -> DataFrame:
    schema = ("n_rows bigint, n_dropped bigint, n_train bigint, n_test bigint, "
              "auc_hard double, auc_score double")
    return spark.createDataFrame([tuple(metrics[c] for c in METRIC_COLUMNS)], schema)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_batch(model: PipelineModel, features: DataFrame) -> tuple[DataFrame, float | None]:
    """Per-row booking probability and prediction, and the batch AUC of the probability.

    Rows with a NULL or unseen category are skipped by the stored indexers.
    """
    scored = model.transform(features).withColumn("label", F.col("pscore").cast("double"))
    auc = auc_or_null(scored, "probability")
    out = scored.select("user_name", "session_key", "pscore",
                        vector_to_array("probability")[1].alias("probability"), "prediction",
                        "loyalty_bucket", "activity")
    return out, auc


def grouped_auc(scored: DataFrame, groups: list[str], score: str = "probability",
                label: str = "pscore") -> DataFrame:
    """Area under ROC per group, from counts per (group, score).

    Equal scores count as ties (half). The AUC is the Mann-Whitney statistic: for each positive, the negatives
    scored below it. NULL for a group with a single class.
    """
    bins = (scored.groupBy(*groups, F.col(score).alias("bin"))
            .agg(F.sum(F.col(label)).alias("pos"), F.count(F.lit(1)).alias("n")))
    bins = bins.withColumn("neg", F.col("n") - F.col("pos"))
    below = Window.partitionBy(*groups).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    per_group = (bins.groupBy(*groups)
                 .agg(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
                      F.sum("pos").alias("p"), F.sum("neg").alias("q")))
    return per_group.select(*groups, F.when((F.col("p") > 0) & (F.col("q") > 0),
                                            F.col("u") / (F.col("p") * F.col("q"))).alias("auc_score"))


def propensity_by_segment(scored: DataFrame) -> DataFrame:
    """Rows, bookings, mean probability and AUC per loyalty tier and activity band."""
    keys = ["loyalty_bucket", "activity"]
    stats = (scored.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("pscore").cast("long").alias("booked"),
                  F.avg("probability").alias("mean_probability")))
    return stats.join(grouped_auc(scored, keys), keys, "left") \
        .select("loyalty_bucket", "activity", "rows", "booked", "mean_probability", "auc_score")


# Jobs over a folder -----------------------------------------------------------------

def _stored_features(spark: SparkSession, folder: str, base: str) -> DataFrame:
    return write_table(features_from_folder(spark, folder), f"{base}/session_features")


def category_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_codes(features_from_folder(spark, folder))


def encoded_features_job(spark: SparkSession, folder: str) -> DataFrame:
    features = _stored_features(spark, folder, fresh_dir(spark, "encoded"))
    return encoded_features(features)


def train_test_split_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                         test_share: float = 0.2) -> DataFrame:
    sessions = features_from_folder(spark, folder).select("session_key").distinct()
    return assign_split(sessions, "session_key", seed, test_share)


def train_job(spark: SparkSession, folder: str, feature_cols=DEFAULT_FEATURES,
              output: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train on a folder's features; save the model and the one-row metric table."""
    out = output or fresh_dir(spark, "propensity")
    features = _stored_features(spark, folder, out)
    model, metrics = train_propensity(features, feature_cols, seed=seed)
    save_model(model, f"{out}/model")
    return write_metric(metrics_frame(spark, metrics), f"{out}/metric")


def _trained(spark: SparkSession, folder: str) -> str:
    """Where :func:`train_booking_propensity_job` keeps a folder's model unless told otherwise."""
    return job_dir(spark, "booking_propensity", folder)


def train_booking_propensity_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train on the default features; scoring the folder later loads this model."""
    return train_job(spark, folder, DEFAULT_FEATURES, output or _trained(spark, folder))


def train_leak_free_propensity_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return train_job(spark, folder, LEAK_FREE_FEATURES, output)


def _scored(spark: SparkSession, folder: str, model_path: str | None, output: str | None) -> DataFrame:
    """Score a folder's sessions and store the one-row AUC table ``batch_auc`` under ``output``.

    The model is the saved one at ``model_path``; without a path, the one that
    training saved for the folder. If there is none yet, it is trained first.
    """
    out = output or job_dir(spark, "scored_propensity", folder)
    features = None
    if model_path is None:
        trained = _trained(spark, folder)
        model_path = f"{trained}/model"
        if not is_stored(spark, f"{model_path}/metadata"):
            train_booking_propensity_job(spark, folder)
            # training has just built and stored the same sessions
            features = spark.read.parquet(f"{trained}/session_features")
            if out != trained:
                features = write_table(features, f"{out}/session_features")
    if features is None:
        features = _stored_features(spark, folder, out)
    scored, auc = score_batch(load_model(model_path), features)
    write_table(spark.createDataFrame([(auc,)], "auc_score double"), f"{out}/batch_auc")
    return scored


def score_booking_propensity_job(spark: SparkSession, folder: str, model_path: str | None = None,
                                 output: str | None = None) -> DataFrame:
    """Booking probability of every session by a saved model; stores the batch AUC."""
    scored = _scored(spark, folder, model_path, output)
    return scored.select("user_name", "session_key", "pscore", "probability", "prediction")


def propensity_by_segment_job(spark: SparkSession, folder: str, model_path: str | None = None,
                              output: str | None = None) -> DataFrame:
    return propensity_by_segment(_scored(spark, folder, model_path, output))
