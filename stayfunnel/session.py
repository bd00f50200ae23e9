"""Spark session settings and the shared work folder.

Jobs that must store intermediate tables (saved models, streaming
checkpoints, merged profiles) put them below the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster is shared storage. Only when the
session has no such setting (a laptop, a test) does :func:`work_dir` fall back
to the warehouse folder, and it registers that choice as the checkpoint
folder so ``DataFrame.checkpoint`` works too.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "stayfunnel",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so joins against dimension tables turn into broadcasts when
    their measured size allows it, skewed join partitions are split, and
    small shuffle partitions are coalesced. Streaming state (the ids seen by
    the dedupe steps, open windows) lives in RocksDB, off the JVM heap. Spark deletes checkpoint
    copies that nothing refers to any more.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables a job stores between its own steps."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stayfunnel_work"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder below :func:`work_dir` for one run."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job stores its result for an input folder: the same place on every run."""
    return f"{work_dir(spark)}/{job}-{hashlib.md5(folder.rstrip('/').encode()).hexdigest()[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it read from there.

    The result no longer depends on its inputs (a lost executor does not
    recompute them, and the inputs may be overwritten). The rows are cached
    while the checkpoint is written, so the plan runs once, not twice.
    """
    work_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
