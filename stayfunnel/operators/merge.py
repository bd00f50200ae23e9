"""Merging rows into a stored Parquet table without rewriting all of it.

A :class:`BucketedTable` is a Parquet folder partitioned by
``bucket = pmod(xxhash64(keys), n)``. Merging a batch touches only the
buckets its keys hash to. Rows are clustered by bucket before each write with
a ``rebalance`` hint: a normal bucket is written by one task as one file, and
AQE splits a bucket that holds a very heavy key over several tasks.

A bucket has two slots, ``bucket=7/slot=0`` and ``bucket=7/slot=1``. Its rows
are in one of them; new contents go to the other, and a small state file,
written last, says which slots count. So a merge that is stopped at any moment
leaves the table as it was, and readers never meet half a bucket. The price is
the disk space of the contents before the last merge.

All merges here are idempotent: applying the same batch twice gives the
same table, so a micro-batch that is replayed after a failure does no harm.
One writer at a time may merge into a table.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
SLOT = "slot"


MAX_DEFAULT_BUCKETS = 64


def default_buckets(spark: SparkSession) -> int:
    """One bucket per shuffle partition, at most 64.

    More buckets would not add write parallelism (the ``rebalance`` hint
    already splits a large bucket over several tasks) but would multiply
    small files. A table is only ever created with one bucket count; pass
    ``buckets`` explicitly to reopen a table created under another setting.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_DEFAULT_BUCKETS)


def _is_missing(error: AnalysisException) -> bool:
    """There is no such table yet; any other error must stop a merge, or it would lose stored rows."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _clustered(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", BUCKET)


def _slot_column(slots: dict) -> F.Column:
    """The slot of a row's bucket; NULL for buckets that ``slots`` lacks."""
    column = F.lit(None).cast("long")
    for slot in sorted(set(slots.values())):
        column = F.when(F.col(BUCKET).isin([b for b, s in slots.items() if s == slot]), F.lit(slot)).otherwise(column)
    return column


class BucketedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int | None = None,
                 schema: str | None = None, period=None):
        """``period`` optionally maps a row to a coarse time label (a Column
        function of the key columns); the bucket then becomes
        ``<period>_<hash bucket>``, so data arriving for recent periods only
        touches those periods' buckets."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.period = period
        stored = self._state()["buckets"]
        if stored is not None and buckets is not None and buckets != stored:
            raise ValueError(f"{self.path} was created with {stored} buckets, not {buckets}")
        # with a period, one bucket per period by default: a merge touches all of
        # a period's keys anyway, and the rebalance hint spreads a big period's write
        self.buckets = stored or buckets or (1 if period is not None else default_buckets(spark))

    # The state is kept beside the data (Parquet readers skip names starting
    # with '_') in two copies, each one line in one file. A merge replaces the
    # older copy, so the newer one is whole at any moment.
    def _state(self) -> dict:
        """``merges`` so far, the count of ``buckets`` and the ``slots`` in use, by bucket."""
        try:
            copies = [json.loads(r.value) for r in self.spark.read.text(f"{self.path}/_state").select("value").collect()]
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            copies = []
        if not copies:
            return {"merges": 0, "buckets": None, "slots": {}}
        newest = max(copies, key=lambda state: state["merges"])
        return {**newest, "slots": dict(newest["slots"])}

    def _switch(self, state: dict, slots: dict) -> None:
        """Make ``slots`` the ones that count for their buckets."""
        merges = state["merges"] + 1
        line = json.dumps({"merges": merges, "buckets": self.buckets, "slots": list({**state["slots"], **slots}.items())})
        (self.spark.createDataFrame([(line,)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{self.path}/_state/copy={merges % 2}"))

    def bucket_of(self) -> F.Column:
        hashed = F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")
        if self.period is None:
            return hashed
        return F.concat_ws("_", self.period().cast("string"), F.lpad(hashed.cast("string"), 4, "0"))

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, self.bucket_of())

    def _read(self, slots: dict) -> DataFrame | None:
        """The rows in these slots, pruned at the scan; None if the table has no files yet."""
        try:
            stored = self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            return None
        return stored.where(F.col(SLOT) == _slot_column(slots)).drop(SLOT)

    def read(self, buckets: list | None = None) -> DataFrame:
        """The stored rows (optionally of some buckets only, pruned at the scan)."""
        slots = self._state()["slots"]
        if buckets is not None:
            slots = {b: slots[b] for b in buckets if b in slots}
        rows = self._read(slots)
        if rows is None:
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], f"{self.schema}, {BUCKET} int")
        return rows

    def touched_buckets(self, rows: DataFrame) -> list:
        """Distinct buckets of a batch: at most ``buckets`` (per period) small labels."""
        return sorted(r[0] for r in self.with_bucket(rows).select(BUCKET).distinct().collect())

    def _write(self, rows: DataFrame, slots: dict, **options) -> None:
        (_clustered(rows).withColumn(SLOT, _slot_column(slots)).write.options(**options)
         .partitionBy(BUCKET, SLOT).parquet(self.path, mode="overwrite" if options else "append"))

    def _replace(self, rows: DataFrame, touched: list, filled: list, state: dict) -> None:
        """Make ``rows`` (which carry ``bucket``) the whole contents of the touched buckets."""
        slots = {b: 1 if state["slots"].get(b) == 0 else 0 for b in filled}
        self._write(rows, slots, partitionOverwriteMode="dynamic")
        # a bucket without rows still has old ones in its other slot, so it takes a slot never used before
        self._switch(state, {**dict.fromkeys(touched, -(state["merges"] + 1)), **slots})

    def append_new(self, rows: DataFrame, id_col: str) -> list:
        """Append rows whose ``id_col`` is not stored yet; returns the touched buckets.

        Copies of a record carry the same keys, so an existing copy can only
        be in the record's own bucket; only those buckets are read.
        """
        batch = self.with_bucket(rows).dropDuplicates([id_col])
        touched = self.touched_buckets(rows)
        if not touched:
            return touched
        state = self._state()
        slots = {b: state["slots"].get(b, 0) for b in touched}
        if not slots.items() <= state["slots"].items():
            # first of all, so that rows of an append that is stopped half-way are found when it is repeated
            self._switch(state, slots)
        stored = self._read(slots)
        if stored is not None:
            batch = batch.join(stored.select(BUCKET, id_col), [BUCKET, id_col], "left_anti")
        # an append adds files and never replaces the ones this plan reads
        self._write(batch, slots)
        return touched

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key (each key at most once in ``rows``)."""
        batch = self.with_bucket(rows)
        touched = self.touched_buckets(rows)
        if not touched:
            return
        state = self._state()
        old = self._read({b: state["slots"][b] for b in touched if b in state["slots"]})
        if old is not None:
            batch = old.select(*batch.columns).join(batch.select(*self.keys, BUCKET), [*self.keys, BUCKET], "left_anti") \
                       .unionByName(batch)
        self._replace(batch, touched, touched, state)

    def recompute(self, touched: list, build) -> None:
        """Replace the given buckets by ``build(touched)``, which must not read this table."""
        if not touched:
            return
        rows = self.with_bucket(build(touched)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            filled = [r[0] for r in rows.select(BUCKET).distinct().collect()]
            self._replace(rows, touched, filled, self._state())
        finally:
            rows.unpersist()
