"""Structured Streaming versions of the ingest and roll-up jobs.

Sources are file streams of Parquet with a declared schema. Progress and
operator state live in a checkpoint folder on shared storage, so a stopped
or failed query resumes where it left off.

Sinks are exactly-once in one of two ways:

* the Parquet file sink (ingest, the booking/search match), whose commit
  log records which files belong to which micro-batch;
* ``foreachBatch`` into a :class:`~stayfunnel.operators.merge.BucketedTable`
  with an idempotent merge (aggregates and roll-ups), so a micro-batch
  replayed after a failure rewrites the same rows.

Copies of a record are dropped with streaming ``dropDuplicates`` on its id,
whose state keeps every id seen (no watermark: a copy may arrive days
later). For very large streams, run with the RocksDB state store provider.
Windowed counts keep one state row per key and window and take no
watermark either, so rows arriving late still update their window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayfunnel.functions import booked_flag, lead_days, parse_amount, session_key
from stayfunnel.operators.merge import BucketedTable
from stayfunnel.operators.sessions import SESSION_COLUMNS, sessions_from_keyed
from stayfunnel.plans.profile import DEFAULT_AS_OF
from stayfunnel.plans.upsert import ProfileStore
from stayfunnel.session import fresh_dir, work_dir
from stayfunnel.tables import BOOKING_LOG, SCHEMAS, SEARCH_LOG


#: Files of one micro-batch at most, so that the first run over a long history is no single batch.
MAX_FILES = 1000


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """Stream the Parquet files of table ``name`` (a file or a folder) in ``folder``.

    The pattern matches that name alone; a plain path could not be one file.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """Stream a landing folder whose files hold rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path) if path else writer.start()


# Ingest ---------------------------------------------------------------------------

def deduplicated_searches(stream: DataFrame) -> DataFrame:
    """One row per search_id. Every id stays in state, so a copy is dropped however late it comes."""
    return stream.dropDuplicates(["search_id"])


def typed_bookings(stream: DataFrame) -> DataFrame:
    """Bookings with an int amount (NULL for unreadable text), one row per booking_id."""
    return (stream.dropDuplicates(["booking_id"])
            .withColumn("booking_amount", parse_amount("booking_amount").try_cast("int")))


def start_ingest(stream: DataFrame, target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append a deduplicated stream to a Parquet table with the exactly-once file sink."""
    return _start(stream.writeStream.format("parquet").outputMode("append"), checkpoint,
                  available_now, target)


# Windowed and daily aggregates merged into a stored table --------------------------

def hourly_city_searches(searches: DataFrame) -> DataFrame:
    """Searches and booked searches per city id and hour window of search time."""
    s = deduplicated_searches(searches).where(F.col("ts").isNotNull() & F.col("city_id").isNotNull())
    return (s.groupBy("city_id", F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("searches"), F.sum(booked_flag()).cast("long").alias("booked"))
            .select("city_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "searches", "booked"))


def daily_city_revenue(bookings: DataFrame) -> DataFrame:
    """Bookings, room nights and revenue per city id and booking day."""
    b = typed_bookings(bookings).where(F.col("ts").isNotNull() & F.col("city_id").isNotNull())
    zero = F.lit(0).cast("long")
    return (b.groupBy("city_id", F.to_date("ts").alias("booking_day"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.coalesce(F.sum("room_nights").cast("long"), zero).alias("room_nights"),
                 F.coalesce(F.sum("booking_amount").cast("long"), zero).alias("revenue")))


def late_arrivals(searches: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per arrival day: searches, late ones, ones without a time, and the largest delay."""
    s = deduplicated_searches(searches)
    delay = F.col("logged_at") - F.col("ts")
    late = F.coalesce(delay > F.expr(f"INTERVAL {lateness}"), F.lit(False))
    delay_seconds = F.expr("timestampdiff(SECOND, ts, logged_at)")
    return (s.groupBy(F.to_date("logged_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.sum(late.cast("long")).alias("late"),
                 F.sum(F.col("ts").isNull().cast("long")).alias("no_time"),
                 F.max(delay_seconds).cast("long").alias("max_delay_seconds")))


def _computed_once(merge):
    """A merge step for ``foreachBatch`` that reads its batch several times but computes it once."""
    def run(batch: DataFrame, _batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge(batch)
        finally:
            batch.unpersist()
    return run


def start_merged_aggregate(aggregate: DataFrame, table: BucketedTable, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode, upserting changed rows into ``table``."""
    return _start(aggregate.writeStream.outputMode("update").foreachBatch(_computed_once(table.upsert)),
                  checkpoint, available_now)


# Session roll-up and user profile: recompute the touched buckets -------------------

def keyed_search_rows(searches: DataFrame) -> DataFrame:
    return (searches.select(session_key().alias("session_key"), "search_id", "user_name", "ts",
                            lead_days().alias("lead"), "city_name", booked_flag().alias("booked"))
            .where(F.col("session_key").isNotNull()))


def session_day(key="session_key") -> F.Column:
    """The search day inside a session key (``...#search-day#check-in``), from its end."""
    return F.substring(F.col(key), -21, 10)


def session_period(unit: str):
    """Column function: the search day, or the first day of its week or month."""
    if unit == "day":
        return session_day
    return lambda: F.trunc(F.to_date(session_day()), unit).cast("string")


class SessionStore:
    """Stored distinct keyed searches and the session table, bucketed by search period.

    New searches fall on recent search days, so a merge touches the buckets
    of recent periods only (plus any late stragglers), not the whole table.
    ``period`` trades the size of one merge (smaller with "day") against the
    number of partitions a full load writes (fewer with "month").
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, period: str = "week"):
        work_dir(spark)
        by = session_period(period)
        self.rows = BucketedTable(spark, f"{root}/searches", ["session_key"], buckets, period=by)
        self.sessions = BucketedTable(spark, f"{root}/sessions", ["session_key"], buckets, period=by)

    def merge(self, search_batch: DataFrame) -> None:
        touched = self.rows.append_new(keyed_search_rows(search_batch), "search_id")
        self.sessions.recompute(touched, lambda b: sessions_from_keyed(self.rows.read(b).drop("bucket")))

    def read(self) -> DataFrame:
        return self.sessions.read().select(*SESSION_COLUMNS)


def start_session_rollup(searches: DataFrame, store: SessionStore, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    return _start(searches.writeStream.foreachBatch(_computed_once(store.merge)),
                  checkpoint, available_now)


def tagged_log_rows(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Both logs as one stream of (kind, id, user_name, time) rows: arrival of searches, time of bookings."""
    s = searches.select(F.lit("search").alias("kind"), F.col("search_id").cast("string").alias("id"),
                        "user_name", F.col("logged_at").alias("time"))
    b = bookings.select(F.lit("booking").alias("kind"), F.col("booking_id").alias("id"), "user_name",
                        F.col("ts").alias("time"))
    return s.unionByName(b)


def start_profile_stream(searches: DataFrame, bookings: DataFrame, store: ProfileStore,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of both logs into a stored user profile."""
    def merge(batch: DataFrame) -> None:
        is_search = F.col("kind") == "search"
        store.merge(batch.where(is_search).select(F.expr("try_cast(id AS bigint)").alias("search_id"), "user_name",
                                                  F.col("time").alias("logged_at")),
                    batch.where(~is_search).select(F.col("id").alias("booking_id"), "user_name",
                                                   F.col("time").alias("ts")))
    return _start(tagged_log_rows(searches, bookings).writeStream.foreachBatch(_computed_once(merge)), checkpoint,
                  available_now)


# Stream-stream join ----------------------------------------------------------------

def booking_search_match(bookings: DataFrame, searches: DataFrame) -> DataFrame:
    """Each booking with device, flavor and arrival time of the search it names."""
    b = bookings.where(F.col("search_id").isNotNull()).dropDuplicates(["booking_id"]) \
                .select("booking_id", "search_id", "user_name")
    s = searches.dropDuplicates(["search_id"]) \
                .select("search_id", "device_id", "flavor", F.col("logged_at").alias("search_logged_at"))
    return b.join(s, "search_id", "inner").select("booking_id", "search_id", "user_name", "device_id",
                                                 "flavor", "search_logged_at")


# Jobs over a folder: run each stream over the whole table, return the result ------

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def stream_search_ingest_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream_search_ingest")
    _run(start_ingest(deduplicated_searches(table_stream(spark, folder, "search_log")),
                      f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(*SEARCH_LOG.names)


def stream_booking_ingest_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream_booking_ingest")
    _run(start_ingest(typed_bookings(table_stream(spark, folder, "booking_log")),
                      f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(*BOOKING_LOG.names)


def _merged_job(spark, folder, name, table_name, build, keys, root):
    root = root or fresh_dir(spark, name)
    table = BucketedTable(spark, f"{root}/table", keys)
    work_dir(spark)
    agg = build(table_stream(spark, folder, table_name))
    _run(start_merged_aggregate(agg, table, f"{root}/checkpoint"))
    return table.read().select(*agg.columns)


def stream_hourly_city_searches_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _merged_job(spark, folder, "stream_hourly", "search_log", hourly_city_searches,
                       ["city_id", "window_start"], root)


def stream_daily_city_revenue_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _merged_job(spark, folder, "stream_revenue", "booking_log", daily_city_revenue,
                       ["city_id", "booking_day"], root)


def stream_late_arrivals_job(spark: SparkSession, folder: str, root: str | None = None,
                             lateness: str = "1 hour") -> DataFrame:
    return _merged_job(spark, folder, "stream_late", "search_log", lambda s: late_arrivals(s, lateness),
                       ["arrival_day"], root)


def stream_session_rollup_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream_sessions")
    store = SessionStore(spark, f"{root}/store")
    _run(start_session_rollup(table_stream(spark, folder, "search_log"), store, f"{root}/checkpoint"))
    return store.read()


def stream_user_profile_job(spark: SparkSession, folder: str, root: str | None = None,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    root = root or fresh_dir(spark, "stream_profile")
    store = ProfileStore(spark, f"{root}/store", as_of)
    _run(start_profile_stream(table_stream(spark, folder, "search_log"),
                              table_stream(spark, folder, "booking_log"), store, f"{root}/checkpoint"))
    return store.read()


def stream_booking_search_match_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream_match")
    joined = booking_search_match(table_stream(spark, folder, "booking_log"),
                                  table_stream(spark, folder, "search_log"))
    _run(start_ingest(joined, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(*joined.columns)
