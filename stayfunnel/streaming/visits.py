"""Visits that ended without a booking, kept current from the search stream.

The searches of a user and device form visits, cut where half an hour passes
without one. Searches can arrive days late and then extend a visit, join two,
or show that one was booked after all. So each micro-batch is added to a
stored log of searches, and the visits of the buckets that it touches are
worked out again; a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayfunnel.operators.merge import BucketedTable
from stayfunnel.plans.journeys import PAIR, assign_journeys
from stayfunnel.session import fresh_dir, work_dir
from stayfunnel.streaming.jobs import _computed_once, _start, table_stream

SILENT_MINUTES = 30
VISIT_COLUMNS = [*PAIR, "started_at", "last_search_at", "searches", "last_city_id"]


def visits(searches: DataFrame, silent_minutes: int = SILENT_MINUTES, copies: bool = True) -> DataFrame:
    """One row per visit, with ``booked`` telling whether any of its searches was."""
    latest = F.max(F.struct("ts", "search_id", "city_id"))
    return (assign_journeys(searches, silent_minutes, copies).groupBy(*PAIR, "journey")
            .agg(F.min("ts").alias("started_at"), latest.alias("last"), F.count(F.lit(1)).alias("searches"),
                 (F.max("booked") == 1).alias("booked"))
            .select(*PAIR, "started_at", F.col("last.ts").alias("last_search_at"), "searches",
                    F.col("last.city_id").alias("last_city_id"), "booked"))


class VisitStore:
    """The searches seen so far and their visits, in buckets of users' devices."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        work_dir(spark)
        self.searches = BucketedTable(spark, f"{root}/searches", PAIR, buckets)
        self.visits = BucketedTable(spark, f"{root}/visits", PAIR, buckets)

    def merge(self, batch: DataFrame) -> None:
        rows = batch.where(F.col("user_name").isNotNull() & F.col("ts").isNotNull()).select(
            "search_id", *PAIR, "ts", "city_id", "bounced_at")
        touched = self.searches.append_new(rows, "search_id")
        # the stored log has each search once
        self.visits.recompute(touched, lambda buckets: visits(self.searches.read(buckets), copies=False))

    def abandoned(self, stream_ended: bool = False) -> DataFrame:
        """Visits that are over and weren't booked.

        A visit is over once some search is more than half an hour younger
        than its last one, or when the stream has ended.
        """
        stored = self.visits.read()
        found = stored.where(~F.col("booked"))
        if not stream_ended:
            now = stored.agg(F.max("last_search_at")).first()[0]
            found = found.where(F.col("last_search_at") < F.lit(now) - F.expr(f"INTERVAL {SILENT_MINUTES} MINUTES"))
        return found.select(*VISIT_COLUMNS)


def start_visit_stream(searches: DataFrame, store: VisitStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(searches.writeStream.foreachBatch(_computed_once(store.merge)), checkpoint, available_now)


def stream_abandoned_sessions_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the stream over the whole search log; every visit is over then."""
    root = root or fresh_dir(spark, "stream_visits")
    store = VisitStore(spark, f"{root}/store")
    start_visit_stream(table_stream(spark, folder, "search_log"), store, f"{root}/checkpoint").awaitTermination()
    return store.abandoned(stream_ended=True)
