"""Keep a stored user profile current by merging new searches and bookings.

Copies of a record are equal rows, so they fall on the same day. The store
therefore keeps, by period of time:

* the searches (by arrival) and bookings (by booking time) seen so far,
* each user's totals per day.

A merge looks for copies, and counts again, only in the periods that the batch
touches. Merging the same batch again changes nothing. Reading sums the daily
totals and derives the rest for one date, so all rows are of that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.operators.merge import BucketedTable
from stayfunnel.plans.profile import DEFAULT_AS_OF, derive_profile
from stayfunnel.session import fresh_dir, work_dir
from stayfunnel.tables import Tables

WITHOUT_DAY = "none"


def _period(unit: str):
    """Column function: the row's day, or the first day of its week or month."""
    day = (lambda: F.col("day")) if unit == "day" else (lambda: F.trunc("day", unit))
    return lambda: F.coalesce(day().cast("string"), F.lit(WITHOUT_DAY))


def _count_searches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_name", "day").agg(F.count(F.lit(1)).alias("num_searches"))


def _count_bookings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_name", "day").agg(
        F.count(F.lit(1)).alias("num_txn"), F.min("ts").alias("first_txn_date"), F.max("ts").alias("last_txn_date"))


class ProfileStore:
    """``period`` ("day", "week", "month") is the span of time that a merge rewrites as a whole."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, period: str = "week"):
        work_dir(spark)
        self.as_of = as_of

        def table(name, keys, schema):
            return BucketedTable(spark, f"{root}/{name}", keys, schema=schema, period=_period(period))
        self.searches = table("searches", ["search_id"], "search_id bigint, user_name string, day date")
        self.bookings = table("bookings", ["booking_id"],
                              "booking_id string, user_name string, ts timestamp_ntz, day date")
        self.search_days = table("search_days", ["user_name"], "user_name string, day date, num_searches bigint")
        self.booking_days = table("booking_days", ["user_name"],
                                  "user_name string, day date, num_txn bigint, first_txn_date timestamp_ntz, "
                                  "last_txn_date timestamp_ntz")

    def merge(self, search_batch: DataFrame, booking_batch: DataFrame) -> None:
        """Merge new searches (``search_id, user_name, logged_at``) and bookings (``booking_id, user_name, ts``)."""
        named = F.col("user_name").isNotNull()
        searches = search_batch.where(named).select("search_id", "user_name", F.to_date("logged_at").alias("day"))
        bookings = booking_batch.where(named).select("booking_id", "user_name", "ts", F.to_date("ts").alias("day"))
        self.search_days.recompute(self.searches.append_new(searches, "search_id"),
                                   lambda periods: _count_searches(self.searches.read(periods)))
        self.booking_days.recompute(self.bookings.append_new(bookings, "booking_id"),
                                    lambda periods: _count_bookings(self.bookings.read(periods)))

    def read(self, as_of=None) -> DataFrame:
        """The profile on ``as_of`` (by default the store's own date)."""
        searches = self.search_days.read().groupBy("user_name").agg(F.sum("num_searches").alias("num_searches"))
        bookings = self.booking_days.read().groupBy("user_name").agg(
            F.sum("num_txn").alias("num_txn"), F.min("first_txn_date").alias("first_txn_date"),
            F.max("last_txn_date").alias("last_txn_date"))
        return derive_profile(searches.join(bookings, "user_name", "left"), as_of or self.as_of)


CUTOFF = "2025-07-01"


def upsert_user_profile_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            cutoff: str = CUTOFF, root: str | None = None) -> DataFrame:
    """Store the profile of the history before ``cutoff``, then merge the rest as one batch.

    Searches belong to the history by arrival (``logged_at``), bookings by
    booking time; bookings without a time arrive with the batch.
    """
    t = Tables(spark, folder)
    store = ProfileStore(spark, root or fresh_dir(spark, "profile_store"), as_of)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    searches, bookings = t.search_log, t.booking_log
    store.merge(searches.where(F.col("logged_at") < cut), bookings.where(F.col("ts") < cut))
    store.merge(searches.where(~(F.col("logged_at") < cut) | F.col("logged_at").isNull()),
                bookings.where(~(F.col("ts") < cut) | F.col("ts").isNull()))
    return store.read()
