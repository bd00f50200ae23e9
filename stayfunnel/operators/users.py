"""Per-user counts and first/last bookings.

All of these are hash aggregates keyed by user name, so a single account
holding a large share of the log is reduced map-side before any shuffle. The
first/last-booking lists, which must keep tied rows, join the per-user
extreme back on (user, ts): that join key spreads a heavy user's rows over
many partitions, where a window partitioned by user would not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayfunnel.operators.dedupe import distinct_bookings, distinct_searches


def search_counts(search_log: DataFrame) -> DataFrame:
    """``user_name, num_searches``: distinct searches per non-NULL user name."""
    return (distinct_searches(search_log.select("search_id", "user_name"))
            .where(F.col("user_name").isNotNull())
            .groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("num_searches")))


def booking_counts(booking_log: DataFrame) -> DataFrame:
    """``user_name, num_txn``: distinct bookings per user name."""
    return (distinct_bookings(booking_log.select("booking_id", "user_name"))
            .groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("num_txn")))


def booking_stats(booking_log: DataFrame) -> DataFrame:
    """``user_name, num_txn, first_txn_date, last_txn_date`` per booking user.

    min and max ignore NULL timestamps and copies, so only the count needs
    the distinct bookings.
    """
    return (distinct_bookings(booking_log.select("booking_id", "user_name", "ts"))
            .groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("num_txn"),
                 F.min("ts").alias("first_txn_date"),
                 F.max("ts").alias("last_txn_date")))


def user_booking_stats(search_log: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Every searching user with their booking count and first/last booking time.

    Non-bookers keep NULL counts and dates; bookers who never searched are absent.
    """
    return (search_counts(search_log)
            .join(booking_stats(booking_log), "user_name", "left")
            .select("user_name", "num_searches", "num_txn", "first_txn_date", "last_txn_date"))


def _extreme_bookings(booking_log: DataFrame, pick, name: str) -> DataFrame:
    timed = distinct_bookings(booking_log.select("booking_id", "user_name", "ts")
                              .where(F.col("ts").isNotNull()))
    extreme = timed.groupBy("user_name").agg(pick("ts").alias("ts"))
    return (timed.join(extreme, ["user_name", "ts"], "inner")
            .select("user_name", "booking_id", F.col("ts").alias(name)))


def first_bookings(booking_log: DataFrame) -> DataFrame:
    """Each user's bookings at their earliest timestamp, ties kept."""
    return _extreme_bookings(booking_log, F.min, "first_txn_date")


def last_bookings(booking_log: DataFrame) -> DataFrame:
    """Each user's bookings at their latest timestamp, ties kept."""
    return _extreme_bookings(booking_log, F.max, "last_txn_date")
