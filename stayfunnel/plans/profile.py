"""User profile: search and booking counts, booking rhythm, inactivity, loyalty.

The profile is one aggregate per input joined once by user name: searches
per user, and bookings per user with their first and last time. The derived
columns are plain expressions:

* ``recency`` days from the first booking's day to ``as_of`` (by default;
  ``recency_from="last"`` counts from the last booking instead),
* ``adgbt`` the average days between bookings, ``(last - first) / (n - 1)``,
* ``inactivity_ratio`` = recency / adgbt,
* ``loyalty_bucket`` from the booking count.

Divisions by zero or NULL give NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.functions import (
    activity_bucket, inactivity_ratio, loyalty_bucket, mean_booking_gap, orientation_flag,
)
from stayfunnel.operators.users import user_booking_stats
from stayfunnel.session import job_dir
from stayfunnel.tables import Tables, write_table

DEFAULT_AS_OF = "2026-01-01"

PROFILE_COLUMNS = ["user_name", "num_searches", "num_txn", "first_txn_date", "recency",
                   "last_txn_date", "adgbt", "inactivity_ratio", "loyalty_bucket"]


def _as_of(as_of) -> F.Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(as_of).cast("date")


def derive_profile(stats: DataFrame, as_of=DEFAULT_AS_OF, recency_from: str = "first",
                   close_gaps: bool = False) -> DataFrame:
    """Add recency, rhythm, inactivity and loyalty to per-user booking stats."""
    anchor = "first_txn_date" if recency_from == "first" else "last_txn_date"
    recency = F.datediff(_as_of(as_of), F.to_date(anchor))
    return (stats
            .withColumn("recency", recency)
            .withColumn("adgbt", mean_booking_gap("first_txn_date", "last_txn_date", "num_txn"))
            .withColumn("inactivity_ratio", inactivity_ratio("recency", "adgbt"))
            .withColumn("loyalty_bucket", loyalty_bucket("num_txn", close_gaps=close_gaps))
            .select(*PROFILE_COLUMNS))


def user_profile(search_log: DataFrame, booking_log: DataFrame, as_of=DEFAULT_AS_OF,
                 recency_from: str = "first", close_gaps: bool = False) -> DataFrame:
    """One profile row per distinct non-NULL user name of the search log."""
    return derive_profile(user_booking_stats(search_log, booking_log), as_of,
                          recency_from=recency_from, close_gaps=close_gaps)


def profile_segments(profile: DataFrame, close_gaps: bool = False) -> DataFrame:
    """Loyalty tier, first booking and activity band per profiled user."""
    return (profile.where(F.col("user_name").isNotNull())
            .select("user_name", "loyalty_bucket", "first_txn_date",
                    activity_bucket("inactivity_ratio", close_gaps=close_gaps).alias("activity")))


def distinct_segments(profile: DataFrame) -> DataFrame:
    """Distinct (user, loyalty tier, first booking time) of the profile."""
    return (profile.where(F.col("user_name").isNotNull())
            .select("user_name", "loyalty_bucket", "first_txn_date")
            .distinct())


def orientation_flags(profile: DataFrame) -> DataFrame:
    """Search- and booking-orientation flags with the activity band."""
    return profile.select(
        "user_name",
        activity_bucket("inactivity_ratio").alias("activity"),
        orientation_flag("num_searches").alias("dh_oriented_search"),
        orientation_flag("num_txn").alias("dh_oriented_txn"),
    )


def loyalty_activity_matrix(profile: DataFrame) -> DataFrame:
    """Profiled users per loyalty tier and activity band, with their share.

    The share divides by the total over the aggregated matrix (at most a few
    dozen rows), never by a window over the users themselves.
    """
    counts = (profile_segments(profile)
              .groupBy("loyalty_bucket", "activity")
              .agg(F.count(F.lit(1)).alias("users")))
    total = F.sum("users").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("users") / total)


# Jobs over a folder of raw tables -------------------------------------------------

def user_profile_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                     output: str | None = None) -> DataFrame:
    """Build the profile from a folder's logs and store it (replacing the old one)."""
    t = Tables(spark, folder)
    profile = user_profile(t.search_log, t.booking_log, as_of)
    return write_table(profile, output or job_dir(spark, "user_profile", folder))


def search_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    from stayfunnel.operators.users import search_counts
    return search_counts(Tables(spark, folder).search_log)


def booking_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    from stayfunnel.operators.users import booking_counts
    return booking_counts(Tables(spark, folder).booking_log)


def first_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    from stayfunnel.operators.users import first_bookings
    return first_bookings(Tables(spark, folder).booking_log)


def last_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    from stayfunnel.operators.users import last_bookings
    return last_bookings(Tables(spark, folder).booking_log)


def user_booking_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return user_booking_stats(t.search_log, t.booking_log)


def _profile(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return user_profile(t.search_log, t.booking_log, as_of)


def profile_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_segments(_profile(spark, folder))


def distinct_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_segments(_profile(spark, folder))


def orientation_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return orientation_flags(_profile(spark, folder))


def loyalty_activity_matrix_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return loyalty_activity_matrix(_profile(spark, folder, as_of))
