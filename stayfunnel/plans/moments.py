"""Jobs that only use what was known at a moment: of a search, or of a booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.functions import booked_flag, days_between, lead_days, loyalty_bucket, seconds_between
from stayfunnel.operators.history import busiest, running_totals
from stayfunnel.tables import Tables


def point_in_time_features(search_log: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Per search, the user's earlier searches and bookings, and the trip's lead time.

    Events of the search's own instant are not earlier. Later rows never
    change an existing row, so the table can train a model without leaks.
    """
    searches = (search_log.where(F.col("user_name").isNotNull() & F.col("ts").isNotNull())
                .select("search_id", "user_name", "ts", "city_id", lead_days().alias("lead"),
                        booked_flag().alias("booked")).distinct())
    one, busy = F.lit(1).cast("long"), busiest([search_log, booking_log], "user_name")
    in_city = running_totals(searches.withColumn("_one", one), ["user_name", "city_id"],
                             {"prior_city_searches": ("sum", "_one")}, busy).drop("_one")
    bookings = (booking_log.where(F.col("user_name").isNotNull() & F.col("ts").isNotNull())
                .select("booking_id", "user_name", "ts").distinct())
    events = (in_city.select("*", one.alias("_search"), F.col("ts").alias("_search_ts"))
              .unionByName(bookings.select("user_name", "ts", one.alias("_booking"), F.col("ts").alias("_booking_ts")),
                           allowMissingColumns=True))
    seen = running_totals(events, ["user_name"], {
        "prior_searches": ("sum", "_search"), "prior_bookings": ("sum", "_booking"),
        "last_search": ("max", "_search_ts"), "last_booking": ("max", "_booking_ts")}, busy)
    return seen.where(F.col("_search") == 1).select(
        "search_id", "user_name", "ts", "prior_searches", "prior_bookings",
        F.when(F.col("city_id").isNull(), 0).otherwise(F.col("prior_city_searches")).cast("long")
        .alias("prior_city_searches"),
        days_between("last_search", "ts").alias("days_since_search"),
        days_between("last_booking", "ts").alias("days_since_booking"),
        loyalty_bucket("prior_bookings").alias("loyalty_bucket"),
        "lead", "booked")


def search_to_booking_path(booking_log: DataFrame, booking_times: DataFrame, search_log: DataFrame) -> DataFrame:
    """Per booking, the time since its search and the traveler's searches of that city so far."""
    created = booking_times.where(F.col("created_at").isNotNull()).distinct()
    bookings = (booking_log.select("booking_id", "search_id", "user_name", "city_id").distinct()
                .join(created, "booking_id"))
    searches = (search_log.where(F.col("ts").isNotNull())
                .select("search_id", "user_name", "city_id", "ts").distinct())
    named = (bookings.where(F.col("search_id").isNotNull()).select("booking_id", "search_id")
             .join(searches.select("search_id", F.col("ts").alias("named_ts")), "search_id")
             .select("booking_id", "named_ts"))
    bookings = bookings.join(named, "booking_id", "left")
    events = (searches.select("user_name", "city_id", "ts", F.lit(1).cast("long").alias("_search"),
                              F.col("ts").alias("_search_ts"))
              .where(F.col("user_name").isNotNull() & F.col("city_id").isNotNull())
              .unionByName(bookings.select("booking_id", "user_name", "city_id", F.col("created_at").alias("ts"),
                                           "named_ts"), allowMissingColumns=True))
    seen = running_totals(events, ["user_name", "city_id"], {
        "city_searches": ("sum", "_search"), "first_search_ts": ("min", "_search_ts")},
        busiest([search_log, booking_log], "user_name"), upto="at")
    return seen.where(F.col("booking_id").isNotNull()).select(
        "booking_id", F.col("ts").alias("created_at"),
        seconds_between("named_ts", "ts").alias("latency_seconds"), "city_searches", "first_search_ts")


def point_in_time_features_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return point_in_time_features(t.search_log, t.booking_log)


def search_to_booking_path_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return search_to_booking_path(t.booking_log, t.booking_times, t.search_log)
