"""Approximate distinct counts and quantiles for large-scale monitoring.

HyperLogLog sketches and Greenwald-Khanna quantile summaries
(``percentile_approx``) merge map-side, so each group ships a sketch of
bounded size through the shuffle however many rows it holds.
Copies of a row do not change a distinct-count sketch, so those queries
need no dedupe; the quantile queries dedupe first because the counts and
ranks must be exact per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.functions import lead_bucket, lead_days, month_start, nightly_price, parse_amount
from stayfunnel.operators.dedupe import distinct_bookings, distinct_searches
from stayfunnel.operators.joins import left_join
from stayfunnel.tables import Tables

# 2^14 registers have a relative standard error of about 0.7%, which keeps a 5%
# bound seven deviations away.
CITY_DAY_REGISTERS_LOG2 = 14
# Relative standard error: 0.005 keeps a 3% bound six deviations away.
MONTHLY_RSD = 0.005
# Rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_city_daily_searchers(search_log: DataFrame, registers_log2: int = CITY_DAY_REGISTERS_LOG2) -> DataFrame:
    """Estimated distinct searchers per city id and search day.

    Most cities have few searchers on a day. Their sketches list the users
    seen and stay small; only busy ones grow to full size.
    """
    s = search_log.where(F.col("ts").isNotNull() & F.col("city_id").isNotNull()
                         & F.col("user_name").isNotNull())
    return (s.groupBy("city_id", F.to_date("ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_name", registers_log2)).alias("searchers_est")))


def approx_monthly_active_searchers(search_log: DataFrame, rsd: float = MONTHLY_RSD) -> DataFrame:
    """Estimated distinct searching users and app devices per month."""
    return (search_log.where(F.col("ts").isNotNull())
            .groupBy(month_start("ts").alias("month"))
            .agg(F.approx_count_distinct("user_name", rsd).alias("users_est"),
                 F.approx_count_distinct("device_id", rsd).alias("devices_est")))


def approx_lead_quantiles(search_log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Booked-search count and approximate median and 90th percentile lead per city."""
    s = (distinct_searches(search_log.select("search_id", "bounced_at", "ts", "check_in", "city_id"))
         .where((F.col("bounced_at") == 0) & F.col("ts").isNotNull() & F.col("check_in").isNotNull()
                & F.col("city_id").isNotNull())
         .withColumn("lead", lead_days()))
    q = F.percentile_approx("lead", [0.5, 0.9], accuracy)
    return (s.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("city_id", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def approx_price_quantiles(booking_log: DataFrame, city_master: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Priced-booking count and approximate nightly-price quartiles per city type and month."""
    b = (distinct_bookings(booking_log.select("booking_id", "ts", "city_id", "room_nights",
                                              "booking_amount"))
         .where(F.col("ts").isNotNull() & (F.col("room_nights") > 0))
         .withColumn("price", nightly_price(parse_amount("booking_amount"), "room_nights"))
         .where(F.col("price").isNotNull()))
    types = city_master.select("city_id", "city_type").dropDuplicates(["city_id"])
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (left_join(b, types, "city_id")
            .groupBy(F.coalesce("city_type", F.lit("NA")).alias("city_type"),
                     month_start("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("city_type", "month", "n", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def booking_lead_price_quartiles(booking_log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Nightly-price quartiles per lead-time band of the booking (days from booking to check-in).

    Do travellers who book late pay more per night? Bookings are distinct
    booking ids with a time, a check-in and a price (readable amount over a
    positive number of nights); past check-ins form the 'negative' band.
    """
    b = (distinct_bookings(booking_log.select("booking_id", "ts", "check_in", "room_nights",
                                              "booking_amount"))
         .where(F.col("ts").isNotNull() & F.col("check_in").isNotNull() & (F.col("room_nights") > 0))
         .withColumn("price", nightly_price(parse_amount("booking_amount"), "room_nights"))
         .where(F.col("price").isNotNull()))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (b.groupBy(lead_bucket(lead_days(), negative="negative").alias("ap_bucket"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("ap_bucket", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_city_daily_searchers_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_city_daily_searchers(Tables(spark, folder).search_log)


def approx_monthly_active_searchers_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_active_searchers(Tables(spark, folder).search_log)


def approx_lead_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_lead_quantiles(Tables(spark, folder).search_log)


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_price_quantiles(t.booking_log, t.city_master)


def booking_lead_price_quartiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return booking_lead_price_quartiles(Tables(spark, folder).booking_log)
