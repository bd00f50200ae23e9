"""Forecast of booked stays per city and night from the bookings made so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.tables import Tables

CUTOFF = "2025-10-01"
NIGHTS = 56
#: Past dates whose bookings show how many still come; all on the cutoff's weekday.
PAST_DATES = 4
#: Stays that count, besides a city's own, for the pace of all cities.
PRIOR_STAYS = 20


def forecast_city_demand(booking_log: DataFrame, booking_times: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Stays on the books, forecast and actual stays for each city and each of the next 56 nights.

    A night fills up between now and its date. For dates far enough back, the
    stays booked by then and those booked in the end are both known; their
    difference, by nights ahead, is what still comes. A city gets its share of
    it, by its part of all stays so far. Bookings made from ``cutoff`` on only
    count as actual.
    """
    created = booking_times.where(F.col("created_at").isNotNull()).distinct()
    stays = (booking_log.where(F.col("city_id").isNotNull() & (F.col("check_in") < F.col("check_out")))
             .select("booking_id", "city_id", "check_in", "check_out").distinct().join(created, "booking_id"))
    now = dt.date.fromisoformat(cutoff)
    known = F.col("created_at") < F.lit(now).cast("timestamp_ntz")
    cities = stays.where(known).groupBy("city_id").agg(F.count(F.lit(1)).alias("stays"))

    def nights(of: DataFrame, dates: list[dt.date]) -> DataFrame:
        """``date``, ``ahead`` and whether it was on the books by then, for each night of a stay in the dates' windows."""
        window = of.withColumn("date", F.explode(F.array(*map(F.lit, dates))))
        window = window.withColumn("first", F.greatest("check_in", "date")).withColumn(
            "last", F.least(F.date_sub("check_out", 1), F.date_add("date", NIGHTS - 1))).where(F.col("first") <= F.col("last"))
        return window.select("city_id", (F.col("created_at") < F.col("date").cast("timestamp_ntz")).alias("booked"),
                             F.explode(F.sequence(F.datediff("first", "date"), F.datediff("last", "date"))).alias("ahead"))

    past = [now - dt.timedelta(days=NIGHTS + 7 * k) for k in range(PAST_DATES)]
    coming = (nights(stays.where(known), past).groupBy("ahead")
              .agg((F.count_if(~F.col("booked")) / PAST_DATES).alias("coming")))
    total = cities.agg(F.sum("stays").alias("all"), F.count(F.lit(1)).alias("cities")).first()
    share = (F.col("stays") + PRIOR_STAYS / max(1, total["cities"])) / F.lit(float((total["all"] or 0) + PRIOR_STAYS))

    counts = nights(stays, [now]).groupBy("city_id", "ahead").agg(
        F.count_if("booked").alias("on_books"), F.count(F.lit(1)).alias("actual"))
    every = cities.select("city_id", share.alias("share"), F.explode(F.sequence(F.lit(0), F.lit(NIGHTS - 1))).alias("ahead"))
    none = F.lit(0).cast("long")
    return every.join(counts, ["city_id", "ahead"], "left").join(coming, "ahead", "left").select(
        "city_id", F.date_add(F.lit(now), F.col("ahead")).alias("night"), F.coalesce("on_books", none).alias("on_books"),
        (F.coalesce("on_books", none) + F.col("share") * F.coalesce("coming", F.lit(0.0))).alias("forecast"),
        F.coalesce("actual", none).alias("actual"))


def forecast_city_demand_job(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    t = Tables(spark, folder)
    return forecast_city_demand(t.booking_log, t.booking_times, cutoff)
