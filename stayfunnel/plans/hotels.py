"""Monthly results of each hotel: occupancy, busiest night, revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.functions import parse_amount, room_nights, safe_ratio
from stayfunnel.tables import Tables


def hotel_monthly_performance(booking_log: DataFrame, hotel_rooms: DataFrame) -> DataFrame:
    """One row per hotel and month in which a room was taken.

    A stay is cut at the month ends. Each part opens a room on its first day
    and frees it on the day after its last night; the running sum over those
    days (at most 32 a month) gives the rooms taken.
    """
    stays = (booking_log.where(F.col("city_id").isNotNull() & (F.col("check_in") < F.col("check_out")))
             .select("booking_id", "city_id", "hotel_name", "check_in", "check_out", "booking_amount").distinct()
             .withColumn("nightly", safe_ratio(F.coalesce(parse_amount(), F.lit(0)), room_nights())))
    months = F.sequence(F.trunc("check_in", "month"), F.trunc(F.date_sub("check_out", 1), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    parts = (stays.withColumn("month", F.explode(months))
             .withColumn("first", F.greatest("check_in", "month"))
             .withColumn("after", F.least("check_out", F.add_months("month", 1)))
             .withColumn("nights", F.datediff("after", "first").cast("long")))
    events = parts.select("city_id", "hotel_name", "month", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change"), "nights",
                 (F.col("nightly") * F.col("nights")).alias("revenue")),
        F.struct(F.col("after").alias("day"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("nights"),
                 F.lit(0.0).alias("revenue")))))
    hotel_month = ["city_id", "hotel_name", "month"]
    days = events.groupBy(*hotel_month, "day").agg(
        F.sum("change").alias("change"), F.sum("nights").alias("nights"), F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy(*hotel_month).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    taken = (days.withColumn("taken", F.sum("change").over(so_far)).groupBy(*hotel_month)
             .agg(F.sum("nights").alias("room_nights"), F.max("taken").alias("peak_rooms"),
                  F.sum("revenue").alias("revenue")))
    rooms = hotel_rooms.where(F.col("rooms") >= 1).select("city_id", "hotel_name", "rooms").distinct()
    capacity = F.col("rooms") * F.dayofmonth(F.last_day("month")).cast("long")
    return taken.join(rooms, ["city_id", "hotel_name"], "left").select(
        *hotel_month, "rooms", "room_nights", "peak_rooms", safe_ratio("room_nights", capacity).alias("occupancy"),
        "revenue", safe_ratio("revenue", capacity).alias("revenue_per_room"))


def hotel_monthly_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hotel_monthly_performance(t.booking_log, t.hotel_rooms)
