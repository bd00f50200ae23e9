"""Repairing hotel names: the listed name nearest to one that was booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.operators.joins import left_join
from stayfunnel.tables import Tables

#: Listed names that one row compares a booked name with.
NAMES_PER_BLOCK = 256


def hotel_name_matches(booking_log: DataFrame, hotel_map: DataFrame) -> DataFrame:
    """For each booked hotel that its city doesn't list, the listed name fewest edits away.

    A city's names travel in blocks, so a booked name meets a block as one row
    and keeps only the block's best. Of equally near names the first in text
    order is taken; a city without listed hotels gives NULLs.
    """
    listed = hotel_map.where(F.col("city_id").isNotNull() & F.col("hotel_name").isNotNull()).select("city_id", "hotel_name").distinct()
    booked = (booking_log.where(F.col("city_id").isNotNull()).select("booking_id", "city_id", "hotel_name").distinct()
              .groupBy("city_id", "hotel_name").agg(F.count(F.lit(1)).alias("bookings")))
    missing = booked.join(listed, ["city_id", "hotel_name"], "left_anti")
    sizes = listed.groupBy("city_id").agg(F.ceil(F.count(F.lit(1)) / NAMES_PER_BLOCK).alias("blocks"))
    blocks = (listed.join(sizes, "city_id").withColumn("block", F.pmod(F.xxhash64("hotel_name"), "blocks"))
              .groupBy("city_id", "block").agg(F.collect_list("hotel_name").alias("names")))
    nearest = F.array_min(F.transform("names", lambda name: F.struct(
        F.levenshtein(name, F.col("hotel_name")).alias("distance"), name.alias("name"))))
    best = (left_join(missing, blocks, "city_id").withColumn("best", nearest)
            .groupBy("city_id", "hotel_name").agg(F.first("bookings").alias("bookings"), F.min("best").alias("best")))
    return best.select("city_id", "hotel_name", "bookings", F.col("best.name").alias("nearest_name"), F.col("best.distance").alias("distance"))


def hotel_name_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hotel_name_matches(t.booking_log, t.hotel_map)
