"""Hotel catalog: every hotel's key with its city's type.

Both inputs are dimension tables. No broadcast is forced: Spark broadcasts
the city side when its measured size is under the broadcast threshold and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayfunnel.functions import hotel_key


def _keyed_hotels(hotel_map: DataFrame) -> DataFrame:
    return (hotel_map.select(hotel_key().alias("hotel_key"), "hotel_name", "city_id", "city_name")
            .where(F.col("hotel_key").isNotNull())
            .distinct())


def hotel_catalog(hotel_map: DataFrame, city_master: DataFrame) -> DataFrame:
    """One row per hotel key whose city id is in the city master (joined by id)."""
    cities = city_master.select("city_id", "city_type").dropDuplicates(["city_id"])
    return (_keyed_hotels(hotel_map)
            .join(cities, "city_id", "inner")
            .groupBy("hotel_key")
            .agg(F.max("hotel_name").alias("hotel_name"), F.max("city_id").alias("city_id"),
                 F.max("city_name").alias("city_name"), F.max("city_type").alias("city_type")))


def hotel_catalog_by_name(hotel_map: DataFrame, city_master: DataFrame) -> DataFrame:
    """Hotels matched to cities by city *name*; a shared name matches every such city."""
    cities = (city_master.where(F.col("city_name").isNotNull())
              .select("city_name", F.col("city_id").alias("matched_city_id"), "city_type")
              .distinct())
    return (_keyed_hotels(hotel_map)
            .join(cities, "city_name", "inner")
            .groupBy("hotel_key", "matched_city_id")
            .agg(F.max("hotel_name").alias("hotel_name"), F.max("city_id").alias("city_id"),
                 F.max("city_type").alias("city_type"))
            .select("hotel_key", "hotel_name", "city_id", "matched_city_id", "city_type"))
