"""Each user's favourite booked city.

Both variants are two stacked hash aggregates (user and city, then user), so
a heavy user is reduced map-side; there is no window over a user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def favourite_city(search_log: DataFrame) -> DataFrame:
    """The booked city with the greatest id per user (NULL ids only if all are NULL).

    Among several names seen with the chosen id, the smallest non-NULL one.
    Copies of a search change neither a maximum nor a minimum, so no dedupe
    is needed.
    """
    booked = search_log.where((F.col("bounced_at") == 0) & F.col("user_name").isNotNull())
    per_city = booked.groupBy("user_name", "city_id").agg(F.min("city_name").alias("city_name"))
    best = F.max(F.struct(F.col("city_id").isNotNull().alias("has_id"), "city_id", "city_name"))
    return (per_city.groupBy("user_name").agg(best.alias("b"))
            .select("user_name", F.col("b.city_id").alias("city_id"),
                    F.col("b.city_name").alias("city_name")))


def favourite_city_by_frequency(search_log: DataFrame) -> DataFrame:
    """The city id a user booked most often; ties go to the greatest id."""
    booked = (search_log
              .where((F.col("bounced_at") == 0) & F.col("user_name").isNotNull()
                     & F.col("city_id").isNotNull())
              .select("user_name", "city_id", "search_id"))
    per_city = (booked.groupBy("user_name", "city_id")
                .agg(F.count_distinct("search_id").alias("bookings")))
    best = F.max(F.struct("bookings", "city_id"))
    return (per_city.groupBy("user_name").agg(best.alias("b"))
            .select("user_name", F.col("b.city_id").alias("city_id"),
                    F.col("b.bookings").alias("bookings")))
