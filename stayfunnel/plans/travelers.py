"""Who the travelers are, and which cities they compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.operators.groups import group_leaders, star_links
from stayfunnel.plans.quality import normalised_name
from stayfunnel.session import fresh_dir
from stayfunnel.tables import Tables, write_table

SUGGESTED_CITIES = 5
#: Cities of one searcher that are paired in one row; more are cut into blocks.
CITY_BLOCK = 256


def resolve_travelers(search_log: DataFrame, booking_log: DataFrame) -> DataFrame:
    """User names that share a device or differ only in spelling become one traveler.

    A traveler is named by the smallest user name of the group.
    """
    users = (search_log.select("user_name").unionByName(booking_log.select("user_name"))
             .where(F.col("user_name").isNotNull()).distinct())
    # stored, since the names are needed for the links and again for the result
    users = write_table(users, f"{fresh_dir(search_log.sparkSession, 'users')}/users")
    on_devices = search_log.where(F.col("user_name").isNotNull() & F.col("device_id").isNotNull())
    links = (star_links(on_devices, "device_id", "user_name")
             .unionByName(star_links(users.withColumn("spelling", normalised_name()), "spelling", "user_name")))
    leaders = group_leaders(links)
    sizes = leaders.groupBy("leader").agg((F.count(F.lit(1)) + 1).alias("user_names"))
    return (users.join(leaders.withColumnRenamed("node", "user_name"), "user_name", "left")
            .withColumn("traveler", F.coalesce("leader", "user_name"))
            .join(sizes.withColumnRenamed("leader", "traveler"), "traveler", "left")
            .select("user_name", "traveler", F.coalesce("user_names", F.lit(1)).cast("long").alias("user_names")))


def _block_pairs(cities: str, size: int):
    """All pairs of blocks of a sorted array, each block with itself included."""
    starts = F.sequence(F.lit(1), F.size(cities), F.lit(size))
    return F.flatten(F.transform(starts, lambda i: F.transform(
        F.filter(starts, lambda j: j >= i),
        lambda j: F.struct(F.slice(cities, i, size).alias("a"), F.slice(cities, j, size).alias("b")))))


def also_searched_cities(search_log: DataFrame, city_master: DataFrame, n: int = SUGGESTED_CITIES,
                         block: int = CITY_BLOCK) -> DataFrame:
    """For each city, the ``n`` others that share the largest part of their searchers with it.

    Searchers with the same set of cities are counted once with a weight. The
    set of a searcher who looked everywhere is cut into blocks, whose pairs
    are spread over the cluster. Pairs are summed before they are shuffled.
    """
    seen = (search_log.where(F.col("user_name").isNotNull()).select("user_name", "city_id").distinct()
            .join(city_master.select("city_id").distinct(), "city_id", "left_semi"))
    searchers = seen.groupBy("city_id").agg(F.count(F.lit(1)).alias("users"))
    sets = (seen.groupBy("user_name").agg(F.sort_array(F.collect_set("city_id")).alias("cities"))
            .groupBy("cities").agg(F.count(F.lit(1)).alias("users")).where(F.size("cities") > 1))
    blocks = sets.select("users", F.explode(_block_pairs("cities", block)).alias("pair")).hint("repartition")
    shared = (blocks.select("users", "pair.b", F.explode("pair.a").alias("city_id"))
              .select("users", "city_id", F.explode("b").alias("other_city_id"))
              .where(F.col("city_id") < F.col("other_city_id"))
              .groupBy("city_id", "other_city_id").agg(F.sum("users").alias("shared_users")))
    scored = (shared.join(searchers.withColumnRenamed("users", "own"), "city_id")
              .join(searchers.select(F.col("city_id").alias("other_city_id"), F.col("users").alias("others")),
                    "other_city_id")
              .withColumn("similarity", F.col("shared_users") / (F.col("own") + F.col("others") - F.col("shared_users"))))
    both_ways = scored.select(F.inline(F.array(
        F.struct("city_id", "other_city_id", "shared_users", "similarity"),
        F.struct(F.col("other_city_id").alias("city_id"), F.col("city_id").alias("other_city_id"),
                 "shared_users", "similarity"))))
    order = Window.partitionBy("city_id").orderBy(F.desc("similarity"), "other_city_id")
    return (both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("city_id", "rank", "other_city_id", "shared_users", "similarity"))


def resolve_travelers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return resolve_travelers(t.search_log, t.booking_log)


def also_searched_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return also_searched_cities(t.search_log, t.city_master)
