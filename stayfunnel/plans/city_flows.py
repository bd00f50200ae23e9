"""Where searchers move on to: city ranks and frequent paths."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.session import materialize
from stayfunnel.tables import Tables

DAMPING = 0.85
#: Largest relative error of a score.
PRECISION = 1e-4


def known_city_searches(search_log: DataFrame, city_master: DataFrame) -> DataFrame:
    """Distinct searches with a user, a time and a city that ``city_master`` holds."""
    searches = search_log.where(F.col("user_name").isNotNull() & F.col("ts").isNotNull()).select("search_id", "user_name", "ts", "city_id").distinct()
    return searches.join(city_master.select("city_id").distinct(), "city_id", "left_semi")


def city_moves(searches: DataFrame) -> DataFrame:
    """``user_name``, ``from_city`` and ``to_city`` of neighbouring searches of a user in different cities, each once.

    Searches are ordered within each hour; one row per hour links the hours,
    so an account with many searches is never sorted in one task.
    """
    hour = ["user_name", "_hour"]
    order = F.struct("ts", "search_id", "city_id")
    rows = searches.withColumn("_hour", F.date_trunc("hour", "ts"))
    before = F.lag("city_id").over(Window.partitionBy(*hour).orderBy("ts", "search_id"))
    inside = rows.select("user_name", before.alias("from_city"), F.col("city_id").alias("to_city")).where("from_city IS NOT NULL")
    hours = rows.groupBy(*hour).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    across = hours.select("user_name", F.lag("last.city_id").over(Window.partitionBy("user_name").orderBy("_hour")).alias("from_city"),
                          F.col("first.city_id").alias("to_city"))
    return inside.unionByName(across).where(F.col("from_city") != F.col("to_city")).distinct()


def city_flow_rank(search_log: DataFrame, city_master: DataFrame) -> DataFrame:
    """Inflow, outflow and score of every city that searchers move from or to.

    A score is the long-run share of time in the city of someone who mostly
    follows the searchers' moves and now and then starts anywhere. Rounds
    repeat until what is left to change can't shift any score by more than
    0.01 %.
    """
    flows = materialize(city_moves(known_city_searches(search_log, city_master))
                        .groupBy("from_city", "to_city").agg(F.count(F.lit(1)).alias("flow")))
    side = lambda city, total: flows.groupBy(F.col(city).alias("city_id")).agg(F.sum("flow").alias(total))
    zero = F.lit(0).cast("long")
    cities = side("from_city", "outflow").join(side("to_city", "inflow"), "city_id", "full").select(
        "city_id", F.coalesce("inflow", zero).alias("inflow"), F.coalesce("outflow", zero).alias("outflow"))
    cities = materialize(cities)
    n = cities.count()
    if not n:
        return cities.withColumn("score", F.lit(None).cast("double"))
    shares = materialize(flows.join(cities.select(F.col("city_id").alias("from_city"), "outflow"), "from_city")
                         .select("from_city", "to_city", (F.col("flow") / F.col("outflow")).alias("share"))).persist()
    scores = cities.withColumn("score", F.lit(1.0 / n))
    while True:
        idle = scores.where("outflow = 0").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        arriving = (shares.join(scores.select(F.col("city_id").alias("from_city"), "score"), "from_city")
                    .groupBy(F.col("to_city").alias("city_id")).agg(F.sum(F.col("share") * F.col("score")).alias("arriving")))
        rest = (1 - DAMPING) / n + DAMPING * idle / n
        moved = materialize(scores.withColumnRenamed("score", "before").join(arriving, "city_id", "left").withColumn(
            "score", rest + DAMPING * F.coalesce("arriving", F.lit(0.0))))
        change = moved.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = moved.select("city_id", "inflow", "outflow", "score")
        # all later changes add up to at most this much, and no score is below (1 - DAMPING) / n
        if change * DAMPING / (1 - DAMPING) <= PRECISION * (1 - DAMPING) / n:
            shares.unpersist()
            return scores


def frequent_city_paths(search_log: DataFrame, city_master: DataFrame, min_share: float = 0.005, min_users: int = 3) -> DataFrame:
    """Ordered city sequences, neighbours differing, that many users search one after the other.

    Only cities that enough users search can be on such a path, and searches
    that repeat the city of the instant before add nothing to any path; both
    go before a user's searches become one sequence for ``PrefixSpan``.
    """
    searches = known_city_searches(search_log, city_master).select("user_name", "ts", "city_id").distinct()
    total = searches.select("user_name").distinct().count()
    least = max(min_users / max(1, total), min_share)
    users = searches.select("user_name", "city_id").distinct().groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    enough = users.where((F.col("n") >= min_users) & (F.col("n") / F.lit(total) >= min_share))
    # few at any size: at most the mean number of cities that a user searches, divided by min_share
    instants = (searches.join(F.broadcast(enough.select("city_id")), "city_id", "left_semi").groupBy("user_name", "ts")
                .agg(F.array_sort(F.collect_set("city_id")).alias("cities")))
    before = F.lag("cities").over(Window.partitionBy("user_name").orderBy("ts"))
    changes = instants.withColumn("_before", before).where((F.size("cities") > 1) | ~F.col("cities").eqNullSafe(F.col("_before")))
    sequences = (changes.groupBy("user_name").agg(F.array_sort(F.collect_list(F.struct("ts", "cities"))).alias("steps"))
                 .select(F.col("steps.cities").alias("sequence")))
    # a hair less than the least share, so that rounding loses no path; the exact test follows
    found = (PrefixSpan(minSupport=least * (1 - 1e-9), maxPatternLength=2 ** 31 - 1)
             .findFrequentSequentialPatterns(materialize(sequences)))
    path = F.flatten("sequence")
    differ = F.forall(F.sequence(F.lit(1), F.size(path) - 1), lambda i: F.element_at(path, i) != F.element_at(path, i + 1))
    single = F.forall("sequence", lambda cities: F.size(cities) == 1)
    return (found.where(single & (F.size("sequence") > 1)).where(differ)
            .select(path.alias("path"), F.col("freq").alias("users"), (F.col("freq") / F.lit(total)).alias("share"))
            .where((F.col("users") >= min_users) & (F.col("share") >= min_share)))


def city_flow_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return city_flow_rank(t.search_log, t.city_master)


def frequent_city_paths_job(spark: SparkSession, folder: str, min_share: float = 0.005) -> DataFrame:
    t = Tables(spark, folder)
    return frequent_city_paths(t.search_log, t.city_master, min_share)
