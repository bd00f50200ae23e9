"""Cities to suggest to a user, learnt from where others went on from the same city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.plans.city_flows import city_moves, known_city_searches
from stayfunnel.session import fresh_dir
from stayfunnel.sources.files import write_metric
from stayfunnel.tables import Tables, write_table

CUTOFF = "2025-10-01"
SUGGESTIONS = 5
#: Moves that a city's general popularity counts for beside the moves seen from the user's last city.
PRIOR_MOVES = 100
#: Best next cities that the model keeps for each city; popular cities fill up where a user knows these.
NEXT_CITIES = 10


def fit_next_cities(searches: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Store and return the model: ``popular`` (city_id, share, place) and ``next`` (from_city, city_id, moves).

    ``share`` is the part of all users who searched the city. Both tables
    have at most a few rows per city.
    """
    users = searches.select("user_name").distinct().count()
    popular = (searches.select("user_name", "city_id").distinct().groupBy("city_id")
               .agg((F.count(F.lit(1)) / F.lit(max(1, users))).alias("share")))
    # one row a city
    popular = write_table(popular.withColumn("place", F.row_number().over(Window.orderBy(F.desc("share"), "city_id"))), f"{output}/popular")
    flows = (city_moves(searches).groupBy("from_city", F.col("to_city").alias("city_id")).agg(F.count(F.lit(1)).alias("moves"))
             .join(popular, "city_id"))
    best = Window.partitionBy("from_city").orderBy(F.desc(F.col("moves") + PRIOR_MOVES * F.col("share")), "city_id")
    following = flows.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= NEXT_CITIES)
    return popular, write_table(following.select("from_city", "city_id", "moves"), f"{output}/next")


def suggest_cities(searches: DataFrame, popular: DataFrame, following: DataFrame) -> DataFrame:
    """Five cities new to each user of ``searches``, best first; fewer only if fewer are left.

    Candidates are the cities that follow the user's last one, and as many of
    the most popular cities as the user knows plus five, so that five new ones
    are among them.
    """
    known = searches.select("user_name", "city_id").distinct()
    users = known.groupBy("user_name").agg(F.count(F.lit(1)).cast("int").alias("cities")).join(
        searches.groupBy("user_name").agg(F.max(F.struct("ts", "search_id", "city_id"))["city_id"].alias("from_city")), "user_name")
    general = (users.select("user_name", F.explode(F.sequence(F.lit(1), F.col("cities") + SUGGESTIONS)).alias("place"))
               .join(popular.select("place", "city_id"), "place").select("user_name", "city_id", F.lit(0).cast("long").alias("moves")))
    own = users.join(following, "from_city").select("user_name", "city_id", "moves")
    new = (general.unionByName(own).groupBy("user_name", "city_id").agg(F.max("moves").alias("moves"))
           .join(known, ["user_name", "city_id"], "left_anti").join(popular, "city_id"))
    best = Window.partitionBy("user_name").orderBy(F.desc(F.col("moves") + PRIOR_MOVES * F.col("share")), "place")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SUGGESTIONS).select("user_name", "rank", "city_id")


def share_hit(suggested: DataFrame, known: DataFrame, later: DataFrame) -> DataFrame:
    """Users who later search a city new to them, and the share of them to whom one was suggested."""
    new = (later.select("user_name", "city_id").distinct().join(known.select("user_name", "city_id").distinct(), ["user_name", "city_id"], "left_anti")
           .join(suggested.select("user_name").distinct(), "user_name", "left_semi"))
    hits = suggested.select("user_name", "city_id").join(new, ["user_name", "city_id"], "left_semi").select("user_name").distinct()
    users = new.select("user_name").distinct().join(hits.withColumn("hit", F.lit(1)), "user_name", "left")
    return users.agg(F.count(F.lit(1)).alias("test_users"), F.avg(F.coalesce("hit", F.lit(0))).alias("share_hit"))


def city_recommendations_job(spark: SparkSession, folder: str, cutoff: str = CUTOFF, output: str | None = None) -> DataFrame:
    """Suggest from the searches before ``cutoff``; ``metric`` tells how many later searches were met."""
    out, t = output or fresh_dir(spark, "suggestions"), Tables(spark, folder)
    searches = write_table(known_city_searches(t.search_log, t.city_master), f"{out}/searches")
    before = F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")
    popular, following = fit_next_cities(searches.where(before), f"{out}/model")
    suggested = write_table(suggest_cities(searches.where(before), popular, following), f"{out}/suggested")
    write_metric(share_hit(suggested, searches.where(before), searches.where(~before)), f"{out}/metric")
    return suggested
