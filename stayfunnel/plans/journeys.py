"""Refinement journeys: a user's searches on one device chained by short gaps.

Ordered by (ts, search_id), a search starts a new journey when the gap to
the previous search of the same user and device exceeds ``gap_minutes``.
:func:`journey_refinement_paths` gives one row per journey of two or more
searches; :func:`journey_city_switches` counts the city changes between
consecutive searches of a journey.

A single agency desk can hold a large share of all searches on one device,
so the searches of a (user, device) pair are never sorted in one task.
They are cut into chunks of one hour of search time:

1. inside each chunk a window finds every search's predecessor;
2. one summary row per chunk (first, last, latest journey start) is enough
   to link chunks: a window over the summaries of one pair (at most one row
   per hour of the calendar) finds whether each chunk's first search starts
   a journey and which journey earlier rows continue;
3. a second window inside each chunk assigns every search its journey's
   start, and an ordinary aggregate summarises the journeys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.functions import booked_flag
from stayfunnel.operators.dedupe import distinct_searches
from stayfunnel.tables import Tables

PAIR = ["user_name", "device_id"]
CHUNK = PAIR + ["chunk_day", "chunk_hour"]


def assign_journeys(search_log: DataFrame, gap_minutes: int = 10, copies: bool = True) -> DataFrame:
    """Every distinct search with a user and a time, with its journey and predecessor.

    A log known to hold each search once needs no shuffle to find copies (``copies=False``).

    Columns: user_name, device_id, ts, search_id, city_id, booked, journey
    (struct of the journey's first ts and search_id), starts (whether the
    search opens its journey) and prev_city_id (city of the previous search
    of the same journey, NULL for the first).
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    s = search_log.select("search_id", "user_name", "device_id", "ts", "city_id", "bounced_at")
    s = ((distinct_searches(s) if copies else s)
         .where(F.col("user_name").isNotNull() & F.col("ts").isNotNull())
         .select(*PAIR, "ts", "search_id", "city_id", booked_flag().alias("booked"),
                 F.to_date("ts").alias("chunk_day"), F.hour("ts").alias("chunk_hour")))
    pos = F.struct("ts", "search_id")
    in_chunk = Window.partitionBy(*CHUNK).orderBy("ts", "search_id")

    # 1. predecessor inside the chunk; NULL marks the chunk's first search
    s = (s.withColumn("prev_ts", F.lag("ts").over(in_chunk))
          .withColumn("prev_city", F.lag("city_id").over(in_chunk)))
    s = s.withColumn("inner_start", F.col("prev_ts").isNotNull() & ((F.col("ts") - F.col("prev_ts")) > gap))

    # 2. link chunks through one summary row each
    chunks = (s.groupBy(*CHUNK)
              .agg(F.min(pos).alias("first"), F.max(F.struct("ts", "search_id", "city_id")).alias("last"),
                   F.max(F.when(F.col("inner_start"), pos)).alias("last_inner_start")))
    across = Window.partitionBy(*PAIR).orderBy("chunk_day", "chunk_hour")
    prev_last = F.lag(F.col("last.ts")).over(across)
    chunks = (chunks
              .withColumn("first_is_start", prev_last.isNull() | ((F.col("first.ts") - prev_last) > gap))
              .withColumn("prev_chunk_city", F.lag(F.col("last.city_id")).over(across)))
    chunks = chunks.withColumn(
        "latest_start", F.coalesce("last_inner_start", F.when(F.col("first_is_start"), F.col("first"))))
    carried = F.max("latest_start").over(across.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.withColumn(
        "head_journey", F.when(F.col("first_is_start"), F.col("first")).otherwise(carried))

    # 3. journey start and predecessor of every search
    s = s.join(chunks.select(*CHUNK, "first_is_start", "head_journey", "prev_chunk_city"), CHUNK)
    first_in_chunk = F.col("prev_ts").isNull()
    starts = F.when(first_in_chunk, F.col("first_is_start")).otherwise(F.col("inner_start"))
    running = F.max(F.when(starts, pos)).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    prev_city = F.when(starts, F.lit(None)).when(first_in_chunk, F.col("prev_chunk_city")) \
                 .otherwise(F.col("prev_city"))
    return s.select(*PAIR, "ts", "search_id", "city_id", "booked",
                    F.coalesce(running, F.col("head_journey")).alias("journey"),
                    starts.alias("starts"), prev_city.alias("prev_city_id"))


def _journey_summaries(assigned: DataFrame) -> DataFrame:
    per_city = (assigned.groupBy(*PAIR, "journey", "city_id")
                .agg(F.count(F.lit(1)).alias("n"), F.max("booked").alias("booked"),
                     F.max("ts").alias("ended_at"),
                     F.max(F.struct("ts", "search_id", "booked")).alias("last_step")))
    return (per_city.groupBy(*PAIR, "journey")
            .agg(F.sum("n").alias("steps"), F.count("city_id").alias("cities"),
                 F.max("booked").alias("booked"), F.max("ended_at").alias("ended_at"),
                 F.max("last_step").alias("last_step")))


def journey_refinement_paths(search_log: DataFrame, gap_minutes: int = 10) -> DataFrame:
    journeys = _journey_summaries(assign_journeys(search_log, gap_minutes))
    return (journeys.where(F.col("steps") >= 2)
            .select(*PAIR, F.col("journey.ts").alias("started_at"), "ended_at", "steps", "cities",
                    F.col("booked").cast("int").alias("booked"),
                    F.col("last_step.booked").cast("int").alias("last_step_booked")))


def journey_city_switches(search_log: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """City changes between consecutive searches of a refinement journey.

    One row per (from_city_id, to_city_id) pair of different, non-NULL city
    ids seen on consecutive searches of one journey: switches (how many such
    steps) and booked_journeys (how many of the journeys with such a step
    ended in a booking, that is with a booked last search).
    """
    assigned = assign_journeys(search_log, gap_minutes)
    outcome = _journey_summaries(assigned).select(*PAIR, "journey", F.col("last_step.booked").alias("journey_booked"))
    steps = assigned.where(F.col("prev_city_id").isNotNull() & F.col("city_id").isNotNull()
                           & (F.col("prev_city_id") != F.col("city_id")))
    return (steps.join(outcome, [*PAIR, "journey"])
            .groupBy(F.col("prev_city_id").alias("from_city_id"), F.col("city_id").alias("to_city_id"), *PAIR, "journey")
            .agg(F.count(F.lit(1)).alias("switches"), F.max("journey_booked").alias("journey_booked"))
            .groupBy("from_city_id", "to_city_id")
            .agg(F.sum("switches").alias("switches"),
                 F.sum("journey_booked").cast("long").alias("booked_journeys")))


def journey_refinement_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    return journey_refinement_paths(Tables(spark, folder).search_log)


def journey_city_switches_job(spark: SparkSession, folder: str) -> DataFrame:
    return journey_city_switches(Tables(spark, folder).search_log)
