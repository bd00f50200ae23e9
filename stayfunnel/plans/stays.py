"""Stays in their hotels and in a traveler's calendar: overlaps, rooms, unusual nights.

A stay covers the nights from its check-in to the day before its check-out, so
one that starts on the day another ends shares no night with it. Counts per
night come from running sums over the days on which something changes, never
from pairs of stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.plans.reports import nightly_occupancy
from stayfunnel.session import fresh_dir
from stayfunnel.tables import Tables, write_table

HOTEL = ["city_id", "hotel_name"]


def _changes(stays: DataFrame, keys: list[str]) -> DataFrame:
    """Stays that start and that end per key and day, with their running counts up to and including the day."""
    days = stays.select(*keys, F.inline(F.array(
        F.struct(F.col("check_in").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("check_out").alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")))))
    days = days.groupBy(*keys, "day").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("*", F.sum("started").over(so_far).alias("all_started"), F.sum("ended").over(so_far).alias("all_ended"))


def overlapping_stays(booking_log: DataFrame) -> DataFrame:
    """Bookings that share a night with another booking of the same user.

    Of a user's stays, those that began before this one ends and hadn't ended
    when it begins overlap it.
    """
    stays = (booking_log.where(F.col("check_in") < F.col("check_out"))
             .select("booking_id", "user_name", "check_in", "check_out").distinct())
    days = _changes(stays, ["user_name"])
    by_day = Window.partitionBy("user_name").orderBy("day")
    crowded = F.when(F.col("all_started") - F.col("all_ended") >= 2, F.datediff(F.lead("day").over(by_day), "day")).otherwise(0)
    days = days.withColumn("crowded", crowded).select(
        "user_name", "day", "all_ended", (F.col("all_started") - F.col("started")).alias("started_before"),
        F.coalesce(F.sum("crowded").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("crowded_before"))
    first = days.select("user_name", F.col("day").alias("check_in"), F.col("all_ended").alias("gone"), F.col("crowded_before").alias("before_first"))
    after = days.select("user_name", F.col("day").alias("check_out"), "started_before", F.col("crowded_before").alias("before_after"))
    return (stays.join(first, ["user_name", "check_in"]).join(after, ["user_name", "check_out"])
            .select("booking_id", "user_name", "check_in", "check_out",
                    (F.col("started_before") - F.col("gone") - 1).cast("long").alias("overlaps"),
                    (F.col("before_after") - F.col("before_first")).cast("long").alias("shared_nights"))
            .where(F.col("overlaps") > 0))


def _place(stays: DataFrame, day: str, count: DataFrame, started: str, name: str) -> DataFrame:
    """Number a hotel's stays from 0 by ``day`` and booking id.

    Only stays of one day are sorted together; the stays before come from the
    running counts.
    """
    within = F.row_number().over(Window.partitionBy(*HOTEL, day).orderBy("booking_id"))
    before = count.select(*HOTEL, F.col("day").alias(day), (F.col(f"all_{started}") - F.col(started)).alias("_before"))
    return stays.withColumn("_within", within).join(before, [*HOTEL, day]).withColumn(
        name, (F.col("_before") + F.col("_within") - 1).cast("long")).drop("_before", "_within")


def room_assignment(booking_log: DataFrame, output: str) -> DataFrame:
    """A room number for every stay, using as few rooms as the fullest night needs.

    With ``peak`` stays on a hotel's fullest night, its first ``peak`` arrivals
    open the rooms, and arrival number ``i`` takes over from departure number
    ``i - peak``: that guest has left by then, or more than ``peak`` stays would
    share a night. So every stay points to the one before it in its room, and
    doubling the length of these pointers leads each to its room's first stay
    in a few rounds, however many stays a hotel has. ``output`` holds the rounds.
    """
    spark = booking_log.sparkSession
    stays = (booking_log.where(F.col("city_id").isNotNull() & (F.col("check_in") < F.col("check_out")))
             .select("booking_id", *HOTEL, "check_in", "check_out").distinct())
    days = write_table(_changes(stays, HOTEL), f"{output}/days")
    peaks = days.groupBy(*HOTEL).agg(F.max(F.col("all_started") - F.col("all_ended")).alias("peak"))
    placed = _place(_place(stays, "check_in", days, "started", "arrival"), "check_out", days, "ended", "departure")
    placed = write_table(placed.join(peaks, HOTEL), f"{output}/stays")

    leads_to = placed.select(*HOTEL, (F.col("departure") + F.col("peak")).alias("arrival"), F.col("arrival").alias("before"))
    first = F.col("arrival") < F.col("peak")
    links = write_table(placed.select(*HOTEL, "arrival", "peak").join(leads_to, [*HOTEL, "arrival"], "left").select(
        *HOTEL, "arrival", F.when(first, F.col("arrival")).otherwise(F.col("before")).alias("before"), first.alias("done")),
        f"{output}/links-0")
    turn = 0
    while not links.where(~F.col("done")).isEmpty():
        ahead = links.select(*HOTEL, F.col("arrival").alias("before"), F.col("before").alias("_next"), F.col("done").alias("_done"))
        moved = links.where(~F.col("done")).join(ahead, [*HOTEL, "before"]).select(
            *HOTEL, "arrival", F.col("_next").alias("before"), F.col("_done").alias("done"))
        turn += 1
        links = write_table(links.where("done").unionByName(moved), f"{output}/links-{turn}")
    return placed.join(links, [*HOTEL, "arrival"]).select(
        "booking_id", *HOTEL, "check_in", "check_out", (F.col("before") + 1).cast("int").alias("room"))


REFERENCE_WEEKS = (-4, -3, -2, -1, 1, 2, 3, 4)


def _median(values):
    """Mean of the two middle values of an array of even length."""
    ordered = F.array_sort(values)
    middle = len(REFERENCE_WEEKS) // 2
    return (F.element_at(ordered, middle) + F.element_at(ordered, middle + 1)) / 2


def unusual_demand_nights(booking_log: DataFrame, factor: float = 4) -> DataFrame:
    """Each city's nights against the median of the same weekday in the weeks around.

    ``unusual`` marks nights further from it than ``factor`` times the usual
    spread of those reference nights, which is taken as 1 at least.
    """
    occupied = nightly_occupancy(booking_log).select("city_id", "night", "stays")
    seasons = occupied.groupBy("city_id").agg(F.min("night").alias("first"), F.max("night").alias("last"))
    every = seasons.select("city_id", F.explode(F.sequence("first", "last")).alias("night"))
    nights = every.join(occupied, ["city_id", "night"], "left").withColumn("stays", F.coalesce("stays", F.lit(0).cast("long")))
    # one row a night, so seven rows are a week
    by_night = Window.partitionBy("city_id").orderBy("night")
    around = F.array(*[F.lag("stays", -7 * week, 0).over(by_night) for week in REFERENCE_WEEKS])
    nights = nights.withColumn("_around", around).withColumn("expected", _median("_around"))
    nights = nights.withColumn("spread", _median(F.transform("_around", lambda n: F.abs(n - F.col("expected")))))
    far = F.abs(F.col("stays") - F.col("expected")) > factor * F.greatest("spread", F.lit(1.0))
    return nights.select("city_id", "night", "stays", "expected", "spread", far.alias("unusual"))


def overlapping_stays_job(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_stays(Tables(spark, folder).booking_log)


def room_assignment_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return room_assignment(Tables(spark, folder).booking_log, output or fresh_dir(spark, "rooms"))


def unusual_demand_nights_job(spark: SparkSession, folder: str, factor: float = 4) -> DataFrame:
    return unusual_demand_nights(Tables(spark, folder).booking_log, factor)
