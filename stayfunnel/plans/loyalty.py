"""How travelers' standing changes over time: loyalty tiers, and the way to a first booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.functions import loyalty_bucket
from stayfunnel.functions.buckets import LOYALTY_GOLD_MIN
from stayfunnel.plans.profile import DEFAULT_AS_OF
from stayfunnel.tables import Tables


def loyalty_tier_history(booking_log: DataFrame) -> DataFrame:
    """The periods of each booker's tiers; ``valid_to`` is NULL for the tier they have now.

    The highest tier is reached by a number of bookings, so no later booking
    changes a tier: as many of a user's first instants suffice, and an
    account with many bookings sends only those through the shuffle.
    """
    bookings = booking_log.where(F.col("user_name").isNotNull() & F.col("ts").isNotNull()).select("booking_id", "user_name", "ts").distinct()
    instants = bookings.groupBy("user_name", "ts").agg(F.count(F.lit(1)).alias("n"))
    totals = instants.groupBy("user_name").agg(F.sum("n").alias("total"))
    by_time = Window.partitionBy("user_name").orderBy("ts")
    early = instants.withColumn("_rank", F.row_number().over(by_time)).where(F.col("_rank") <= LOYALTY_GOLD_MIN)
    tiers = early.withColumn("so_far", F.sum("n").over(by_time)).withColumn("loyalty_bucket", loyalty_bucket("so_far"))
    tiers = tiers.withColumn("_before", F.lag("loyalty_bucket").over(by_time)).withColumn("_had", F.lag("so_far").over(by_time))
    starts = tiers.where(~F.col("loyalty_bucket").eqNullSafe(F.col("_before")))
    periods = starts.select("user_name", F.col("ts").alias("valid_from"), F.lead("ts").over(by_time).alias("valid_to"),
                            "loyalty_bucket", F.lead("_had").over(by_time).alias("_closed"))
    return periods.join(totals, "user_name").select(
        "user_name", "valid_from", "valid_to", "loyalty_bucket", F.coalesce("_closed", "total").alias("num_txn"))


def time_to_booking_curve(search_log: DataFrame, booking_log: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of travelers who have booked by each day after their first search.

    A Kaplan-Meier estimate: a traveler counts among those at risk on the days
    that were observed before ``as_of`` and on which they hadn't booked yet.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    firsts = (search_log.where(F.col("user_name").isNotNull() & (F.col("ts") < end)).groupBy("user_name")
              .agg(F.to_date(F.min("ts")).alias("start")))
    booked = booking_log.where(F.col("ts") < end).select("user_name", F.to_date("ts").alias("booked_on")).distinct()
    first_booking = (booked.join(firsts, "user_name").where(F.col("booked_on") >= F.col("start"))
                     .groupBy("user_name").agg(F.min("booked_on").alias("booked_on")))
    # the last day on which a traveler is at risk: that of the booking, or the last one observed
    travelers = firsts.join(first_booking, "user_name", "left").select(
        F.datediff(F.coalesce("booked_on", F.to_date(end - F.expr("INTERVAL '0.000001' SECOND"))), "start").alias("day"),
        F.col("booked_on").isNotNull().cast("long").alias("booked"))
    days = travelers.groupBy("day").agg(F.count(F.lit(1)).alias("leaving"), F.sum("booked").alias("booked"))
    # one row a day of the calendar at most
    onwards = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("at_risk", F.sum("leaving").over(onwards)).where(F.col("booked") > 0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", "at_risk", "booked",
                       (1 - F.product(1 - F.col("booked") / F.col("at_risk")).over(so_far)).alias("share_booked"))


def loyalty_tier_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty_tier_history(Tables(spark, folder).booking_log)


def time_to_booking_curve_job(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return time_to_booking_curve(t.search_log, t.booking_log, as_of)
