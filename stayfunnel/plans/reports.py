"""Funnel, revenue and demand reports over the search and booking logs.

Every report counts logical records (one row per search_id or booking_id)
and is a hash aggregate after at most one join to a dimension table, so map-
side partial aggregation absorbs heavy users and popular cities. Ranked
reports rank the already aggregated rows; global shares divide by a scalar
subquery, never by a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.functions import (
    booked_flag, iso_weekday, lead_bucket, month_start, nightly_price, parse_amount, price_bucket,
    room_nights,
)
from stayfunnel.operators.dedupe import distinct_bookings, distinct_searches
from stayfunnel.operators.joins import left_join
from stayfunnel.operators.sessions import session_totals, sessions
from stayfunnel.tables import Tables


def _rate(booked="booked", total="searches"):
    return (F.col(booked) / F.col(total)).cast("double")


def _city_types(city_master: DataFrame) -> DataFrame:
    return city_master.select("city_id", "city_type").dropDuplicates(["city_id"])


def _conversion(df: DataFrame, keys: list[str], extra=()) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("searches"), F.sum(booked_flag()).cast("long").alias("booked"),
                 *extra)
            .withColumn("rate", _rate()))


def conversion_by_city_type(search_log: DataFrame, city_master: DataFrame) -> DataFrame:
    """Search booking rate and searchers for business versus leisure cities."""
    s = distinct_searches(search_log.select("search_id", "city_id", "bounced_at", "user_name"))
    # one row per city and searcher before the dimension join: a popular city
    # reaches the join as its distinct searchers, not as all of its searches
    per_user = (s.groupBy("city_id", "user_name")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(booked_flag()).alias("b")))
    typed = (left_join(per_user, _city_types(city_master), "city_id")
             .withColumn("city_type", F.coalesce("city_type", F.lit("NA"))))
    return (typed.groupBy("city_type")
            .agg(F.sum("n").alias("searches"), F.sum("b").cast("long").alias("booked"),
                 F.count_distinct("user_name").alias("searchers"))
            .withColumn("rate", _rate())
            .select("city_type", "searches", "booked", "rate", "searchers"))


def conversion_by_flavor(search_log: DataFrame) -> DataFrame:
    """Search booking rate by app flavor, spellings normalised."""
    s = distinct_searches(search_log.select("search_id", "flavor", "bounced_at"))
    norm = F.lower(F.trim("flavor"))
    flavor = F.when(norm == "android", "Android").when(norm == "ios", "IOS").otherwise("unknown")
    return (_conversion(s.withColumn("flavor", flavor), ["flavor"])
            .select("flavor", "searches", "booked", "rate"))


def conversion_by_party_size(search_log: DataFrame) -> DataFrame:
    """Search booking rate and mean stay by guests and rooms requested."""
    s = distinct_searches(search_log.select("search_id", "num_people", "num_rooms", "bounced_at",
                                            "check_in", "check_out"))
    return (_conversion(s, ["num_people", "num_rooms"],
                        [F.avg(room_nights()).alias("mean_stay")])
            .select("num_people", "num_rooms", "searches", "booked", "rate", "mean_stay"))


def conversion_by_lead_bucket(search_log: DataFrame) -> DataFrame:
    """Session booking rate by lead-time band of the session."""
    return (sessions(search_log)
            .groupBy(lead_bucket("ap_period", negative="negative").alias("ap_bucket"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("txn").cast("long").alias("booked"))
            .withColumn("rate", _rate("booked", "sessions")))


def session_abandonment_by_step(search_log: DataFrame) -> DataFrame:
    """Sessions by their total number of searches, and how many ended without a booking."""
    return (session_totals(search_log)
            .groupBy("searches")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.when(F.col("txn") == 0, 1).otherwise(0)).cast("long").alias("abandoned"))
            .withColumn("abandon_rate", (F.col("abandoned") / F.col("sessions")).cast("double")))


def device_flavor_drift(search_log: DataFrame) -> DataFrame:
    """Devices seen with more than one app flavor (after trimming and ignoring case).

    A device id belongs to one app install, so two flavors point to shared or
    re-registered ids. One row per such device: its normalised flavors
    (sorted) and its searches.
    """
    s = distinct_searches(search_log.select("search_id", "device_id", "flavor"))
    norm = F.lower(F.trim("flavor"))
    per_flavor = (s.groupBy("device_id", norm.alias("flavor"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_flavor.groupBy("device_id")
            .agg(F.count("flavor").alias("k"), F.sort_array(F.collect_list("flavor")).alias("flavors"),
                 F.sum("n").alias("searches"))
            .where(F.col("k") >= 2)
            .select("device_id", "flavors", "searches"))


def weekly_search_rhythm(search_log: DataFrame) -> DataFrame:
    """Searches and booking rate by weekday (1 = Monday) and hour of the search."""
    s = (distinct_searches(search_log.select("search_id", "ts", "bounced_at"))
         .where(F.col("ts").isNotNull())
         .select(iso_weekday("ts").alias("weekday"), F.hour("ts").alias("hour"), "bounced_at"))
    return _conversion(s, ["weekday", "hour"]).select("weekday", "hour", "searches", "booked", "rate")


def top_searchers(search_log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most searches, with their share of all searches."""
    s = distinct_searches(search_log.select("search_id", "user_name", "bounced_at", "device_id"))
    total = s.agg(F.count(F.lit(1))).scalar()
    top = (s.where(F.col("user_name").isNotNull())
           .groupBy("user_name")
           .agg(F.count(F.lit(1)).alias("searches"), F.sum(booked_flag()).cast("long").alias("booked"),
                F.count_distinct("device_id").alias("devices"))
           .orderBy(F.desc("searches"), F.asc("user_name"))
           .limit(k))
    order = Window.orderBy(F.desc("searches"), F.asc("user_name"))
    return top.select(F.row_number().over(order).alias("rank"), "user_name", "searches", "booked",
                      "devices", (F.col("searches") / total).cast("double").alias("share"))


def top_cities_by_searches(search_log: DataFrame, city_master: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most searched city ids with name, type and booking rate."""
    s = distinct_searches(search_log.select("search_id", "city_id", "bounced_at"))
    top = (_conversion(s.where(F.col("city_id").isNotNull()), ["city_id"])
           .orderBy(F.desc("searches"), F.asc("city_id"))
           .limit(k))
    names = city_master.select("city_id", "city_name", "city_type").dropDuplicates(["city_id"])
    order = Window.orderBy(F.desc("searches"), F.asc("city_id"))
    return (top.join(names, "city_id", "left")
            .select(F.row_number().over(order).alias("rank"), "city_id", "city_name", "city_type",
                    "searches", "booked", "rate"))


def _priced_bookings(booking_log: DataFrame) -> DataFrame:
    return (distinct_bookings(booking_log)
            .withColumn("amount", parse_amount("booking_amount")))


def daily_city_funnel(search_log: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Per city and day: searches, booked searches, searchers, bookings, revenue."""
    s = (distinct_searches(search_log.select("search_id", "city_id", "ts", "bounced_at", "user_name"))
         .where(F.col("ts").isNotNull() & F.col("city_id").isNotNull())
         .groupBy("city_id", F.to_date("ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("searches"),
              F.sum(booked_flag()).cast("long").alias("booked_searches"),
              F.count_distinct("user_name").alias("searchers")))
    b = (_priced_bookings(booking_log.select("booking_id", "city_id", "ts", "booking_amount"))
         .where(F.col("ts").isNotNull() & F.col("city_id").isNotNull())
         .groupBy("city_id", F.to_date("ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("bookings"), F.sum("amount").cast("long").alias("revenue")))
    zero = F.lit(0).cast("long")
    return (s.join(b, ["city_id", "day"], "full")
            .select("city_id", "day",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ["searches", "booked_searches", "searchers", "bookings", "revenue"]]))


def monthly_revenue_by_city_type(booking_log: DataFrame, city_master: DataFrame) -> DataFrame:
    """Bookings, room nights and revenue per month and city type."""
    b = (_priced_bookings(booking_log.select("booking_id", "city_id", "ts", "room_nights",
                                             "booking_amount"))
         .where(F.col("ts").isNotNull()))
    # sums per city and month first; only those rows meet the city dimension
    per_city = (b.groupBy("city_id", month_start("ts").alias("month"))
                .agg(F.count(F.lit(1)).alias("bookings"), F.sum("room_nights").alias("room_nights"),
                     F.sum("amount").alias("revenue"), F.count("amount").alias("priced")))
    typed = per_city.join(_city_types(city_master), "city_id", "left")
    zero = F.lit(0).cast("long")
    return (typed.groupBy("month", F.coalesce("city_type", F.lit("NA")).alias("city_type"))
            .agg(F.sum("bookings").alias("bookings"),
                 F.coalesce(F.sum("room_nights").cast("long"), zero).alias("room_nights"),
                 F.coalesce(F.sum("revenue").cast("long"), zero).alias("revenue"),
                 F.sum("priced").alias("priced")))


def top_hotels_by_revenue(booking_log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-earning hotel names per city id."""
    per_hotel = (_priced_bookings(booking_log.select("booking_id", "city_id", "hotel_name",
                                                     "booking_amount"))
                 .where(F.col("city_id").isNotNull() & F.col("amount").isNotNull())
                 .groupBy("city_id", "hotel_name")
                 .agg(F.sum("amount").cast("long").alias("revenue"),
                      F.count(F.lit(1)).alias("bookings")))
    order = Window.partitionBy("city_id").orderBy(F.desc("revenue"), F.asc("hotel_name"))
    return (per_hotel.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("city_id", "rank", "hotel_name", "revenue", "bookings"))


def nightly_occupancy(booking_log: DataFrame) -> DataFrame:
    """Booked stays and arrivals per city and night.

    A stay adds +1 on its check-in day and -1 on its check-out day. Those
    events are counted per city and day, a running sum over each city's
    event days (at most two per calendar day) gives the stays in force, and
    only then is each occupied interval expanded into its nights. The work
    follows the number of occupied city-nights, not bookings times stay
    length, so a corrupt multi-year stay cannot blow up the job.
    """
    b = (distinct_bookings(booking_log.select("booking_id", "city_id", "check_in", "check_out"))
         .where(F.col("city_id").isNotNull() & (F.col("check_out") > F.col("check_in"))))
    events = (b.select("city_id", F.col("check_in").alias("day"), F.lit(1).alias("delta"),
                       F.lit(1).alias("arrival"))
              .unionByName(b.select("city_id", F.col("check_out").alias("day"), F.lit(-1).alias("delta"),
                                    F.lit(0).alias("arrival"))))
    per_day = (events.groupBy("city_id", "day")
               .agg(F.sum("delta").alias("delta"), F.sum("arrival").alias("arrivals")))
    w = Window.partitionBy("city_id").orderBy("day")
    per_day = (per_day
               .withColumn("stays", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("next_day", F.lead("day").over(w)))
    nights = (per_day.where(F.col("stays") > 0)
              .select("city_id", "day", "stays", "arrivals",
                      F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("night")))
    return nights.select(
        "city_id", "night", F.col("stays").cast("long").alias("stays"),
        F.when(F.col("night") == F.col("day"), F.col("arrivals")).otherwise(0).cast("long").alias("arrivals"))


def nightly_price_bands(booking_log: DataFrame) -> DataFrame:
    """Bookings and mean nightly price per price band, gaps named 'gap'."""
    b = (_priced_bookings(booking_log.select("booking_id", "room_nights", "booking_amount"))
         .withColumn("price", nightly_price("amount", "room_nights")))
    return (b.groupBy(price_bucket("price", other="gap").alias("band"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.avg("price").alias("mean_price")))


def booking_cohort_retention(booking_log: DataFrame) -> DataFrame:
    """Users of each first-booking month who book again k months later.

    Users are reduced to their distinct booking months first, so the window
    that finds each user's cohort sees at most one row per month per user.
    """
    months = (booking_log.where(F.col("ts").isNotNull())
              .select("user_name", month_start("ts").alias("month"))
              .distinct())
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_name")))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month")).cast("int")
    active = (months.groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    sizes = (active.where(F.col("month_offset") == 0)
             .select("cohort_month", F.col("active_users").alias("cohort_size")))
    return (active.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "month_offset", "active_users", "cohort_size"))


def booking_gap_stats(booking_log: DataFrame) -> DataFrame:
    """Per repeat booker: number, mean, shortest and longest gap in days.

    Bookings are first counted per user and day. Gaps inside a day are 0,
    and the other gaps are between consecutive booking days, so the window
    runs over distinct days (bounded by the calendar), not over bookings.
    """
    per_day = (distinct_bookings(booking_log.select("booking_id", "user_name", "ts"))
               .where(F.col("ts").isNotNull())
               .groupBy("user_name", F.to_date("ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("user_name").orderBy("day")
    per_day = per_day.withColumn("step", F.datediff("day", F.lag("day").over(w)))
    per_user = (per_day.groupBy("user_name")
                .agg(F.sum("n").alias("bookings"), F.min("day").alias("first_day"),
                     F.max("day").alias("last_day"), F.max("n").alias("max_n"),
                     F.min("step").alias("min_step"), F.max("step").alias("max_step"))
                .where(F.col("bookings") >= 2))
    gaps = F.col("bookings") - 1
    return per_user.select(
        "user_name",
        gaps.alias("gaps"),
        (F.datediff("last_day", "first_day") / gaps).cast("double").alias("mean_gap"),
        F.when(F.col("max_n") >= 2, 0).otherwise(F.col("min_step")).cast("int").alias("min_gap"),
        F.coalesce("max_step", F.lit(0)).cast("int").alias("max_gap"),
    )


def hotel_coverage(hotel_map: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Per city: hotels listed, hotels with a uuid, booked hotel names, unmapped bookings."""
    listed = (hotel_map.where(F.col("city_id").isNotNull() & F.col("hotel_name").isNotNull())
              .groupBy("city_id", "hotel_name")
              .agg(F.max(F.col("hotel_uuid").isNotNull().cast("int")).alias("has_uuid")))
    per_city = (listed.groupBy("city_id")
                .agg(F.count(F.lit(1)).alias("hotels"), F.sum("has_uuid").cast("long").alias("with_uuid")))
    booked = (distinct_bookings(booking_log.select("booking_id", "city_id", "hotel_name"))
              .where(F.col("city_id").isNotNull())
              .groupBy("city_id", "hotel_name")
              .agg(F.count(F.lit(1)).alias("bookings")))
    mapped = listed.select("city_id", "hotel_name", F.lit(True).alias("mapped"))
    booked_city = (booked.join(mapped, ["city_id", "hotel_name"], "left")
                   .groupBy("city_id")
                   .agg(F.count(F.lit(1)).alias("booked_hotels"),
                        F.sum(F.when(F.col("mapped").isNull(), F.col("bookings")).otherwise(0))
                        .cast("long").alias("unmapped_bookings")))
    zero = F.lit(0).cast("long")
    return (per_city.join(booked_city, "city_id", "full")
            .select("city_id", *[F.coalesce(c, zero).alias(c) for c in
                                 ["hotels", "with_uuid", "booked_hotels", "unmapped_bookings"]]))


# Jobs over a folder -----------------------------------------------------------------

def conversion_by_city_type_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return conversion_by_city_type(t.search_log, t.city_master)


def conversion_by_flavor_job(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_by_flavor(Tables(spark, folder).search_log)


def conversion_by_party_size_job(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_by_party_size(Tables(spark, folder).search_log)


def conversion_by_lead_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_by_lead_bucket(Tables(spark, folder).search_log)


def weekly_search_rhythm_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_search_rhythm(Tables(spark, folder).search_log)


def top_searchers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_searchers(Tables(spark, folder).search_log)


def top_cities_by_searches_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_cities_by_searches(t.search_log, t.city_master)


def daily_city_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return daily_city_funnel(t.search_log, t.booking_log)


def monthly_revenue_by_city_type_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return monthly_revenue_by_city_type(t.booking_log, t.city_master)


def top_hotels_by_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_hotels_by_revenue(Tables(spark, folder).booking_log)


def nightly_occupancy_job(spark: SparkSession, folder: str) -> DataFrame:
    return nightly_occupancy(Tables(spark, folder).booking_log)


def nightly_price_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return nightly_price_bands(Tables(spark, folder).booking_log)


def booking_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return booking_cohort_retention(Tables(spark, folder).booking_log)


def booking_gap_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return booking_gap_stats(Tables(spark, folder).booking_log)


def hotel_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hotel_coverage(t.hotel_map, t.booking_log)


def session_abandonment_by_step_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_abandonment_by_step(Tables(spark, folder).search_log)


def device_flavor_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return device_flavor_drift(Tables(spark, folder).search_log)
