"""Seeded synthetic funnel data of any size, generated on the cluster.

From the traveler and city dimensions it builds hotels, independent
searches, refinement journeys and the bookings of booked searches, and can
blank cells to make a noisy variant. Rows come from ``spark.range`` and every
random value is a hash draw of (seed, purpose, row key), so the output does
not depend on the number of partitions or executors. Users and cities are
attached by an equi-join on a dense index, never through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.functions import surrogate_id, uniform, uniform_int, weighted_choice
from stayfunnel.operators.sampling import DEFAULT_SEED, dense_index, draw_from, inject_nulls
from stayfunnel.session import job_dir, materialize, work_dir
from stayfunnel.tables import SEARCH_LOG, Tables, table_path, write_table

# The five hotel names every generated city gets.
HOTEL_NAMES = ["Harbour House", "Maple Court", "Northgate Inn", "Stonebridge Rooms", "Velvet Lantern"]

# Parts of generated e-mail-shaped user names and of generated city names.
FIRST_NAMES = ["ana", "ben", "cato", "dara", "elin", "finn", "gia", "hugo", "ines", "jon",
               "kaia", "liam", "mira", "noah", "orla", "pia", "quin", "rosa", "sami", "tove"]
LAST_NAMES = ["berg", "costa", "dahl", "evans", "fagan", "grove", "holt", "ivers", "jensen", "kerr",
              "lund", "moss", "nash", "okafor", "park", "quist", "reyes", "stone", "tate", "vance"]
MAIL_DOMAINS = ["mail.example", "post.example", "inbox.example", "net.example"]
CITY_STEMS = ["Alder", "Bright", "Cedar", "Dun", "Elm", "Fair", "Glen", "Hart", "Iron", "Kings",
              "Lake", "Mill", "North", "Oak", "Port", "Queens", "Red", "Stone", "West", "York"]
CITY_ENDINGS = ["ford", "ton", "bury", "field", "haven", "mouth", "wick", "dale", "stead", "ville"]
BUSINESS_SHARE = 0.28

BOOKED_SHARE = 0.3          # independent searches that end in a booking
ANDROID_SHARE = 0.6
JOURNEY_BOOKED_SHARE = 0.2  # chance that a journey's last step books
REDRAW_SHARE = 0.6          # chance that a late journey step changes the trip
STEP_MINUTES = 3


def _draw(seed, salt, key):
    return uniform(seed, salt, key)


def _pick(words, u):
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.floor(u * len(words)) + 1).cast("int"))


def generate_users(spark: SparkSession, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` e-mail-shaped user names (they may repeat, as in an account export)."""
    k = "id"
    name = F.concat(_pick(FIRST_NAMES, uniform(seed, "u:first", k)), F.lit("."),
                    _pick(LAST_NAMES, uniform(seed, "u:last", k)),
                    uniform_int(uniform(seed, "u:num", k), 1, 9999).cast("string"), F.lit("@"),
                    _pick(MAIL_DOMAINS, uniform(seed, "u:domain", k)))
    return spark.range(n).select(name.alias("user_name"))


def generate_cities(spark: SparkSession, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` cities: a made-up name (names can repeat), a type (28% Business) and a UUID id."""
    k = "id"
    name = F.concat(_pick(CITY_STEMS, uniform(seed, "c:stem", k)), _pick(CITY_ENDINGS, uniform(seed, "c:end", k)))
    city_type = weighted_choice(uniform(seed, "c:type", k), ["Business", "Leisure"],
                                [BUSINESS_SHARE, 1 - BUSINESS_SHARE])
    return spark.range(n).select(name.alias("city_name"), city_type.alias("city_type"),
                                 surrogate_id(seed, "city", k).alias("city_id"))


def dimension_index(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL rows by ``key`` with a dense index, and their number.

    The indexed dimension is read by several draws, so it is materialised
    once in the checkpoint folder (which also cuts its lineage).
    """
    rows = df.where(F.col(key).isNotNull()).dropDuplicates([key])
    indexed = materialize(dense_index(rows, key))
    return indexed, indexed.count()


def expand_hotels(cities: DataFrame, names=HOTEL_NAMES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every city with each hotel name; every hotel gets a uuid."""
    return (cities.select("city_name", "city_id", F.explode(F.array(*[F.lit(n) for n in names]))
                          .alias("hotel_name"))
            .select("hotel_name", "city_name", "city_id",
                    surrogate_id(seed, "hotel", "city_id", "hotel_name").alias("hotel_uuid")))


def _attach(rows, users, n_users, cities, n_cities, key, seed, user_salt, city_salt):
    rows = draw_from(rows, users.select(F.col("idx"), "user_name"), n_users, key, seed, user_salt)
    return draw_from(rows, cities.select("idx", "city_name", "city_id"), n_cities, key, seed, city_salt)


def independent_searches(spark: SparkSession, n: int, users, n_users, cities, n_cities,
                         as_of: dt.datetime, seed: int = DEFAULT_SEED, first_id: int = 0) -> DataFrame:
    """``n`` unrelated searches from the year before ``as_of``, 30% booked."""
    k = "search_id"
    rows = spark.range(first_id, first_id + n).withColumnRenamed("id", k)
    rows = _attach(rows, users, n_users, cities, n_cities, k, seed, "s:user", "s:city")
    anchor = F.lit(as_of).cast("timestamp_ntz")
    today = F.lit(as_of.date())
    people = uniform_int(_draw(seed, "s:people", k), 1, 9)
    check_in = F.date_add(today, uniform_int(_draw(seed, "s:checkin", k), 0, 119))
    ts = F.timestamp_add("SECOND", -uniform_int(_draw(seed, "s:ts", k), 0, 365 * 86400 - 1), anchor)
    rows = rows.select(
        k,
        weighted_choice(_draw(seed, "s:booked", k), [0, 1], [BOOKED_SHARE, 1 - BOOKED_SHARE]).cast("int")
        .alias("bounced_at"),
        "user_name", ts.alias("ts"),
        uniform_int(_draw(seed, "s:device", k), 1_000_000, 9_999_999).alias("device_id"),
        weighted_choice(_draw(seed, "s:flavor", k), ["Android", "IOS"], [ANDROID_SHARE, 1 - ANDROID_SHARE])
        .alias("flavor"),
        check_in.alias("check_in"), people.alias("num_people"), "city_name", "city_id",
    )
    rows = rows.withColumn("num_rooms", uniform_int(_draw(seed, "s:rooms", k),
                                                    F.ceil(F.col("num_people") / 2), F.col("num_people")))
    rows = rows.withColumn("check_out", F.date_add("check_in", uniform_int(_draw(seed, "s:stay", k), 1, 29)))
    return rows.withColumn("logged_at", F.timestamp_add("SECOND", uniform_int(_draw(seed, "s:lag", k), 1, 120),
                                                       F.col("ts")))


def journey_searches(users, n_users_sampled_from: DataFrame, cities, n_cities, as_of: dt.datetime,
                     fraction: float = 0.01, seed: int = DEFAULT_SEED, first_id: int = 0) -> DataFrame:
    """Refinement journeys of a ``fraction`` sample of users.

    A journey has steps 0..r (r drawn in 1..6), three minutes apart. Each
    step past the middle redraws the trip (city, dates, time, party) with
    chance 60%; a step uses the trip of the latest redraw at or before it.
    Only the last step can book.
    """
    sampled = n_users_sampled_from.where(uniform(seed, "j:sample", "user_name") < fraction)
    j = sampled.select("user_name", F.col("idx").alias("journey"))
    r = uniform_int(_draw(seed, "j:len", "journey"), 1, 6)
    steps = j.select("user_name", "journey", r.alias("r"), F.explode(F.sequence(F.lit(0), r)).alias("n"))
    redraw = (F.col("n") > F.col("r") / 2) & (uniform(seed, "j:redraw", "journey", "n") < REDRAW_SHARE)
    trip_steps = Window.partitionBy("journey").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("s", F.max(F.when(redraw, F.col("n")).otherwise(0)).over(trip_steps))
    steps = steps.withColumn("trip", F.concat_ws(":", F.col("journey"), F.col("s")))
    steps = draw_from(steps, cities.select("idx", "city_name", "city_id"), n_cities, "trip", seed, "j:city")
    late = F.col("s") > 0
    anchor = F.lit(as_of).cast("timestamp_ntz")
    base = F.timestamp_add("DAY", -uniform_int(_draw(seed, "j:day", "trip"), 0, 59), anchor)
    people = uniform_int(_draw(seed, "j:people", "trip"), 1, 5)
    lead = F.when(late, uniform_int(_draw(seed, "j:lead", "trip"), 0, 89)) \
            .otherwise(uniform_int(_draw(seed, "j:lead", "trip"), 0, 119))
    stay = F.when(late, uniform_int(_draw(seed, "j:stay", "trip"), 0, 6)) \
            .otherwise(uniform_int(_draw(seed, "j:stay", "trip"), 0, 2))
    steps = steps.withColumn("num_people", people)
    rooms = F.when(F.col("num_people") == 1, 1).otherwise(
        uniform_int(_draw(seed, "j:rooms", "trip"), F.ceil(F.col("num_people") / 2), F.col("num_people") - 1))
    check_in = F.date_add(F.lit(as_of.date()), lead)
    ts = F.timestamp_add("MINUTE", (F.col("n") - F.col("s") + 1) * STEP_MINUTES, base)
    booked_last = (F.col("n") == F.col("r")) & (uniform(seed, "j:booked", "journey") < JOURNEY_BOOKED_SHARE)
    out = steps.select(
        (F.lit(first_id) + F.col("journey") * 8 + F.col("n")).cast("long").alias("search_id"),
        F.when(booked_last, 0).otherwise(1).alias("bounced_at"),
        "user_name", ts.alias("ts"),
        uniform_int(_draw(seed, "j:device", "journey"), 1_000_000, 9_999_999).alias("device_id"),
        weighted_choice(_draw(seed, "j:flavor", "journey"), ["Android", "IOS"],
                        [ANDROID_SHARE, 1 - ANDROID_SHARE]).alias("flavor"),
        check_in.alias("check_in"), "num_people", "city_name", "city_id", rooms.cast("int").alias("num_rooms"),
        stay.alias("stay"), "n", "journey",
    )
    out = out.withColumn("check_out", F.date_add("check_in", F.col("stay")))
    out = out.withColumn("logged_at", F.timestamp_add("SECOND", uniform_int(_draw(seed, "j:lag", "search_id"),
                                                                          1, 120), F.col("ts")))
    return out.select(*SEARCH_LOG.names)


def derive_bookings(searches: DataFrame, hotels: DataFrame, n_hotels: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """One booking per booked search, at a hotel drawn over all hotel rows."""
    k = "search_id"
    booked = searches.where(F.col("bounced_at") == 0)
    booked = draw_from(booked, hotels.select("idx", "hotel_name"), n_hotels, k, seed, "b:hotel")
    return booked.select(
        surrogate_id(seed, "booking", k).alias("booking_id"), k, "user_name", "ts", "check_in", "city_name",
        "hotel_name", "city_id", "check_out",
        F.datediff("check_out", "check_in").alias("room_nights"),
        uniform_int(_draw(seed, "b:amount", k), 100, 3999).cast("string").alias("booking_amount"),
    )


def build_dataset(spark: SparkSession, travelers: DataFrame, city_master: DataFrame,
                  searches_per_user: int = 5, journey_fraction: float = 0.01, noise_percent: float = 0.0,
                  as_of: str = "2026-01-01", seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """Users, cities, hotels, searches (independent + journeys) and bookings."""
    at = dt.datetime.fromisoformat(as_of)
    work_dir(spark)
    users, n_users = dimension_index(travelers.select("user_name"), "user_name")
    cities, n_cities = dimension_index(city_master.select("city_name", "city_type", "city_id"), "city_id")
    hotels = materialize(dense_index(expand_hotels(cities, seed=seed), "hotel_uuid"))
    n_hotels = n_cities * len(HOTEL_NAMES)
    n_independent = searches_per_user * n_users
    independent = independent_searches(spark, n_independent, users, n_users, cities, n_cities, at, seed)
    journeys = journey_searches(users, users, cities, n_cities, at, journey_fraction, seed,
                                first_id=n_independent)
    searches = independent.select(*SEARCH_LOG.names).unionByName(journeys)
    bookings = derive_bookings(searches, hotels, n_hotels, seed)
    out = {"users": users.select("user_name"), "cities": cities.select("city_name", "city_type", "city_id"),
           "hotels": hotels.drop("idx"), "searches": searches, "bookings": bookings}
    if noise_percent:
        out = add_noise(out, noise_percent, seed)
    return out


def add_noise(tables: dict[str, DataFrame], percent: float, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """Blank cells: user names, every city and hotel column, the searches' booked
    flag, flavor and check-in (check-out with it) and the booking amounts."""
    out = dict(tables)
    out["users"] = inject_nulls(tables["users"], ["user_name"], percent, "user_name", seed)
    out["cities"] = inject_nulls(tables["cities"].withColumn("_k", F.col("city_id")),
                                 ["city_name", "city_type", "city_id"], percent, "_k", seed).drop("_k")
    out["hotels"] = inject_nulls(tables["hotels"].withColumn("_k", F.concat_ws("_", "city_id", "hotel_name")),
                                 ["hotel_name", "city_name", "city_id", "hotel_uuid"], percent, "_k", seed).drop("_k")
    s = inject_nulls(tables["searches"], ["bounced_at", "flavor", "check_in"], percent, "search_id", seed)
    out["searches"] = s.withColumn("check_out", F.when(F.col("check_in").isNotNull(), F.col("check_out")))
    out["bookings"] = inject_nulls(tables["bookings"], ["booking_amount"], percent, "booking_id", seed)
    return out


#: The name under which each generated table is stored, as the jobs read it.
STORED_AS = {"users": "travelers", "cities": "city_master", "hotels": "hotel_map",
             "searches": "search_log", "bookings": "booking_log"}


def build_funnel_dataset_job(spark: SparkSession, folder: str, searches_per_user: int = 5,
                             journey_fraction: float = 0.01, noise_percent: float = 0.0,
                             output: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a data folder for a folder's travelers and cities; return its searches.

    All other jobs can run on the new folder. ``searches_per_user`` and the
    share of users with a journey set its size.
    """
    t = Tables(spark, folder)
    out = output or job_dir(spark, "funnel_dataset", folder)
    tables = build_dataset(spark, t.travelers, t.city_master, searches_per_user, journey_fraction, noise_percent,
                           seed=seed)
    stored = {name: write_table(tables[name], table_path(out, as_name)) for name, as_name in STORED_AS.items()}
    return stored["searches"]
