"""Per-session feature table for the booking-propensity model.

One row per session and booking that belongs to it (a session without a
booking gives one row with empty booking values). Columns:

* ``ap_bucket`` lead-time band of the session,
* ``city_type`` of the booked hotel's city ('NA' without one),
* ``asp_bucket`` nightly-price band of the booking ('NA' without a price),
* ``loyalty_bucket`` and ``activity`` from the user profile,
* ``txn``, ``searches``, ``city_search`` from the session roll-up,
* ``fav_city`` 1 when the booked hotel is in the user's favourite city,
* ``pscore`` the 0/1 booked label.

Plan shape: searches are rolled up with map-side combining (see
``operators.sessions``) and bookings are joined to the hotel catalog *before*
they meet the sessions, so unbooked sessions (NULL hotel key) never pile up
in one join partition. That join is on the columns that the roll-up ends with, so the
sessions are not shuffled for it; bookings without a hotel key bypass that join too. The two per-user lookups (profile segment and
favourite city) are joined to each other first, so the sessions are shuffled
by user only once; AQE splits the partition of a very heavy user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.functions import (
    booked_label, is_favourite, label_missing, lead_bucket, lead_days, price_bucket, session_key,
)
from stayfunnel.operators.catalog import hotel_catalog
from stayfunnel.operators.favourites import favourite_city
from stayfunnel.operators.joins import left_join
from stayfunnel.operators.sessions import SESSION, bookings_of_sessions, session_rollup
from stayfunnel.plans.profile import DEFAULT_AS_OF, profile_segments, user_profile
from stayfunnel.session import job_dir
from stayfunnel.tables import Tables, write_table

FEATURE_COLUMNS = ["user_name", "session_key", "ap_bucket", "city_type", "asp_bucket",
                   "loyalty_bucket", "txn", "searches", "fav_city", "city_search",
                   "activity", "pscore"]


def session_features(search_log: DataFrame, booking_log: DataFrame, city_master: DataFrame,
                     hotel_map: DataFrame, as_of=DEFAULT_AS_OF, close_gaps: bool = False,
                     profile: DataFrame | None = None) -> DataFrame:
    """Build the feature table from the raw logs and dimensions."""
    if profile is None:
        profile = user_profile(search_log, booking_log, as_of, close_gaps=close_gaps)
    catalog = hotel_catalog(hotel_map, city_master).select(
        "hotel_key", "city_type", F.col("city_id").alias("hotel_city_id"))
    bookings = left_join(bookings_of_sessions(booking_log), catalog, "hotel_key")

    per_user = (profile_segments(profile, close_gaps=close_gaps)
                .select("user_name", "loyalty_bucket", "activity")
                .join(favourite_city(search_log).select("user_name", F.col("city_id").alias("fav_city_id")),
                      "user_name", "left"))

    rows = (session_rollup(search_log)
            .join(bookings, SESSION, "left")
            .join(per_user, "user_name", "left"))
    return rows.select(
        "user_name",
        session_key(ts="search_day").alias("session_key"),
        lead_bucket(lead_days("search_day")).alias("ap_bucket"),
        label_missing("city_type").alias("city_type"),
        price_bucket("nightly_price", close_gaps=close_gaps).alias("asp_bucket"),
        label_missing("loyalty_bucket").alias("loyalty_bucket"),
        "txn",
        "searches",
        is_favourite("hotel_city_id", "fav_city_id").alias("fav_city"),
        "city_search",
        "activity",
        booked_label("txn").alias("pscore"),
    )


def features_from_folder(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return session_features(t.search_log, t.booking_log, t.city_master, t.hotel_map, as_of)


def session_features_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                         output: str | None = None) -> DataFrame:
    """Build the feature table from a folder and store it (replacing the old one)."""
    return write_table(features_from_folder(spark, folder, as_of),
                       output or job_dir(spark, "session_features", folder))


HALF_YEAR_EDGES = ("2025-01-01", "2025-07-01", "2026-01-01")


def union_feature_batches(batches: list[DataFrame]) -> DataFrame:
    """All rows of several feature batches, matched by column name, copies kept."""
    out = batches[0]
    for other in batches[1:]:
        out = out.unionByName(other)
    return out


def period_features(t: Tables, start: str | None, end: str) -> DataFrame:
    """Features from only the searches and bookings with ``start <= ts < end``.

    NULL times belong to no period; without ``start`` the period has no beginning.
    """
    in_period = F.col("ts") < F.lit(end).cast("timestamp_ntz")
    if start is not None:
        in_period &= F.col("ts") >= F.lit(start).cast("timestamp_ntz")
    return session_features(t.search_log.where(in_period), t.booking_log.where(in_period),
                            t.city_master, t.hotel_map)


def half_year_batches_job(spark: SparkSession, folder: str, edges=HALF_YEAR_EDGES) -> DataFrame:
    """Feature batches built separately for consecutive periods of search time, unioned."""
    t = Tables(spark, folder)
    return union_feature_batches([period_features(t, start, end) for start, end in zip(edges[:-1], edges[1:])])
