"""Roll searches up into sessions.

A session is one user's searches made on one day for one check-in day; its
key is ``user#search-day#check-in``. The roll-up is a stack of hash
aggregates: distinct searches, then per search instant and city, per
search instant, and per session. One exchange by session serves them all, and
what it carries is combined map-side, so a search re-sent a great many times
loads no task. A session is what one user searched in a day for one check-in
day: even an account that holds a tenth of the log is spread over many tasks.
Exchanged rows name their session by user, search day and check-in day; the
longer text key is only put together at the end.

Per-instant maxima are kept on purpose: ``searches`` is the largest number of
searches sharing one timestamp, so searches minutes apart give 1.
:func:`session_totals` gives whole-session counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayfunnel.functions import booked_flag, hotel_key, lead_days, nightly_price, parse_amount, session_key

#: What tells sessions apart.
SESSION = ["user_name", "search_day", "check_in"]
SESSION_COLUMNS = ["user_name", "session_key", "city_search", "ap_period",
                   "last_search_ts", "txn", "searches"]


def keyed_searches(search_log: DataFrame) -> DataFrame:
    """Distinct searches with a non-NULL session key.

    Columns: session_key, search_id, user_name, ts, lead, city_name, booked.
    Copies are equal rows, so ``distinct`` collapses them map-side.
    """
    return (search_log
            .select(session_key().alias("session_key"), "search_id", "user_name", "ts",
                    lead_days().alias("lead"), "city_name", booked_flag().alias("booked"))
            .where(F.col("session_key").isNotNull())
            .distinct())


def _instant_rollup(keyed: DataFrame, session=("session_key", "user_name", "lead")) -> DataFrame:
    per_city = (keyed.groupBy(*session, "ts", "city_name")
                .agg(F.count(F.lit(1)).alias("n"), F.max("booked").alias("txn_tag")))
    return (per_city.groupBy(*session, "ts")
            .agg(F.sum("n").alias("total_search"),
                 F.count("city_name").alias("city_search"),
                 F.max("txn_tag").alias("txn_tag")))


def instant_stats(search_log: DataFrame) -> DataFrame:
    """Per (session_key, ts, lead): number of searches and whether any booked."""
    keyed = keyed_searches(search_log)
    return (keyed.groupBy("session_key", "ts", "lead")
            .agg(F.count(F.lit(1)).alias("total_search"), F.max("booked").alias("txn_tag")))


def match_instants(stats: DataFrame, city_counts: DataFrame) -> DataFrame:
    """Join per-instant statistics to per-instant city counts on (session key, search count).

    Matching on the search count as well as the key pairs every instant with
    every instant of its session that has the same number of searches (a
    many-to-many join). :func:`sessions` gets the same maxima from one stack
    of aggregates, so this join is kept for comparisons only.
    """
    b = city_counts.select("session_key", F.col("ts").alias("city_ts"), "total_search", "city_search")
    return stats.join(b, ["session_key", "total_search"], "inner")


def instant_city_counts(search_log: DataFrame) -> DataFrame:
    """Per (session_key, ts): number of searches and of distinct city names."""
    return (_instant_rollup(keyed_searches(search_log))
            .select("session_key", "ts", "total_search", "city_search"))


def sessions_from_keyed(keyed: DataFrame) -> DataFrame:
    """Session roll-up of :func:`keyed_searches` output (per-instant maxima)."""
    return (_instant_rollup(keyed)
            .groupBy("session_key", "user_name")
            .agg(F.max("city_search").alias("city_search"),
                 F.max("lead").alias("ap_period"),
                 F.max("ts").alias("last_search_ts"),
                 F.max("txn_tag").alias("txn"),
                 F.max("total_search").alias("searches"))
            .select(*SESSION_COLUMNS))


def session_rollup(search_log: DataFrame) -> DataFrame:
    """:func:`sessions` by the columns :data:`SESSION`, without the text key and the lead that follow from them.

    The searches of a session travel as one set, without copies. All levels of the roll-up then run where the sets are.
    """
    search = F.struct("search_id", "ts", "city_name", booked_flag().alias("booked"))
    searches = (search_log.where(session_key().isNotNull())
                .groupBy("user_name", F.to_date("ts").alias("search_day"), "check_in")
                .agg(F.collect_set(search).alias("searches"))
                .select(*SESSION, F.inline("searches")))
    return (_instant_rollup(searches, SESSION).groupBy(*SESSION)
            .agg(F.max("city_search").alias("city_search"),
                 F.max("ts").alias("last_search_ts"),
                 F.max("txn_tag").alias("txn"),
                 F.max("total_search").alias("searches")))


def sessions(search_log: DataFrame) -> DataFrame:
    """One row per session with per-instant maxima of searches and cities."""
    return (session_rollup(search_log)
            .withColumn("session_key", session_key(ts="search_day"))
            .withColumn("ap_period", lead_days("search_day"))
            .select(*SESSION_COLUMNS))


def session_totals(search_log: DataFrame) -> DataFrame:
    """Like :func:`sessions` but with whole-session search and city counts."""
    keyed = keyed_searches(search_log)
    per_city = (keyed.groupBy("session_key", "user_name", "city_name")
                .agg(F.count(F.lit(1)).alias("n"), F.max("lead").alias("lead"),
                     F.max("ts").alias("ts"), F.max("booked").alias("booked")))
    return (per_city.groupBy("session_key", "user_name")
            .agg(F.count("city_name").alias("city_search"),
                 F.max("lead").alias("ap_period"),
                 F.max("ts").alias("last_search_ts"),
                 F.max("booked").alias("txn"),
                 F.sum("n").alias("searches"))
            .select(*SESSION_COLUMNS))


def bookings_of_sessions(booking_log: DataFrame) -> DataFrame:
    """Distinct bookings with the columns :data:`SESSION`, their hotel key and nightly price.

    Bookings that lack one of these columns can never belong to a session and are left out.
    """
    return (booking_log.where(session_key().isNotNull())
            .select("user_name", F.to_date("ts").alias("search_day"), "check_in", "booking_id",
                    hotel_key().alias("hotel_key"),
                    nightly_price(parse_amount("booking_amount"), "room_nights").alias("nightly_price"))
            .distinct())


def session_bookings(search_log: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Each session with its bookings; a session without one keeps one empty row."""
    return (session_rollup(search_log)
            .join(bookings_of_sessions(booking_log), SESSION, "left")
            .select(session_key(ts="search_day").alias("session_key"), "user_name", "booking_id", "hotel_key", "nightly_price"))
