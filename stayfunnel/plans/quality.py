"""Data-quality checks on the raw logs and dimensions.

These run before the funnel jobs to measure what the cleaning steps must
absorb: NULLs and blanks per column, re-sent and re-exported copies, records
that reference nothing, impossible trips and user names that split one
traveler's history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayfunnel.functions import hotel_key, parse_amount, room_nights
from stayfunnel.operators.dedupe import distinct_bookings, distinct_searches
from stayfunnel.operators.joins import left_join
from stayfunnel.tables import SCHEMAS, Tables

#: Types whose values group by exact equality; others are compared as text.
EXACT_TYPES = (T.StringType, T.IntegralType, T.DateType, T.TimestampType, T.TimestampNTZType)
RAW_TABLES = ["city_master", "hotel_map", "travelers", "search_log", "booking_log", "upload_lines"]


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values of every column of a table.

    Each column is counted apart: rows per distinct value with a map-side
    partial aggregate, then the sum of those counts. So a task holds values of
    one column at a time, in their own type, and the scan reads just that column.
    """
    zero, columns = F.lit(0).cast("long"), []
    for field in df.schema.fields:
        value = F.col(field.name)
        per_value = (df.select((value if isinstance(field.dataType, EXACT_TYPES) else value.cast("string")).alias("value"))
                     .groupBy("value").agg(F.count(F.lit(1)).alias("n")))
        blank = F.trim("value") == "" if isinstance(field.dataType, T.StringType) else F.lit(False)
        counts = {"rows": F.sum("n"), "nulls": F.sum(F.when(F.col("value").isNull(), F.col("n"))),
                  "empty": F.sum(F.when(blank, F.col("n"))), "distinct_values": F.count("value")}
        columns.append(per_value.agg(*[F.coalesce(c, zero).alias(name) for name, c in counts.items()])
                       .select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), *counts))
    return reduce(DataFrame.unionByName, columns)


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`column_profile` of several tables, stacked."""
    out = None
    for name, df in tables.items():
        prof = column_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


def _row_fingerprint(df: DataFrame):
    """A 64-bit hash of a whole row, NULLs included (each cell paired with its NULL flag)."""
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def duplicate_records(df: DataFrame, key: str, with_logged_at: bool = False) -> DataFrame:
    """Ids occurring in several rows, with their copy count and whether the rows agree.

    Only the id, a row fingerprint and (for searches) the arrival time are
    shuffled, not the rows themselves.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    if with_logged_at:
        aggs += [F.min("logged_at").alias("first_logged_at"), F.max("logged_at").alias("last_logged_at")]
    aggs += [F.min("fp").alias("fp_min"), F.max("fp").alias("fp_max")]
    cols = [key, "copies"] + (["first_logged_at", "last_logged_at"] if with_logged_at else [])
    return (df.withColumn("fp", _row_fingerprint(df))
            .groupBy(key).agg(*aggs)
            .where(F.col("copies") >= 2)
            .select(*cols, (F.col("fp_min") == F.col("fp_max")).alias("identical")))


def duplicate_searches(search_log: DataFrame) -> DataFrame:
    return duplicate_records(search_log, "search_id", with_logged_at=True)


def duplicate_bookings(booking_log: DataFrame) -> DataFrame:
    return duplicate_records(booking_log, "booking_id")


def orphan_bookings(booking_log: DataFrame, search_log: DataFrame) -> DataFrame:
    """Bookings with no search id, or one the search log does not contain."""
    b = distinct_bookings(booking_log.select("booking_id", "user_name", "ts", "city_id", "search_id"))
    cols = ["booking_id", "user_name", "ts", "city_id"]
    no_id = b.where(F.col("search_id").isNull()).select(*cols, F.lit("no_search_id").alias("reason"))
    unknown = (b.where(F.col("search_id").isNotNull())
               .join(search_log.select("search_id").distinct(), "search_id", "left_anti")
               .select(*cols, F.lit("unknown_search").alias("reason")))
    return no_id.unionByName(unknown)


def booked_searches_without_booking(search_log: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Searches flagged as booked that no booking names."""
    booked = distinct_searches(search_log.where(F.col("bounced_at") == 0)
                               .select("search_id", "user_name", "ts", "city_id"))
    named = booking_log.where(F.col("search_id").isNotNull()).select("search_id").distinct()
    return booked.join(named, "search_id", "left_anti")


def unknown_city_searches(search_log: DataFrame, city_master: DataFrame) -> DataFrame:
    """Searched city ids missing from the city master, with the names seen.

    The ids are compared first, so only searches of unknown cities are shuffled.
    """
    unknown = (search_log.where(F.col("city_id").isNotNull()).select("city_id").distinct()
               .join(city_master.select("city_id"), "city_id", "left_anti"))
    s = distinct_searches(search_log.select("search_id", "city_id", "city_name").join(unknown, "city_id", "left_semi"))
    return (s.groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.sort_array(F.collect_set("city_name")).alias("city_names")))


def homonym_cities(city_master: DataFrame) -> DataFrame:
    """City names shared by several city ids."""
    return (city_master.where(F.col("city_name").isNotNull())
            .groupBy("city_name")
            .agg(F.count_distinct("city_id").alias("cities"),
                 F.sort_array(F.collect_set("city_id")).alias("city_ids"),
                 F.sort_array(F.collect_set("city_type")).alias("types"))
            .where(F.col("cities") >= 2))


def booking_validation_flags(booking_log: DataFrame, hotel_map: DataFrame) -> DataFrame:
    """Per booking: which checks fail, and whether it is valid."""
    known = (hotel_map.select(hotel_key().alias("hotel_key")).where(F.col("hotel_key").isNotNull())
             .distinct().withColumn("known_hotel", F.lit(True)))
    b = left_join(distinct_bookings(booking_log).withColumn("hotel_key", hotel_key()), known, "hotel_key")
    no = F.lit(False)
    flags = {
        "missing_dates": F.col("check_in").isNull() | F.col("check_out").isNull(),
        "zero_nights": F.coalesce(F.col("room_nights") == 0, no),
        "negative_nights": F.coalesce(F.col("room_nights") < 0, no),
        "nights_mismatch": F.coalesce(F.col("room_nights") != room_nights(), no),
        "bad_amount": parse_amount("booking_amount").isNull(),
        "unknown_hotel": F.col("known_hotel").isNull(),
    }
    any_flag = None
    for c in flags.values():
        any_flag = c if any_flag is None else (any_flag | c)
    return b.select("booking_id", *[c.alias(n) for n, c in flags.items()], (~any_flag).alias("valid"))


def invalid_search_trips(search_log: DataFrame) -> DataFrame:
    """Searches with check-in before the search day, reversed stay, or too many rooms."""
    no = F.lit(False)
    s = distinct_searches(search_log.select("search_id", "ts", "check_in", "check_out",
                                            "num_rooms", "num_people"))
    flagged = s.select(
        "search_id",
        F.coalesce(F.col("check_in") < F.to_date("ts"), no).alias("past_check_in"),
        F.coalesce(F.col("check_out") < F.col("check_in"), no).alias("reversed_stay"),
        F.coalesce(F.col("num_rooms") > F.col("num_people"), no).alias("too_many_rooms"),
    )
    return flagged.where(F.col("past_check_in") | F.col("reversed_stay") | F.col("too_many_rooms"))


def normalised_name(c="user_name"):
    """A user name without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def user_name_variants(search_log: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Normalised names with several stored spellings, and their activity."""
    zero = F.lit(0).cast("long")
    s = (distinct_searches(search_log.select("search_id", "user_name"))
         .where(F.col("user_name").isNotNull())
         .groupBy("user_name").agg(F.count(F.lit(1)).alias("searches"))
         .withColumn("bookings", zero))
    b = (distinct_bookings(booking_log.select("booking_id", "user_name"))
         .where(F.col("user_name").isNotNull())
         .groupBy("user_name").agg(F.count(F.lit(1)).alias("bookings"))
         .withColumn("searches", zero))
    spellings = (s.unionByName(b).groupBy("user_name")
                 .agg(F.sum("searches").alias("searches"), F.sum("bookings").alias("bookings")))
    return (spellings.groupBy(normalised_name().alias("normalised_name"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sort_array(F.collect_list("user_name")).alias("spellings"),
                 F.sum("searches").alias("searches"), F.sum("bookings").alias("bookings"))
            .where(F.col("n") >= 2)
            .drop("n"))


def shared_devices(search_log: DataFrame) -> DataFrame:
    """Devices used under several user names."""
    per_user = (distinct_searches(search_log.select("search_id", "device_id", "user_name"))
                .groupBy("device_id", "user_name").agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("device_id")
            .agg(F.count("user_name").alias("users"), F.sum("n").alias("searches"))
            .where(F.col("users") >= 2))


# Jobs over a folder -----------------------------------------------------------------

def column_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return column_null_profile({name: getattr(t, name) for name in RAW_TABLES if name in SCHEMAS})


def duplicate_searches_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_searches(Tables(spark, folder).search_log)


def duplicate_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_bookings(Tables(spark, folder).booking_log)


def orphan_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orphan_bookings(t.booking_log, t.search_log)


def booked_searches_without_booking_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return booked_searches_without_booking(t.search_log, t.booking_log)


def unknown_city_searches_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unknown_city_searches(t.search_log, t.city_master)


def homonym_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    return homonym_cities(Tables(spark, folder).city_master)


def booking_validation_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return booking_validation_flags(t.booking_log, t.hotel_map)


def invalid_search_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_search_trips(Tables(spark, folder).search_log)


def user_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return user_name_variants(t.search_log, t.booking_log)


def shared_devices_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_devices(Tables(spark, folder).search_log)
