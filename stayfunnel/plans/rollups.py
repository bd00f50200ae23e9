"""Jobs exposing the session, catalog and favourite-city operators over a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayfunnel.operators import catalog, favourites, sessions
from stayfunnel.tables import Tables


def instant_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.instant_stats(Tables(spark, folder).search_log)


def instant_city_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.instant_city_counts(Tables(spark, folder).search_log)


def sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessions(Tables(spark, folder).search_log)


def session_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_totals(Tables(spark, folder).search_log)


def session_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sessions.session_bookings(t.search_log, t.booking_log)


def hotel_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.hotel_catalog(t.hotel_map, t.city_master)


def hotel_catalog_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.hotel_catalog_by_name(t.hotel_map, t.city_master)


def favourite_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return favourites.favourite_city(Tables(spark, folder).search_log)


def favourite_city_by_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return favourites.favourite_city_by_frequency(Tables(spark, folder).search_log)
