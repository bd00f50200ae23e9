"""A small hand-worked case for the profile and the feature table, with every option.

All rows below are made up for the test: three users, three cities (two
share the name Brio) with one hotel each, six searches and four bookings.
"""

import datetime as dt

import pytest

from stayfunnel.operators.catalog import hotel_catalog_by_name
from stayfunnel.operators.sessions import session_totals
from stayfunnel.plans.features import session_features
from stayfunnel.plans.profile import user_profile

AS_OF = "2024-01-31"


def _ts(md, hm):
    m, d = md
    h, mi = hm
    return dt.datetime(2024, m, d, h, mi)


@pytest.fixture(scope="module")
def golden(spark):
    cities = spark.createDataFrame(
        [("Alba", "Business", "C1"), ("Brio", "Leisure", "C2"), ("Brio", "Business", "C3")],
        "city_name string, city_type string, city_id string")
    hotels = spark.createDataFrame(
        [("H", "Alba", "C1", None), ("H", "Brio", "C2", None), ("H", "Brio", "C3", None)],
        "hotel_name string, city_name string, city_id string, hotel_uuid string")
    # (id, user, ts, check_in, city name, city id, bounced_at, nights, amount)
    rows = [
        (1, "u1", _ts((1, 1), (10, 0)), dt.date(2024, 1, 3), "Brio", "C2", 1, None, None),
        (2, "u1", _ts((1, 1), (10, 3)), dt.date(2024, 1, 3), "Alba", "C1", 0, 2, "2001"),
        (3, "u1", _ts((1, 11), (9, 0)), dt.date(2024, 1, 11), "Brio", "C2", 0, 1, "2500"),
        (4, "u2", _ts((1, 5), (8, 0)), dt.date(2024, 3, 10), "Alba", "C1", 1, None, None),
        (5, "u2", _ts((1, 5), (8, 0)), dt.date(2024, 3, 10), "Brio", "C2", 1, None, None),
        (6, "u3", _ts((1, 20), (12, 0)), dt.date(2024, 1, 19), "Alba", "C1", 0, 0, "500"),
    ]
    searches = spark.createDataFrame(
        [(i, b, u, ts, 1000000 + i, "IOS", ci, 2, cn, cid, 1, ci + dt.timedelta(days=n or 1), ts)
         for i, u, ts, ci, cn, cid, b, n, a in rows],
        "search_id bigint, bounced_at int, user_name string, ts timestamp_ntz, device_id int, flavor string, "
        "check_in date, num_people int, city_name string, city_id string, num_rooms int, check_out date, "
        "logged_at timestamp_ntz")
    bookings = spark.createDataFrame(
        [(f"B{i}", i, u, ts, ci, cn, "H", cid, ci + dt.timedelta(days=n), n, a)
         for i, u, ts, ci, cn, cid, b, n, a in rows if b == 0],
        "booking_id string, search_id bigint, user_name string, ts timestamp_ntz, check_in date, "
        "city_name string, hotel_name string, city_id string, check_out date, room_nights int, "
        "booking_amount string")
    return searches, bookings, cities, hotels


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_profile(golden):
    searches, bookings, _, _ = golden
    got = {r.user_name: r for r in user_profile(searches, bookings, AS_OF).collect()}
    u1, u2, u3 = got["u1"], got["u2"], got["u3"]
    assert (u1.num_searches, u1.num_txn, u1.recency, u1.adgbt, u1.inactivity_ratio, u1.loyalty_bucket) == \
        (3, 2, 30, 10.0, 3.0, "New")
    assert (u1.first_txn_date, u1.last_txn_date) == (_ts((1, 1), (10, 3)), _ts((1, 11), (9, 0)))
    assert (u2.num_searches, u2.num_txn, u2.first_txn_date, u2.recency, u2.adgbt, u2.loyalty_bucket) == \
        (2, None, None, None, None, "New")
    assert (u3.num_searches, u3.num_txn, u3.recency, u3.adgbt, u3.inactivity_ratio, u3.loyalty_bucket) == \
        (1, 1, 11, None, None, "Bronze")


def test_profile_options(golden):
    searches, bookings, _, _ = golden
    u1 = {r.user_name: r for r in user_profile(searches, bookings, AS_OF, recency_from="last").collect()}["u1"]
    assert (u1.recency, u1.inactivity_ratio) == (20, 2.0)
    closed = {r.user_name: r for r in user_profile(searches, bookings, AS_OF, close_gaps=True).collect()}
    assert closed["u1"].loyalty_bucket == "Bronze"


COLS = ["session_key", "ap_bucket", "city_type", "asp_bucket", "loyalty_bucket", "txn", "searches",
        "fav_city", "city_search", "activity", "pscore"]


def test_feature_table(golden):
    searches, bookings, cities, hotels = golden
    got = _rows(session_features(searches, bookings, cities, hotels, AS_OF), COLS)
    assert got == sorted([
        ("u1#2024-01-01#2024-01-03", "2-5", "Business", None, "New", 1, 1, 0, 1, "very_low", 1),
        ("u1#2024-01-11#2024-01-11", "0", "Leisure", "2001-5000", "New", 1, 1, 1, 1, "very_low", 1),
        ("u2#2024-01-05#2024-03-10", ">60", "NA", "NA", "New", 0, 2, 0, 2, "Not_Available", 0),
        ("u3#2024-01-20#2024-01-19", None, "Business", "NA", "Bronze", 1, 1, 1, 1, "Not_Available", 1),
    ], key=lambda r: tuple(str(x) for x in r))


def test_feature_table_with_closed_gaps(golden):
    searches, bookings, cities, hotels = golden
    rows = {r.session_key: r for r in
            session_features(searches, bookings, cities, hotels, AS_OF, close_gaps=True).collect()}
    first = rows["u1#2024-01-01#2024-01-03"]
    assert (first.asp_bucket, first.loyalty_bucket) == ("1001-2000", "Bronze")


def test_whole_session_totals(golden):
    searches, _, _, _ = golden
    rows = {r.session_key: r for r in session_totals(searches).collect()}
    first = rows["u1#2024-01-01#2024-01-03"]
    assert (first.searches, first.city_search) == (2, 2)


def test_catalog_by_name_matches_homonyms(golden):
    _, _, cities, hotels = golden
    rows = _rows(hotel_catalog_by_name(hotels, cities), ["hotel_key", "matched_city_id", "city_type"])
    assert rows == [("C1_H", "C1", "Business"), ("C2_H", "C2", "Leisure"), ("C2_H", "C3", "Business"),
                    ("C3_H", "C2", "Leisure"), ("C3_H", "C3", "Business")]


def test_category_coding_keeps_rows_without_null_categories(golden, spark):
    from stayfunnel.plans.propensity import encoded_features
    searches, bookings, cities, hotels = golden
    enc = encoded_features(session_features(searches, bookings, cities, hotels, AS_OF))
    assert enc.count() == 2


def test_sessions_equal_the_roll_up_over_matched_instants(golden, spark):
    from pyspark.sql import functions as F

    from stayfunnel.operators.sessions import instant_city_counts, instant_stats, match_instants, sessions
    from conftest import data_dir
    from stayfunnel.tables import Tables
    for searches in (golden[0], Tables(spark, data_dir("sf0.01")).search_log):
        joined = match_instants(instant_stats(searches), instant_city_counts(searches))
        rolled = (joined.groupBy("session_key")
                  .agg(F.max("city_search").alias("city_search"), F.max("lead").alias("ap_period"),
                       F.max("txn_tag").alias("txn"), F.max("total_search").alias("searches")))
        direct = sessions(searches).select("session_key", "city_search", "ap_period", "txn", "searches")
        assert rolled.exceptAll(direct).count() == 0 and direct.exceptAll(rolled).count() == 0


def test_frequency_label_mode(spark):
    from stayfunnel.plans.propensity import booked_label
    df = spark.createDataFrame([(1,), (1,), (1,), (0,)], "pscore int")
    got = sorted((r.pscore, r.label) for r in booked_label(df, "frequency").collect())
    assert got == [(0, 1.0), (1, 0.0), (1, 0.0), (1, 0.0)]
