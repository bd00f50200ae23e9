"""Column functions at their edge values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stayfunnel import functions as sf


def _eval(spark, values, expr, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_loyalty_bucket_edges(spark):
    counts = [None, 0, 1, 2, 3, 4, 5, 9]
    assert _eval(spark, counts, sf.loyalty_bucket, "bigint") == \
        ["New", "New", "Bronze", "New", "Silver", "Silver", "Gold", "Gold"]
    assert _eval(spark, counts, lambda c: sf.loyalty_bucket(c, close_gaps=True), "bigint") == \
        ["New", "New", "Bronze", "Bronze", "Silver", "Silver", "Gold", "Gold"]


RATIOS = [None, -0.1, 0.0, 0.25, 0.255, 0.26, 0.5, 0.505, 0.51, 0.75, 0.755, 0.76, 1.0, 1.01]


def test_activity_bucket_keeps_gaps(spark):
    assert _eval(spark, RATIOS, sf.activity_bucket, "double") == [
        "Not_Available", None, "very_high", "very_high", None, "high", "high", None, "mid", "mid", None,
        "low", "low", "very_low"]


def test_activity_bucket_closed_gaps(spark):
    assert _eval(spark, RATIOS, lambda c: sf.activity_bucket(c, close_gaps=True), "double") == [
        "Not_Available", None, "very_high", "very_high", "high", "high", "high", "mid", "mid", "mid", "low",
        "low", "low", "very_low"]


def test_lead_bucket_edges(spark):
    leads = [None, -1, 0, 1, 2, 5, 6, 10, 11, 30, 31, 60, 61]
    assert _eval(spark, leads, sf.lead_bucket, "int") == [
        "NA", None, "0", "1", "2-5", "2-5", "6-10", "6-10", "11-30", "11-30", "31-60", "31-60", ">60"]
    assert _eval(spark, [-1], lambda c: sf.lead_bucket(c, negative="negative"), "int") == ["negative"]


PRICES = [None, -1.0, 0.0, 1000.0, 1000.5, 1001.0, 2000.0, 2000.5, 2001.0, 5000.0, 5000.5]


def test_price_bucket_keeps_gaps(spark):
    assert _eval(spark, PRICES, sf.price_bucket, "double") == [
        "NA", None, "0-1000", "0-1000", None, "1001-2000", "1001-2000", None, "2001-5000", "2001-5000", ">5000"]
    assert _eval(spark, [1000.5, -1.0], lambda c: sf.price_bucket(c, other="gap"), "double") == ["gap", "gap"]


def test_price_bucket_closed_gaps(spark):
    assert _eval(spark, PRICES, lambda c: sf.price_bucket(c, close_gaps=True), "double") == [
        "NA", None, "0-1000", "0-1000", "1001-2000", "1001-2000", "1001-2000", "2001-5000", "2001-5000",
        "2001-5000", ">5000"]


def test_amount_and_whole_number_parsing(spark):
    texts = [None, "", "1234", "1234.0", " 77 ", "nan", "abc", "n/a", "-", "12O0", "60000", "3.5"]
    assert _eval(spark, texts, sf.parse_amount, "string") == \
        [None, None, 1234, 1234, 77, None, None, None, None, None, 60000, 3]
    assert _eval(spark, texts, sf.parse_whole_int, "string") == \
        [None, None, 1234, 1234, None, None, None, None, None, None, 60000, None]


def test_date_and_timestamp_parsing(spark):
    assert _eval(spark, ["2024-02-29", "2025-02-30", "2025-1-5", "x", None], sf.parse_date, "string") == \
        [dt.date(2024, 2, 29), None, None, None, None]
    got = _eval(spark, ["2025-03-01 10:00:00", "2025-03-01 10:00:00.5", "2025-03-01 10:00:00.123456",
                        "2025-03-01T10:00:00", "2025-02-30 10:00:00", "NULL"], sf.parse_timestamp, "string")
    assert got == [dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10, 0, 0, 500000),
                   dt.datetime(2025, 3, 1, 10, 0, 0, 123456), None, None, None]


def test_keys_are_null_when_a_part_is_null(spark):
    rows = [("u#1", dt.datetime(2025, 1, 2, 3, 4), dt.date(2025, 1, 9)),
            (None, dt.datetime(2025, 1, 2), dt.date(2025, 1, 9)),
            ("u", None, dt.date(2025, 1, 9))]
    df = spark.createDataFrame(rows, "user_name string, ts timestamp_ntz, check_in date")
    keys = [r[0] for r in df.select(sf.session_key()).collect()]
    assert keys == ["u#1#2025-01-02#2025-01-09", None, None]
    users = [r[0] for r in df.select(sf.session_user(sf.session_key())).collect()]
    assert users[0] == "u"  # the key cannot carry a name containing '#'; sessions keep the column
