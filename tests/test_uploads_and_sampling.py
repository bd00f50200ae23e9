"""Upload parsing against a brute-force Python parser; approximate and seeded queries."""

import csv
import datetime as dt
import math
import re

import duckdb
import pandas as pd
import pytest

from compare import duckdb_frame
from conftest import data_dir
from stayfunnel.plans import approx
from stayfunnel.sources import uploads
from stayfunnel.tables import Tables

WHOLE = re.compile(r"^[+-]?[0-9]+(\.0+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")


def _typed(kind, text):
    if text is None:
        return None
    if kind == "text":
        return text
    if kind == "int":
        if not WHOLE.match(text):
            return None
        v = int(re.match(r"^[+-]?[0-9]+", text).group(0))
        return v if -2**31 <= v < 2**31 else None
    if kind == "date":
        if not DATE.match(text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if not TS.match(text):
        return None
    try:
        base, _, frac = text.partition(".")
        out = dt.datetime.fromisoformat(base)
        return out.replace(microsecond=int((frac + "000000")[:6])) if frac else out
    except ValueError:
        return None


def brute_force_ingest(lines: pd.DataFrame, prefix, fields, required, defaults):
    rows = []
    for name, group in lines[lines.file_name.str.startswith(prefix)].groupby("file_name"):
        group = group.sort_values("line_no")
        header_line = group[group.line_no == 1].line.iloc[0]
        names = next(csv.reader([header_line]))
        for line_no, line in zip(group.line_no, group.line):
            if line_no == 1 or line == "" or line == header_line:
                continue
            values = next(csv.reader([line])) if line else []
            rec = {}
            for field, kind in fields:
                text = values[names.index(field)] if field in names and names.index(field) < len(values) else None
                rec[field] = _typed(kind, None if text == "" else text)
            if any(rec[c] is None for c in required):
                continue
            for c, v in defaults.items():
                if rec[c] is None:
                    rec[c] = v
            rows.append((name, int(line_no), *[rec[f] for f, _ in fields]))
    return sorted(rows, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("kind", ["searches", "bookings"])
def test_ingest_matches_python_csv_parser(spark, kind, scale, scratch):
    folder = data_dir(scale)
    lines = pd.read_parquet(f"{folder}/upload_lines.parquet")
    if kind == "searches":
        expected = brute_force_ingest(lines, "searches/", uploads.SEARCH_FIELDS, uploads.SEARCH_REQUIRED,
                                      {"bounced_at": 1})
        accepted, rejected = uploads.ingest_search_uploads(Tables(spark, folder).upload_lines, scratch)
    else:
        expected = brute_force_ingest(lines, "bookings/", uploads.BOOKING_FIELDS, uploads.BOOKING_REQUIRED,
                                      {"booking_amount": 99})
        accepted, rejected = uploads.ingest_booking_uploads(Tables(spark, folder).upload_lines, scratch)
    got = sorted((tuple(r) for r in accepted.collect()), key=lambda r: (r[0], r[1]))
    assert len(got) == len(expected)
    assert got == expected
    # every data line is either accepted or quarantined with a reason
    assert rejected.where("reason = ''").count() == 0


def test_ingest_job_writes_accepted_and_quarantine(spark, scratch):
    out = f"{scratch}/uploads"
    accepted = uploads.ingest_search_uploads_job(spark, data_dir("sf0.01"), output=out)
    assert accepted.count() > 0
    assert spark.read.parquet(out).where("status = 'quarantined'").count() > 0


def _exact(folder, sql):
    return duckdb_frame(folder, sql)


def test_approx_city_daily_searchers_within_bound(spark):
    folder = data_dir("sf0.01")
    got = approx.approx_city_daily_searchers_job(spark, folder).toPandas()
    exact = _exact(folder, """SELECT city_id, CAST(ts AS DATE) AS day, count(DISTINCT user_name) AS x
                              FROM search_log WHERE ts IS NOT NULL AND city_id IS NOT NULL
                              AND user_name IS NOT NULL GROUP BY 1, 2""")
    got["day"] = pd.to_datetime(got["day"])
    exact["day"] = pd.to_datetime(exact["day"])
    m = got.merge(exact, on=["city_id", "day"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert ((m.searchers_est - m.x).abs() <= 0.05 * m.x + 1).all()


def test_approx_monthly_active_within_bound(spark):
    folder = data_dir("sf0.1")
    got = approx.approx_monthly_active_searchers_job(spark, folder).toPandas()
    exact = _exact(folder, """SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
                              count(DISTINCT user_name) AS u, count(DISTINCT device_id) AS d
                              FROM search_log WHERE ts IS NOT NULL GROUP BY 1""")
    got["month"] = pd.to_datetime(got["month"])
    exact["month"] = pd.to_datetime(exact["month"])
    m = got.merge(exact, on="month")
    assert len(m) == len(exact) == len(got)
    assert ((m.users_est - m.u).abs() <= 0.03 * m.u + 1).all()
    assert ((m.devices_est - m.d).abs() <= 0.03 * m.d + 1).all()


def _rank_ok(values, n, q, v):
    s = sorted(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_lead_quantiles_rank_bound(spark):
    folder = data_dir("sf0.01")
    got = approx.approx_lead_quantiles_job(spark, folder).toPandas()
    leads = _exact(folder, """SELECT city_id, CAST(check_in - CAST(ts AS DATE) AS INTEGER) AS lead FROM
                              (SELECT DISTINCT search_id, city_id, ts, check_in FROM search_log
                               WHERE bounced_at = 0 AND ts IS NOT NULL AND check_in IS NOT NULL
                               AND city_id IS NOT NULL)""")
    groups = leads.groupby("city_id")["lead"].apply(list).to_dict()
    assert set(groups) == set(got.city_id)
    for r in got.itertuples():
        vals = groups[r.city_id]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.n, 0.5, r.p50) and _rank_ok(vals, r.n, 0.9, r.p90)


def test_approx_price_quantiles_rank_bound(spark):
    folder = data_dir("odd")
    got = approx.approx_price_quantiles_job(spark, folder).toPandas()
    prices = _exact(folder, """
        WITH b AS (SELECT DISTINCT booking_id, ts, city_id, room_nights, booking_amount FROM booking_log
                   WHERE ts IS NOT NULL AND room_nights > 0),
        p AS (SELECT city_id, ts, CAST(CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\\.[0-9]+)?$')
                     THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END AS DOUBLE) / room_nights AS price
              FROM b)
        SELECT coalesce(c.city_type, 'NA') AS city_type, CAST(date_trunc('month', ts) AS DATE) AS month, price
        FROM p LEFT JOIN (SELECT DISTINCT city_id, city_type FROM city_master) c USING (city_id)
        WHERE price IS NOT NULL""")
    prices["month"] = pd.to_datetime(prices["month"])
    got["month"] = pd.to_datetime(got["month"])
    groups = prices.groupby(["city_type", "month"])["price"].apply(list).to_dict()
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = groups[(r.city_type, r.month)]
        assert r.n == len(vals)
        for q, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert _rank_ok(vals, r.n, q, v)


def test_booking_lead_price_quartiles_rank_bound(spark):
    folder = data_dir("sf0.01")
    got = approx.booking_lead_price_quartiles_job(spark, folder).toPandas()
    prices = _exact(folder, """
        WITH b AS (SELECT DISTINCT booking_id, ts, check_in, room_nights, booking_amount FROM booking_log
                   WHERE ts IS NOT NULL AND check_in IS NOT NULL AND room_nights > 0),
        p AS (SELECT CAST(check_in - CAST(ts AS DATE) AS INTEGER) AS lead,
                     CAST(CASE WHEN regexp_matches(trim(booking_amount), '^[+-]?[0-9]+(\\.[0-9]+)?$')
                     THEN CAST(trunc(CAST(trim(booking_amount) AS DOUBLE)) AS INTEGER) END AS DOUBLE) / room_nights AS price
              FROM b)
        SELECT CASE WHEN lead = 0 THEN '0' WHEN lead = 1 THEN '1' WHEN lead BETWEEN 2 AND 5 THEN '2-5'
                    WHEN lead BETWEEN 6 AND 10 THEN '6-10' WHEN lead BETWEEN 11 AND 30 THEN '11-30'
                    WHEN lead BETWEEN 31 AND 60 THEN '31-60' WHEN lead > 60 THEN '>60' ELSE 'negative' END AS band,
               price FROM p WHERE price IS NOT NULL""")
    groups = prices.groupby("band")["price"].apply(list).to_dict()
    assert set(groups) == set(got.ap_bucket)
    for r in got.itertuples():
        vals = groups[r.ap_bucket]
        assert r.n == len(vals)
        for q, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert _rank_ok(vals, r.n, q, v)
