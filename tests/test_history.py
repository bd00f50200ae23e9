"""Totals over earlier events are the same however the keys are spread, and all events are shuffled only for their window."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stayfunnel.operators.history import busiest, running_totals
from stayfunnel.plans.moments import point_in_time_features
from stayfunnel.tables import BOOKING_LOG, SEARCH_LOG

START = datetime(2025, 3, 1, 23)
TOTALS = {"amount": ("sum", "n"), "first": ("min", "ts"), "last": ("max", "ts")}


@pytest.fixture(scope="module")
def events(spark):
    # several events in an instant, on the hour, hours apart, and one user without a name
    minutes = [0, 0, 1, 59, 60, 60, 61, 180, 1500, 1500]
    rows = [(i, user, city, START + timedelta(minutes=m), 1 + i % 3)
            for user in ("ada", "bo", None) for i, (m, city) in enumerate(zip(minutes, "xyxxyxyyxx"))]
    return spark.createDataFrame(rows, "id int, user string, city string, ts timestamp_ntz, n long")


@pytest.mark.parametrize("upto", ["before", "at"])
@pytest.mark.parametrize("busy", ["", "user = 'ada'", "true"])
def test_busy_keys_change_no_total(events, busy, upto):
    heavy = busiest([events.where(busy or "false")], "user")
    got = running_totals(events, ["user", "city"], TOTALS, heavy, upto=upto).where("user IS NOT NULL").collect()
    rows = events.where("user IS NOT NULL").collect()
    assert len(got) == len(rows)
    for g in got:
        seen = [r for r in rows if (r.user, r.city) == (g.user, g.city) and (r.ts < g.ts or upto == "at" and r.ts == g.ts)]
        times = [r.ts for r in seen]
        assert (g.amount, g["first"], g["last"]) == (sum(r.n for r in seen), min(times, default=None), max(times, default=None))


def test_busiest_finds_the_account_that_dominates_a_log(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 5 == 0, "desk").otherwise(F.col("id").cast("string")).alias("user"))
    found = [r[0] for r in busiest([rows, rows], "user").collect()]
    assert spark.range(1).select(F.xxhash64(F.lit("desk"))).first()[0] in found and len(found) <= 1000


def test_point_in_time_features_join_no_table_to_all_searches(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = point_in_time_features(spark.createDataFrame([], SEARCH_LOG), spark.createDataFrame([], BOOKING_LOG))
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert df.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
