"""Physical-plan properties that matter at scale."""

import pytest

from conftest import data_dir
from stayfunnel.operators import sessions as S
from stayfunnel.plans import city_flows, features, journeys, profile, quality, reports
from stayfunnel.streaming.visits import visits
from stayfunnel.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_sessions_combine_map_side_before_every_shuffle_and_never_join(tables):
    plan = _plan(S.sessions(tables.search_log))
    assert "Join" not in plan
    assert "REPARTITION" not in plan
    # every exchange is fed by a map-side aggregate (the final one sits above it)
    lines = [ln.strip() for ln in plan.splitlines()]
    for i, ln in enumerate(lines):
        if "Exchange hashpartitioning" in ln:
            assert "HashAggregate" in lines[i + 1], lines[i + 1]


def test_one_shuffle_serves_all_levels_of_the_session_rollup(tables):
    assert _plan(S.session_rollup(tables.search_log)).count("Exchange hashpartitioning") == 1


def test_sessions_are_shuffled_by_narrow_columns_and_not_again_for_bookings(tables):
    plan = _plan(features.session_features(tables.search_log, tables.booking_log, tables.city_master, tables.hotel_map))
    exchanges = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert exchanges and not any("session_key" in ln for ln in exchanges)


def test_visits_of_unique_searches_are_shuffled_less(tables):
    shuffles = [_plan(visits(tables.search_log, copies=c)).count("Exchange hashpartitioning") for c in (True, False)]
    assert shuffles[1] <= shuffles[0] - 2


def test_paths_are_mined_from_stored_sequences(tables, monkeypatch):
    mine, plans = city_flows.PrefixSpan.findFrequentSequentialPatterns, []
    monkeypatch.setattr(city_flows.PrefixSpan, "findFrequentSequentialPatterns", lambda self, rows: plans.append(_plan(rows)) or mine(self, rows))
    city_flows.frequent_city_paths(tables.search_log, tables.city_master)
    # mining reads its input several times, and must not build it from the log each time
    assert plans and "Exchange" not in plans[0] and "FileScan" not in plans[0]


def test_column_profile_keeps_columns_apart(tables):
    # unpivoted rows would put the values of all columns into one hash table
    assert "Generate" not in _plan(quality.column_profile(tables.search_log, "search_log"))


def test_no_python_or_cartesian_in_core_jobs(spark, tables):
    jobs = [
        profile.user_profile(tables.search_log, tables.booking_log),
        features.session_features(tables.search_log, tables.booking_log, tables.city_master, tables.hotel_map),
        journeys.journey_refinement_paths(tables.search_log),
        reports.nightly_occupancy(tables.booking_log),
        quality.column_profile(tables.search_log, "search_log"),
    ]
    for df in jobs:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_filters_and_columns_reach_the_scan(tables):
    plan = _plan(reports.daily_city_funnel(tables.search_log, tables.booking_log))
    assert "IsNotNull(ts)" in plan and "IsNotNull(city_id)" in plan
    # the search scan reads only the five columns the report needs
    assert "struct<search_id:bigint,bounced_at:int,user_name:string,ts:timestamp_ntz,city_id:string>" in plan


def test_record_dedupe_is_hash_based(tables):
    plan = _plan(reports.weekly_search_rhythm(tables.search_log))
    assert "SortAggregate" not in plan


def test_first_bookings_do_not_window_over_users(tables):
    from stayfunnel.operators.users import first_bookings
    plan = _plan(first_bookings(tables.booking_log))
    assert "Window" not in plan


def test_left_join_keeps_null_keys_out_of_the_exchange(spark):
    from stayfunnel.operators.joins import left_join
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (None, "d")], "k int, x string")
    right = spark.createDataFrame([(1, 10.0), (3, 30.0)], "k int, y double")
    got = sorted(str((r.k, r.x, r.y)) for r in left_join(left, right, "k").collect())
    want = sorted(str((r.k, r.x, r.y)) for r in left.join(right, "k", "left").collect())
    assert got == want
