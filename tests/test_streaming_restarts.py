"""Streams fed in several runs, with stops in between, end equal to the batch results."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_frame
from conftest import data_dir
from stayfunnel.operators.sessions import sessions
from stayfunnel.plans.profile import user_profile
from stayfunnel.plans.upsert import ProfileStore
from stayfunnel.reference_sql import reference_sql
from stayfunnel.streaming import jobs
from stayfunnel.streaming.visits import VisitStore, start_visit_stream
from stayfunnel.tables import Tables


def _stage(spark, df, stage_dir, parts):
    """Write ``df`` as ``parts`` separate Parquet files; return their paths in order."""
    paths = []
    for k in range(parts):
        out = os.path.join(stage_dir, f"part{k}")
        df.where(F.pmod(F.xxhash64("_split"), F.lit(parts)) == k).drop("_split").coalesce(1) \
          .write.mode("overwrite").parquet(out)
        paths += sorted(glob.glob(os.path.join(out, "*.parquet")))
    return paths


def _deliver(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(landing, f"{len(os.listdir(landing)):04d}.parquet"))


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("staged"))
    t = Tables(spark, data_dir("sf0.01"))
    searches = t.search_log.withColumn("_split", F.col("search_id"))
    # made-up re-sends for the test: a slice of searches delivered again in the last file
    resent = t.search_log.where(F.pmod("search_id", F.lit(7)) == 0).withColumn("_split", F.lit(3))
    bookings = t.booking_log.withColumn("_split", F.col("booking_id"))
    s_paths = _stage(spark, searches.unionByName(resent), f"{root}/s", 4)
    b_paths = _stage(spark, bookings, f"{root}/b", 4)
    return root, s_paths, b_paths, t


def test_search_ingest_survives_restarts(spark, staged, tmp_path):
    _, s_paths, _, t = staged
    landing, ck, target = str(tmp_path / "land"), str(tmp_path / "ck"), str(tmp_path / "table")
    for chunk in (s_paths[:2], s_paths[2:3], s_paths[3:]):
        _deliver(chunk, landing)
        stream = jobs.folder_stream(spark, landing, "search_log", max_files_per_trigger=1)
        jobs.start_ingest(jobs.deduplicated_searches(stream), target, ck).awaitTermination()
    got = spark.read.parquet(target)
    expected = t.search_log.distinct()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_session_rollup_and_profile_survive_restarts(spark, staged, tmp_path):
    _, s_paths, b_paths, t = staged
    s_land, b_land = str(tmp_path / "s"), str(tmp_path / "b")
    sess_store = jobs.SessionStore(spark, str(tmp_path / "sessions"))
    prof_store = ProfileStore(spark, str(tmp_path / "profile"))
    for k in range(4):
        _deliver(s_paths[k:k + 1], s_land)
        _deliver(b_paths[k:k + 1], b_land)
        s_stream = jobs.folder_stream(spark, s_land, "search_log")
        b_stream = jobs.folder_stream(spark, b_land, "booking_log")
        jobs.start_session_rollup(s_stream, sess_store, str(tmp_path / "ck_s")).awaitTermination()
        jobs.start_profile_stream(jobs.folder_stream(spark, s_land, "search_log"), b_stream, prof_store,
                                  str(tmp_path / "ck_p")).awaitTermination()
    exp_sessions = sessions(t.search_log)
    got_sessions = sess_store.read()
    assert got_sessions.count() == exp_sessions.count()
    assert got_sessions.exceptAll(exp_sessions).count() == 0
    exp_profile = user_profile(t.search_log, t.booking_log)
    got_profile = prof_store.read()
    assert got_profile.count() == exp_profile.count()
    assert got_profile.exceptAll(exp_profile).count() == 0


def test_hourly_counts_take_late_rows(spark, staged, tmp_path):
    _, s_paths, _, _ = staged
    landing = str(tmp_path / "land")
    table = jobs.BucketedTable(spark, str(tmp_path / "hourly"), ["city_id", "window_start"], buckets=8)
    # deliver the files in reverse order: every window receives rows after it was first written
    for p in reversed(s_paths):
        _deliver([p], landing)
        agg = jobs.hourly_city_searches(jobs.folder_stream(spark, landing, "search_log"))
        jobs.start_merged_aggregate(agg, table, str(tmp_path / "ck")).awaitTermination()
    expected = duckdb_frame(data_dir("sf0.01"), open(_sql("stream_hourly_city_searches")).read())
    got = table.read().select("city_id", "window_start", "window_end", "searches", "booked")
    assert_same_rows(got, expected, "hourly after restarts")


def _sql(name):
    from stayfunnel.reference_sql import sql_files
    return sql_files()[name]


def test_search_ingest_month_by_month(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    months = t.search_log.withColumn("_split", F.date_format("logged_at", "yyyyMM"))
    paths = []
    for m in sorted(r[0] for r in months.select("_split").distinct().collect()):
        out = str(tmp_path / f"stage{m}")
        months.where(F.col("_split") == m).drop("_split").coalesce(1).write.parquet(out)
        paths += sorted(glob.glob(os.path.join(out, "*.parquet")))
    landing, target = str(tmp_path / "land"), str(tmp_path / "table")
    # one month arrives per run, oldest first, as a log does
    for path in paths:
        _deliver([path], landing)
        stream = jobs.folder_stream(spark, landing, "search_log")
        jobs.start_ingest(jobs.deduplicated_searches(stream), target,
                          str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(target)
    assert got.count() == t.search_log.distinct().count()
    assert got.exceptAll(t.search_log.distinct()).count() == 0


def test_bucketed_table_keeps_its_bucket_count(spark, tmp_path):
    path = str(tmp_path / "t")
    table = jobs.BucketedTable(spark, path, ["k"], buckets=5)
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    again = jobs.BucketedTable(spark, path, ["k"])
    assert again.buckets == 5
    again.upsert(spark.createDataFrame([("a", 3)], "k string, v int"))
    assert sorted(tuple(r) for r in again.read().select("k", "v").collect()) == [("a", 3), ("b", 2)]
    with pytest.raises(ValueError):
        jobs.BucketedTable(spark, path, ["k"], buckets=7)


def test_session_store_touches_only_the_days_it_receives(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    store = jobs.SessionStore(spark, str(tmp_path / "s"), period="day")
    march = t.search_log.where("to_date(ts) BETWEEN '2025-03-01' AND '2025-03-31'")
    store.merge(march)
    touched = store.rows.touched_buckets(jobs.keyed_search_rows(
        t.search_log.where("to_date(ts) = '2025-03-31'")))
    assert touched and all(b.startswith("2025-03-31_") for b in touched)
    assert store.read().exceptAll(sessions(march)).count() == 0
    assert sessions(march).exceptAll(store.read()).count() == 0


def test_abandoned_visits_survive_restarts_and_late_searches(spark, staged, tmp_path):
    _, s_paths, _, _ = staged
    landing, seen = str(tmp_path / "land"), []
    for k in range(4):  # the parts are cut by search id, so each holds searches that the ones before lacked
        _deliver(s_paths[k:k + 1], landing)
        store = VisitStore(spark, str(tmp_path / "store"))
        stream = jobs.folder_stream(spark, landing, "search_log", max_files_per_trigger=1)
        start_visit_stream(stream, store, str(tmp_path / "ck")).awaitTermination()
        seen.append(store.abandoned().count())
    assert all(seen) and 0 < seen[-1] <= store.abandoned(stream_ended=True).count()
    expected = duckdb_frame(data_dir("sf0.01"), reference_sql("stream_abandoned_sessions"))
    assert_same_rows(store.abandoned(stream_ended=True), expected)
