"""Wide uploads, large amounts, stored rows and result locations."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import data_dir
from stayfunnel.functions import parse_amount
from stayfunnel.operators.merge import BucketedTable
from stayfunnel.plans import journeys, profile
from stayfunnel.sources import uploads
from stayfunnel.tables import SEARCH_LOG


def test_upload_with_many_columns_is_accepted(spark, scratch):
    # a made-up upload whose known fields follow twenty others
    names = [f"extra{i}" for i in range(20)] + [n for n, _ in uploads.SEARCH_FIELDS]
    values = ["x"] * 20 + ["0", "a@b.example", "2025-01-01 10:00:00", "1", "IOS", "2025-02-01", "2", "Rome", "c1", "1", "2025-02-03"]
    lines = spark.createDataFrame([("searches/wide.csv", 1, ",".join(names)), ("searches/wide.csv", 2, ",".join(values))],
                                  "file_name string, line_no int, line string")
    accepted, quarantined = uploads.ingest_search_uploads(lines, scratch)
    assert quarantined.count() == 0 and accepted.first().city_name == "Rome"


def test_read_error_stops_a_merge(spark, scratch, monkeypatch):
    table = BucketedTable(spark, f"{scratch}/t", ["k"], buckets=2)
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))

    def broken(self):
        raise AnalysisException("storage is away", errorClass="FAILED_READ_FILE.NO_HINT", messageParameters={"path": "t"})

    reader = type(spark.read)
    with monkeypatch.context() as m:
        m.setattr(reader, "parquet", lambda self, *paths: broken(self))
        with pytest.raises(AnalysisException):
            table.upsert(spark.createDataFrame([("c", 3)], "k string, v int"))
    assert sorted(r.k for r in table.read().collect()) == ["a", "b"]


def test_merge_stopped_at_any_step_loses_nothing(spark, scratch, monkeypatch):
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v int")
    stored = lambda table: sorted((r.k, r.v) for r in table.read().collect())
    table = BucketedTable(spark, f"{scratch}/t", ["k"], buckets=2)
    table.upsert(rows(("a", 1), ("b", 2), ("c", 3)))

    def stop(*_):
        raise RuntimeError("stopped")

    for value in (10, 20, 30):  # both slots of the buckets take their turn
        before = stored(table)
        with monkeypatch.context() as m:
            m.setattr(BucketedTable, "_switch", stop)  # all files are written, but the merge doesn't end
            with pytest.raises(RuntimeError):
                table.upsert(rows(("a", value), ("d", value)))
        assert stored(table) == before
        again = BucketedTable(spark, f"{scratch}/t", ["k"])
        again.upsert(rows(("a", value), ("d", value)))
        assert stored(again) == [("a", value), ("b", 2), ("c", 3), ("d", value)]


def test_append_that_is_repeated_adds_no_copies(spark, scratch, monkeypatch):
    table = BucketedTable(spark, f"{scratch}/t", ["k"], buckets=2)
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, id int")
    for _ in range(2):
        assert table.append_new(batch, "id") == table.touched_buckets(batch)
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3]


def test_bucket_that_becomes_empty_shows_no_older_rows(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", ["k"], buckets=1)
    kept = spark.createDataFrame([("a", 1)], "k string, v int")
    for build, expected in ((kept, 1), (kept.where("v > 1"), 0), (kept, 1), (kept, 1), (kept.where("v > 1"), 0)):
        table.recompute([0], lambda _: build)
        assert table.read().count() == expected
    table.upsert(kept)
    assert table.read([0]).count() == 1


def test_second_run_replaces_the_stored_profile(spark):
    paths = [{f.rsplit("/", 1)[0] for f in profile.user_profile_job(spark, data_dir("sf0.001")).inputFiles()} for _ in range(2)]
    assert paths[0] == paths[1] and len(paths[0]) == 1


def test_switches_count_journeys_that_end_in_a_booking(spark):
    start = dt.datetime(2025, 3, 1, 10)
    search = lambda i, user, minute, city, bounced: (i, bounced, user, start + dt.timedelta(minutes=minute), 1, "IOS", None, 1, city, city, 1, None, start)
    rows = [search(1, "u", 0, "a", 1), search(2, "u", 3, "b", 1), search(3, "u", 6, "a", 1), search(4, "u", 9, "b", 0),
            search(5, "v", 0, "a", 0), search(6, "v", 3, "b", 1)]
    got = {(r.from_city_id, r.to_city_id): (r.switches, r.booked_journeys)
           for r in journeys.journey_city_switches(spark.createDataFrame(rows, SEARCH_LOG)).collect()}
    assert got == {("a", "b"): (3, 1), ("b", "a"): (1, 1)}
