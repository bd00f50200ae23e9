"""Merging into the stored profile touches only the batch's days and equals a rebuild."""

import datetime as dt
import os

from conftest import data_dir
from stayfunnel.plans.profile import user_profile
from stayfunnel.plans.upsert import ProfileStore
from stayfunnel.tables import Tables


def _files(root):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f))
            for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_one_day_batch_rewrites_that_day_only(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    s = t.search_log.where("logged_at >= '2025-03-01' AND logged_at < '2025-03-15'")
    b = t.booking_log.where("ts >= '2025-03-01' AND ts < '2025-03-15'")
    day = "'2025-03-10'"
    store = ProfileStore(spark, scratch, period="day")
    store.merge(s.where(f"date(logged_at) <> {day}"), b.where(f"date(ts) <> {day}"))
    before = _files(scratch)
    new_s, new_b = s.where(f"date(logged_at) = {day}"), b.where(f"date(ts) = {day}")
    assert new_s.count()
    store.merge(new_s, new_b)
    after = _files(scratch)
    assert all("2025-03-10" in path for path, _ in before.items() ^ after.items())
    for as_of in ("2026-01-01", dt.date(2026, 2, 1)):
        expected = sorted(user_profile(s, b, as_of).collect(), key=str)
        assert sorted(store.read(as_of).collect(), key=str) == expected
    store.merge(new_s, new_b)
    assert sorted(store.read("2026-02-01").collect(), key=str) == expected
