"""Room numbers, city ranks, paths and name matches against plain versions."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from stayfunnel.plans import city_flows, matching, stays
from stayfunnel.tables import BOOKING_LOG, HOTEL_MAP, Tables


def bookings(spark, rows):
    """Rows of (booking_id, user_name, city_id, hotel_name, first night, nights), made up for the test."""
    day = lambda n: None if n is None else dt.date(2025, 3, 1) + dt.timedelta(days=n)
    full = [dict(booking_id=b, user_name=u, city_id=c, hotel_name=h, check_in=day(i), check_out=day(i + n)) for b, u, c, h, i, n in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in BOOKING_LOG.names) for r in full], BOOKING_LOG)


def check_rooms(rows):
    taken, used, nights = set(), defaultdict(set), Counter()
    for r in rows:
        for d in range((r.check_out - r.check_in).days):
            night = (r.city_id, r.hotel_name, r.check_in + dt.timedelta(days=d))
            assert (*night, r.room) not in taken
            taken.add((*night, r.room))
            nights[night] += 1
        used[r.city_id, r.hotel_name].add(r.room)
    for hotel, rooms in used.items():
        assert rooms == set(range(1, max(n for night, n in nights.items() if night[:2] == hotel) + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rooms_of_real_bookings(spark, scale):
    rows = stays.room_assignment_job(spark, data_dir(scale)).collect()
    wanted = {r.booking_id for r in Tables(spark, data_dir(scale)).booking_log.where("city_id IS NOT NULL AND check_in < check_out").collect()}
    assert len(rows) == len(wanted) and {r.booking_id for r in rows} == wanted
    check_rooms(rows)


def test_rooms_of_one_busy_hotel(spark, scratch):
    rng = np.random.default_rng(4)
    made = [(f"b{i}", "u", "c", "h", int(rng.integers(0, 60)), int(rng.integers(-1, 12))) for i in range(1500)]
    rows = stays.room_assignment(bookings(spark, made + made[:300]), scratch).collect()
    assert len(rows) == sum(n > 0 for *_, n in made)
    check_rooms(rows)
    assert stays.room_assignment(bookings(spark, []), scratch + "/none").count() == 0


def test_overlapping_stays_by_hand(spark):
    found = stays.overlapping_stays(bookings(spark, [
        ("a", "u", "x", "h", 0, 3), ("b", "u", "y", "h", 2, 4), ("c", "u", "x", "h", 6, 2), ("d", "u", "x", "h", 2, 1),
        ("a", "u", "x", "h", 0, 3), ("e", "v", "x", "h", 0, 9), ("f", "u", "x", "h", 4, 0)]))
    assert {r.booking_id: (r.overlaps, r.shared_nights) for r in found.collect()} == {"a": (2, 1), "b": (2, 1), "d": (2, 1)}


def plain_journeys(spark, folder):
    t = Tables(spark, folder)
    cities = {r.city_id for r in t.city_master.collect()}
    rows = {(r.user_name, r.ts, r.search_id, r.city_id) for r in t.search_log.collect() if r.user_name is not None and r.ts and r.city_id in cities}
    return {user: [x[1:] for x in own] for user, own in groupby(sorted(rows), key=lambda x: x[0])}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_city_flow_rank(spark, scale):
    flow = Counter()
    for steps in plain_journeys(spark, data_dir(scale)).values():
        flow.update({(a[2], b[2]) for a, b in zip(steps, steps[1:]) if a[2] != b[2]})
    names = sorted({c for pair in flow for c in pair})
    matrix = np.zeros((len(names), len(names)))
    for (a, b), n in flow.items():
        matrix[names.index(b), names.index(a)] = n
    out = matrix.sum(0)
    follow = np.where(out > 0, matrix / np.maximum(out, 1), 1 / len(names))
    score = np.linalg.solve(np.eye(len(names)) - 0.85 * follow, np.full(len(names), 0.15 / len(names)))
    got = {r.city_id: r for r in city_flows.city_flow_rank_job(spark, data_dir(scale)).collect()}
    assert sorted(got) == names
    for i, name in enumerate(names):
        assert (got[name].inflow, got[name].outflow) == (matrix[i].sum(), out[i])
        assert abs(got[name].score / score[i] - 1) <= 1e-4


def test_frequent_city_paths(spark):
    folder, share = data_dir("sf0.001"), 0.03
    journeys = plain_journeys(spark, folder)
    instants = [[{c for *_, c in own} for _, own in groupby(steps, key=lambda s: s[0])] for steps in journeys.values()]

    def follows(sequence, path):
        at = 0
        for cities in sequence:
            at += at < len(path) and path[at] in cities
        return at == len(path)

    cities = {c for s in instants for i in s for c in i}
    expected, longer = {}, [(c,) for c in cities]
    while longer:
        paths, longer = [(*p, c) for p in longer for c in cities if c != p[-1]], []
        for path in paths:
            n = sum(follows(s, path) for s in instants)
            if n >= 3 and n / len(instants) >= share:
                expected[path] = n
                longer.append(path)
    got = {tuple(r.path): r.users for r in city_flows.frequent_city_paths_job(spark, folder, min_share=share).collect()}
    assert got == expected and len(got) > 3


def test_paths_ignore_copies_and_searches_that_lack_a_key(spark):
    rows = [(10 * n + i, user, f"2025-01-01 10:0{i}:00", city) for n, user in enumerate("abcd") for i, city in enumerate("xyy")]
    odd = [(90, None, "2025-01-01 10:00:00", "x"), (91, "a", None, "x"), (92, "e", "2025-01-01 10:00:00", "unknown"), (93, "e", "2025-01-01 10:01:00", None)]
    searches = spark.createDataFrame(rows + rows + odd, "search_id long, user_name string, ts string, city_id string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    cities = spark.createDataFrame([("x",), ("y",), ("y",)], "city_id string")
    assert [tuple(r) for r in city_flows.frequent_city_paths(searches, cities).collect()] == [(["x", "y"], 4, 1.0)]


def test_names_match_by_characters(spark):
    rows = [("1", "u", "x", "Grand Hôtel", 0, 1), ("2", "u", "x", "Grand Hotel", 0, 1), ("3", "u", "y", "Any", 0, 1), ("3", "u", "y", "Any", 0, 1), ("4", "u", "x", "", 0, 1)]
    hotels = [(name, None, city, None) for city, name in [("x", "Grand Hotel"), ("x", "Grand Hötel"), ("x", "Ab"), ("x", "Aa"), ("x", None), (None, "Any")]]
    found = matching.hotel_name_matches(bookings(spark, rows), spark.createDataFrame(hotels, HOTEL_MAP)).collect()
    assert {(r.city_id, r.hotel_name): (r.bookings, r.nearest_name, r.distance) for r in found} == {
        ("x", "Grand Hôtel"): (1, "Grand Hotel", 1), ("y", "Any"): (1, None, None), ("x", ""): (1, "Aa", 2)}
