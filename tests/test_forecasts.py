"""Demand forecast, city suggestions and feature files on the sample tables and by hand."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from stayfunnel.plans import demand, feature_files, features, suggestions
from stayfunnel.tables import BOOKING_LOG, BOOKING_TIMES, Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_demand_counts_and_error(spark, scale):
    got = demand.forecast_city_demand_job(spark, data_dir(scale)).toPandas()
    t = Tables(spark, data_dir(scale))
    made = {r.booking_id: r.created_at for r in t.booking_times.collect() if r.created_at}
    cutoff, booked, actual, cities = dt.date(2025, 10, 1), Counter(), Counter(), set()
    for r in {x for x in t.booking_log.select("booking_id", "city_id", "check_in", "check_out").collect()}:
        if r.booking_id in made and r.city_id and r.check_in and r.check_out and r.check_in < r.check_out:
            early = made[r.booking_id] < dt.datetime(2025, 10, 1)
            cities |= {r.city_id} if early else set()
            for d in range((r.check_out - r.check_in).days):
                actual[r.city_id, r.check_in + dt.timedelta(days=d)] += 1
                booked[r.city_id, r.check_in + dt.timedelta(days=d)] += early
    assert len(got) == 56 * len(cities) == len(got[["city_id", "night"]].drop_duplicates())
    for r in got.itertuples():
        assert r.city_id in cities and 0 <= (r.night - cutoff).days < 56
        assert (r.on_books, r.actual) == (booked[r.city_id, r.night], actual[r.city_id, r.night]) and r.forecast >= r.on_books
    assert ((got.forecast - got.actual) ** 2).sum() <= 0.8 * ((got.on_books - got.actual) ** 2).sum()


def test_later_bookings_never_change_a_forecast(spark):
    # made up for the test: a booking every day for a stay ten days later, and some made after the cutoff
    day = lambda n: dt.date(2025, 6, 1) + dt.timedelta(days=n)
    row = lambda i, start: tuple({"booking_id": str(i), "city_id": "x", "hotel_name": "h", "user_name": "u", "check_in": day(start),
                                  "check_out": day(start + 1)}.get(f) for f in BOOKING_LOG.names)
    rows = [row(i, i + 10) for i in range(160)]
    times = [(str(i), dt.datetime.combine(day(i), dt.time(12))) for i in range(160)]
    run = lambda n: demand.forecast_city_demand(spark.createDataFrame(rows[:n], BOOKING_LOG), spark.createDataFrame(times[:n], BOOKING_TIMES))
    late, early = run(160).orderBy("night").collect(), run(122).orderBy("night").collect()
    assert [r.forecast for r in late] == [r.forecast for r in early] and sum(r.actual for r in late) > sum(r.actual for r in early)
    assert [r.on_books for r in late][:11] == [1] * 10 + [0]
    assert run(0).count() == 0


def test_suggestions_meet_later_searches(spark, scratch):
    got = suggestions.city_recommendations_job(spark, data_dir("sf0.1"), output=scratch).collect()
    rows = spark.read.parquet(f"{scratch}/searches").collect()
    known, later, popular = defaultdict(set), defaultdict(set), Counter()
    for r in rows:
        (known if r.ts < dt.datetime(2025, 10, 1) else later)[r.user_name].add(r.city_id)
    for cities in known.values():
        popular.update(cities)
    mine = defaultdict(list)
    for r in sorted(got, key=lambda r: r["rank"]):
        mine[r.user_name].append(r.city_id)
        assert r["rank"] == len(mine[r.user_name])
    order, hits, plain, tested = [c for c, _ in popular.most_common()], 0, 0, 0
    for user, cities in known.items():
        assert len(set(mine[user])) == len(mine[user]) == min(5, len(set(popular) - cities)) and not set(mine[user]) & cities
        if later[user] - cities:
            tested += 1
            hits += bool(set(mine[user]) & later[user])
            plain += bool(set([c for c in order if c not in cities][:5]) & later[user])
    assert tested >= 1000 and hits >= 0.95 * plain
    metric = spark.read.csv(f"{scratch}/metric", header=True, inferSchema=True).first()
    assert metric.test_users == tested and abs(metric.share_hit - hits / tested) < 1e-9


def test_feature_files_keep_every_value(spark, scratch):
    # made up for the test: names with commas, quotes, line breaks, accents, spaces, and no or empty text
    names = ["a,b", 'say "hi"', "back\\slash", "line\nbreak", " é ", "", None, "\\\"", "'", "#x"]
    rows = [(n, f"{n}#k", "1", n, "NA", "New", i, 2 ** 40, 0, 1, None, 1) for i, n in enumerate(names)]
    table = spark.createDataFrame(rows, feature_files.FEATURE_FIELDS)
    feature_files.append_csv_batch(table, f"{scratch}/a/one", header=False)
    back = feature_files.read_csv_table(spark, f"{scratch}/a/o*/*.csv", feature_files.FEATURE_FIELDS, header=False)
    assert Counter(back.collect()) == Counter(table.collect())


def test_score_feature_files(spark, scratch):
    folder = data_dir("sf0.01")
    got = feature_files.score_feature_files_job(spark, folder, output=scratch)
    t, quarters = Tables(spark, folder), feature_files.QUARTERS
    expected = features.period_features(t, *quarters["q3"]).unionByName(features.period_features(t, *quarters["q4"]))
    assert expected.schema.simpleString() == feature_files.FEATURE_FIELDS.simpleString()
    assert Counter(spark.read.parquet(f"{scratch}/scored_features").collect()) == Counter(expected.collect())
    scored = got.toPandas()
    assert 0 < len(scored) <= expected.count() and scored.probability.between(0, 1).all()
    again = feature_files.score_feature_files_job(spark, folder, f"{scratch}/files/features-q1/*.csv", f"{scratch}/files/features-q4/*.csv", f"{scratch}/again")
    assert 0 < again.count() < len(scored)
