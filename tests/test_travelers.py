"""Travelers against a plain walk over the links; suggestions with small blocks."""

import random

import pandas as pd

from conftest import data_dir
from stayfunnel.operators.groups import group_leaders, shared_groups, star_links
from stayfunnel.plans.travelers import also_searched_cities, resolve_travelers
from stayfunnel.tables import BOOKING_LOG, SEARCH_LOG, Tables


def walked_groups(names, links):
    leader = {n: n for n in names}

    def find(n):
        while leader[n] != n:
            n = leader[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        leader[max(a, b)] = min(a, b)
    return {n: find(n) for n in names}


def test_leaders_of_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(120)]
    star = [("hub", f"s{i}") for i in range(50)]
    loose = [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(150)]
    links = [(max(a, b), min(a, b)) for a, b in chain + star + loose if a != b]
    got = {r["node"]: r["leader"] for r in group_leaders(spark.createDataFrame(links, "node string, other string"))
           .collect()}
    expected = walked_groups({n for link in links for n in link}, links)
    assert got == {n: first for n, first in expected.items() if n != first}


def test_only_groups_with_several_members_are_linked(spark):
    rows = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, "c"), (2, "x"), (2, "x"), (None, "y"), (None, "z")],
                                 "device long, name string")
    assert sorted(map(tuple, shared_groups(rows, "device", "name").collect())) == [(1, "a"), (1, "b"), (1, "c")]
    assert sorted(map(tuple, star_links(rows, "device", "name").collect())) == [("b", "a"), ("c", "a")]


def test_travelers_of_the_logs(spark):
    for scale in ("sf0.001", "odd"):
        t = Tables(spark, data_dir(scale))
        searches = t.search_log.select("user_name", "device_id").dropna().distinct().toPandas()
        names = set(searches.user_name) | {r[0] for r in t.booking_log.select("user_name").dropna().distinct().collect()}
        links = []
        for _, users in searches.groupby("device_id").user_name:
            links += [(users.iloc[0], u) for u in users]
        names |= {r[0] for r in t.search_log.select("user_name").dropna().distinct().collect()}
        for _, users in pd.Series(sorted(names)).groupby(lambda i: sorted(names)[i].strip().lower()):
            links += [(users.iloc[0], u) for u in users]
        expected = walked_groups(names, links)
        sizes = pd.Series(expected).value_counts()
        got = {r["user_name"]: (r["traveler"], r["user_names"])
               for r in resolve_travelers(t.search_log, t.booking_log).collect()}
        assert got == {n: (first, sizes[first]) for n, first in expected.items()}


def test_travelers_of_empty_logs(spark):
    assert resolve_travelers(spark.createDataFrame([], SEARCH_LOG), spark.createDataFrame([], BOOKING_LOG)).count() == 0


def test_block_size_does_not_change_suggestions(spark):
    t = Tables(spark, data_dir("sf0.001"))
    wide = also_searched_cities(t.search_log, t.city_master).collect()
    narrow = also_searched_cities(t.search_log, t.city_master, block=3).collect()
    assert wide and sorted(wide) == sorted(narrow)
