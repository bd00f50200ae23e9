"""Synthetic data: partition independence, shapes, value ranges, journeys, bookings, noise."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from stayfunnel.plans import synth
from stayfunnel.plans.features import features_from_folder
from stayfunnel.tables import SEARCH_LOG, Tables


@pytest.fixture(scope="module")
def generated(spark):
    t = Tables(spark, data_dir("sf0.001"))
    return synth.build_dataset(spark, t.travelers, t.city_master, journey_fraction=0.2), t


def test_output_ignores_partitioning(spark, generated):
    out, t = generated
    other = synth.build_dataset(spark, t.travelers.repartition(7), t.city_master.repartition(3),
                                journey_fraction=0.2)
    for name in ["searches", "bookings", "hotels"]:
        assert out[name].exceptAll(other[name]).count() == 0, name
        assert other[name].exceptAll(out[name]).count() == 0, name


def test_searches_have_the_log_schema_and_ranges(generated):
    out, t = generated
    s = out["searches"]
    assert s.schema.simpleString() == SEARCH_LOG.simpleString()
    n_users = t.travelers.where("user_name IS NOT NULL").select("user_name").distinct().count()
    independent = s.where(F.col("search_id") < 5 * n_users)
    assert independent.count() == 5 * n_users
    assert s.select("search_id").distinct().count() == s.count()
    bad = s.where("num_people < 1 OR num_people > 9 OR num_rooms < ceil(num_people / 2) OR num_rooms > num_people "
                  "OR device_id < 1000000 OR device_id > 9999999 OR check_out < check_in "
                  "OR flavor NOT IN ('Android', 'IOS') OR bounced_at NOT IN (0, 1) OR logged_at <= ts "
                  "OR user_name IS NULL OR city_id IS NULL")
    assert bad.count() == 0
    share = independent.where("bounced_at = 0").count() / independent.count()
    assert 0.25 < share < 0.35


def test_journeys_step_three_minutes_and_book_last(generated):
    out, t = generated
    n_users = t.travelers.where("user_name IS NOT NULL").select("user_name").distinct().count()
    j = out["searches"].where(F.col("search_id") >= 5 * n_users) \
        .withColumn("journey", F.floor((F.col("search_id") - 5 * n_users) / 8)) \
        .withColumn("n", (F.col("search_id") - 5 * n_users) % 8)
    assert j.count() > 0
    per = j.groupBy("journey").agg(F.count(F.lit(1)).alias("steps"), F.countDistinct("user_name").alias("u"),
                                   F.countDistinct("device_id").alias("d"), F.max("n").alias("r"))
    assert per.where("steps < 2 OR steps > 7 OR u != 1 OR d != 1 OR steps != r + 1").count() == 0
    booked_early = j.join(per, "journey").where("bounced_at = 0 AND n != r")
    assert booked_early.count() == 0


def test_one_booking_per_booked_search(generated):
    out, _ = generated
    s, b = out["searches"], out["bookings"]
    assert b.count() == s.where("bounced_at = 0").count()
    assert b.select("booking_id").distinct().count() == b.count()
    assert b.join(s.where("bounced_at = 0"), "search_id", "left_anti").count() == 0
    assert b.where("room_nights != datediff(check_out, check_in)").count() == 0
    assert b.where("CAST(booking_amount AS INT) NOT BETWEEN 100 AND 3999").count() == 0


def test_hotels_are_five_per_city_with_ids(generated):
    out, t = generated
    h = out["hotels"]
    cities = t.city_master.select("city_id").distinct().count()
    assert h.count() == 5 * cities
    assert h.where("hotel_uuid IS NULL").count() == 0


def test_noise_blanks_cells(spark, generated):
    out, _ = generated
    noisy = synth.add_noise(out, 30)
    s = noisy["searches"]
    total = s.count()
    for c in ["bounced_at", "flavor", "check_in"]:
        share = s.where(F.col(c).isNull()).count() / total
        assert 0.2 < share < 0.4, c
    assert s.where("check_in IS NULL AND check_out IS NOT NULL").count() == 0


def test_generated_dimensions(spark):
    users = synth.generate_users(spark, 500, seed=9)
    cities = synth.generate_cities(spark, 400, seed=9)
    assert users.count() == 500 and users.where("user_name NOT LIKE '%@%.example'").count() == 0
    assert cities.select("city_id").distinct().count() == 400
    share = cities.where("city_type = 'Business'").count() / 400
    assert 0.2 < share < 0.36
    again = synth.generate_cities(spark.range(1).sparkSession, 400, seed=9)
    assert cities.exceptAll(again).count() == 0
    # a generated data set can be built from generated dimensions alone
    out = synth.build_dataset(spark, users, cities, searches_per_user=2, journey_fraction=0.05)
    assert out["searches"].count() >= 2 * users.distinct().count()


def test_job_stores_a_folder_that_other_jobs_read(spark, scratch):
    searches = synth.build_funnel_dataset_job(spark, data_dir("sf0.001"), searches_per_user=2, output=scratch)
    new = Tables(spark, scratch)
    assert searches.count() == new.search_log.count()
    assert new.booking_log.count() == new.search_log.where("bounced_at = 0").count()
    assert new.hotel_map.count() == 5 * new.city_master.count()
    assert features_from_folder(spark, scratch).where("pscore = 1").count() > 0
    again = synth.build_funnel_dataset_job(spark, data_dir("sf0.001"), searches_per_user=4, output=f"{scratch}/more")
    assert again.count() > searches.count()
