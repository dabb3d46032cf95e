"""Operators against brute-force answers on small rows built here (ties, nulls, gaps)."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekit.operators import (
    count_copies,
    dense_rank_desc,
    ranked_within,
    rows_at_group_max,
    top_one_within,
    week_over_week,
    with_previous,
)
from tablekit.quality.expectations import between, expect_between, in_set, not_null, unique, validate


def test_week_over_week_pairs_by_date_not_position(spark):
    days = [(dt.date(2023, 1, 1), 5), (dt.date(2023, 1, 8), 7), (dt.date(2023, 1, 10), 3), (dt.date(2023, 1, 17), 1)]
    daily = spark.createDataFrame(days, "date date, n bigint")
    inner = {r["date"]: tuple(r)[1:] for r in week_over_week(daily, "n", last_name="prev").collect()}
    assert inner == {dt.date(2023, 1, 8): (7, 5, 2), dt.date(2023, 1, 17): (1, 3, -2)}
    left = week_over_week(daily, "n", last_name="prev", how="left").collect()
    assert len(left) == 4


def test_ranked_within_keeps_ties(spark):
    rows = [("d1", "a", 5), ("d1", "b", 5), ("d1", "c", 4), ("d1", "d", 3), ("d1", "e", 3), ("d2", "a", 1)]
    df = spark.createDataFrame(rows, "g string, k string, n bigint")
    got = sorted((r["g"], r["k"], r["rank"]) for r in ranked_within(df, ["g"], "n", max_rank=3).collect())
    assert got == [("d1", "a", 1), ("d1", "b", 1), ("d1", "c", 3), ("d2", "a", 1)]


def test_top_one_within_breaks_ties_by_smallest_key(spark):
    df = spark.createDataFrame([(1, "b", 9), (1, "a", 9), (1, "c", 2), (2, "z", 1)], "m int, k string, n bigint")
    got = sorted(tuple(r) for r in top_one_within(df, ["m"], "k", "n").collect())
    assert got == [(1, "a", 9), (2, "z", 1)]


def test_dense_rank_desc_with_nulls_and_ties(spark):
    df = spark.createDataFrame([(1, 8), (2, 14), (3, 14), (4, None), (5, -1)], "id int, cap bigint")
    got = sorted((r["id"], r["r"]) for r in dense_rank_desc(df, "cap", "r").collect())
    assert got == [(1, 2), (2, 1), (3, 1), (4, 4), (5, 3)]


def test_rows_at_group_max_keeps_ties_and_skips_unreadable(spark):
    rows = [("f", "99s"), ("f", "100"), ("f", "100"), ("f", None), ("g", "M"), ("h", "-2"), ("h", "-3")]
    df = spark.createDataFrame(rows, "file string, t string")
    got = sorted(tuple(r) for r in rows_at_group_max(df, ["file"], F.expr("try_cast(t as double)")).collect())
    assert got == [("f", "100"), ("f", "100"), ("h", "-2")]


def test_count_copies_sums_to_input(spark):
    rows = [(1, None), (1, None), (2, "x"), (2, "y")]
    out = count_copies(spark.createDataFrame(rows, "a int, b string")).collect()
    assert sorted(tuple(r) for r in out) == [(1, None, 2), (2, "x", 1), (2, "y", 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 200), st.integers(1, 9)), min_size=1, max_size=40))
def test_with_previous_matches_sorted_scan(spark, events):
    """The bucketed lag equals a plain per-key scan in sequence order."""
    rows = [(k, i, t, v) for i, (k, t, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "k int, id int, t int, v int").withColumn("day", (F.col("t") / 50).cast("int"))
    order = F.struct(F.col("t"), F.col("id"))
    got = {r["id"]: r["prev_v"] for r in with_previous(df, ["k"], "day", order, ["v"]).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[2], r[1]))
        for prev, cur in zip([None, *seq[:-1]], seq):
            expected[cur[1]] = None if prev is None else prev[3]
    assert got == expected


def test_expect_between_counts(spark):
    df = spark.createDataFrame([(59,), (60,), (86400,), (86401,), (None,)], "d bigint")
    r = expect_between(df, "d", 60, 86400).first()
    assert (r["element_count"], r["missing_count"], r["unexpected_count"], r["success"]) == (5, 1, 2, False)
    assert abs(r["unexpected_percent"] - 50.0) < 1e-9


def test_validate_suite_in_one_pass(spark):
    rows = [("a", 60, "member"), ("a", 10, "casual"), ("b", None, "Member"), (None, 100, None)]
    df = spark.createDataFrame(rows, "id string, d bigint, m string")
    suite = [not_null("id"), between("d", 60, 86400), in_set("m", ["member", "casual"]), unique("id")]
    got = {(r["expectation"], r["column"]): (r["missing_count"], r["unexpected_count"], r["success"])
           for r in validate(df, suite).collect()}
    assert got == {
        ("not_null", "id"): (0, 1, False),
        ("between", "d"): (1, 1, False),
        ("in_set", "m"): (1, 1, False),
        ("unique", "id"): (1, 2, False),
    }


def test_results_do_not_depend_on_partitioning(spark):
    from tablekit.plans.trips import daily_top_stations

    random.seed(7)
    base = dt.datetime(2019, 12, 1)
    rows = [(i, base + dt.timedelta(hours=random.randint(0, 24 * 30)), f"s{random.randint(0, 6)}") for i in range(400)]
    df = spark.createDataFrame(rows, "trip_id bigint, start_time timestamp_ntz, from_station_name string")
    one = sorted(tuple(r) for r in daily_top_stations(df.repartition(1)).collect())
    many = sorted(tuple(r) for r in daily_top_stations(df.repartition(13)).collect())
    assert one == many


def test_weekly_stats_iso_or_calendar_year(spark):
    from tablekit.operators import weekly_stats

    daily = spark.createDataFrame([(dt.date(2019, 12, 30), 4), (dt.date(2019, 1, 1), 2)], "date date, n bigint")
    iso = sorted((r["year"], r["week"]) for r in weekly_stats(daily, "n", prefix="n").collect())
    calendar = sorted((r["year"], r["week"]) for r in weekly_stats(daily, "n", prefix="n", use_iso_year=False).collect())
    assert iso == [(2019, 1), (2020, 1)]
    assert calendar == [(2019, 1)]


def test_duration_check_can_stop_the_write(spark, tmp_path):
    import pytest

    from tablekit.plans.rides import ExpectationFailed, ride_duration_quality

    # Made-up rides: one day whose valid durations add up to only 30 seconds.
    rides = spark.createDataFrame([("r1", "2023-01-01 10:00:00", "2023-01-01 10:00:30")],
                                  "ride_id string, started_at string, ended_at string")
    totals, check = ride_duration_quality(rides, str(tmp_path / "a"))
    assert check.first()["success"] is False and totals.count() == 1
    with pytest.raises(ExpectationFailed):
        ride_duration_quality(rides, str(tmp_path / "b"), fail_on_unexpected=True)
    assert not (tmp_path / "b").exists()


_trip_row = st.tuples(
    st.integers(1, 40),
    st.integers(0, 3 * 24 * 60),
    st.integers(1, 120),
    st.integers(1, 3),
    st.integers(1, 4),
    st.integers(1, 4),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(_trip_row, min_size=1, max_size=60))
def test_trip_jobs_do_not_depend_on_partitioning(spark, rows):
    from tablekit.plans.trips import TRIP_COLUMNS, bike_relocations, daily_top_stations, trip_dedup

    base = dt.datetime(2019, 12, 1)
    trips_rows = [
        (trip_id, base + dt.timedelta(minutes=start), base + dt.timedelta(minutes=start + length), bike,
         f"{length * 60}.0", origin, f"s{origin}", dest, f"s{dest}", "Subscriber", None, 1990)
        for trip_id, start, length, bike, origin, dest in rows
    ]
    # Repeat a few rows so exact copies are present.
    trips_rows += trips_rows[: len(trips_rows) // 3]
    schema = ("trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, bikeid int, tripduration string, "
              "from_station_id int, from_station_name string, to_station_id int, to_station_name string, "
              "usertype string, gender string, birthyear int")
    df = spark.createDataFrame(trips_rows, schema).select(*TRIP_COLUMNS)
    for job in (trip_dedup, daily_top_stations, bike_relocations):
        one = sorted(map(tuple, job(df.repartition(1)).collect()), key=repr)
        many = sorted(map(tuple, job(df.repartition(7)).collect()), key=repr)
        assert one == many, job.__name__


def test_bounded_broadcast_checks_the_size(spark):
    from tablekit.operators import bounded_broadcast

    big = spark.range(0, 5000).withColumn("k", F.col("id") % 7)
    small = spark.range(0, 7).withColumnRenamed("id", "k").withColumn("name", F.concat(F.lit("n"), F.col("k")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        under = big.join(bounded_broadcast(small, max_rows=10), "k")
        over = big.join(bounded_broadcast(small, max_rows=3), "k")
        under_plan = under._jdf.queryExecution().executedPlan().toString()
        over_plan = over._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in under_plan
        assert "BroadcastHashJoin" not in over_plan
        assert under.count() == over.count() == 5000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_month_grouping_by_year_and_age_reference_year(spark):
    from tablekit.plans.trips import longest_trips, monthly_station_counts

    # Made-up trips in the same month of two years.
    rows = [(1, dt.datetime(2018, 12, 5, 8), dt.datetime(2018, 12, 5, 9), 7, "3,600.0", 1, "s", 2, "t",
             "Subscriber", "Male", 1980),
            (2, dt.datetime(2019, 12, 5, 8), dt.datetime(2019, 12, 5, 8, 30), 7, "1,800.0", 1, "s", 2, "t",
             "Subscriber", "Male", 1990)]
    schema = ("trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, bikeid int, tripduration string, "
              "from_station_id int, from_station_name string, to_station_id int, to_station_name string, "
              "usertype string, gender string, birthyear int")
    trips = spark.createDataFrame(rows, schema)
    merged = [tuple(r) for r in monthly_station_counts(trips).collect()]
    assert merged == [(12, "s", 2)]
    split = sorted(tuple(r) for r in monthly_station_counts(trips, by_year=True).collect())
    assert split == [(2018, 12, "s", 1), (2019, 12, "s", 1)]
    ages = [(r["trip_id"], r["tripduration"], r["age"]) for r in longest_trips(trips, as_of_year=2020).collect()]
    assert ages == [(1, 3600.0, 40), (2, 1800.0, 30)]
