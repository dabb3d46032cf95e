"""Bike moves and ride forecasts against plain versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tablekit.operators.transport import cheapest_moves
from tablekit.plans import stations

from .conftest import duckdb_rows

RIDES = (
    "ride_id string, started_at string, ended_at string, start_station_id string, start_station_name string, "
    "end_station_id string, end_station_name string, start_lat double, start_lng double, end_lat double, end_lng double"
)

# Net gain of every placed station and date, as the plan must respect it.
NET_GAINS_SQL = """
WITH r AS (SELECT DISTINCT ON (ride_id) * FROM rides),
e AS (SELECT start_station_id AS id, start_station_name AS name, started_at AS moment, -1 AS n, start_lat AS lat, start_lng AS lng FROM r
      UNION ALL SELECT end_station_id, end_station_name, ended_at, 1, end_lat, end_lng FROM r),
p AS (SELECT id, name FROM e WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0) GROUP BY 1, 2)
SELECT CAST(try_strptime(moment, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, id, name, SUM(n) AS gained FROM e JOIN p USING (id, name)
WHERE regexp_full_match(moment, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
GROUP BY 1, 2, 3 HAVING date IS NOT NULL AND gained != 0
"""


def least_cost(cost, supply, demand):
    """The least cost over all ways to pair single units."""
    full, short = np.repeat(np.arange(len(supply)), supply), np.repeat(np.arange(len(demand)), demand)
    if len(full) > len(short):
        return least_cost(cost.T, demand, supply)
    return min(cost[full, list(order)].sum() for order in permutations(short, len(full)))


def test_moves_cost_no_more_than_any_other_way():
    chance = np.random.default_rng(5)
    for _ in range(150):
        rows, columns = chance.integers(1, 5, 2)
        cost = chance.integers(0, 9, (rows, columns))
        supply, demand = chance.multinomial(chance.integers(1, 6), np.ones(rows) / rows), chance.multinomial(6, np.ones(columns) / columns)
        for s, d, c in ((supply, demand, cost), (demand, supply, cost.T)):
            moved = cheapest_moves(c, s, d)
            assert (moved >= 0).all() and (moved.sum(axis=1) <= s).all() and (moved.sum(axis=0) <= d).all()
            assert moved.sum() == min(s.sum(), d.sum())
            assert (moved * c).sum() == least_cost(c, s, d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_moves_what_each_station_has_too_many_or_too_few(spark, data_root, folder):
    gained = {row[:3]: row[3] for row in duckdb_rows(f"{data_root}/{folder}", NET_GAINS_SQL)}
    plan = stations.rebalancing_plan_job(spark, f"{data_root}/{folder}").collect()
    given, taken, moved = Counter(), Counter(), Counter()
    for row in plan:
        assert row.bikes >= 1 and row.distance_m >= 0
        given[row.date, row.from_station_id, row.from_station_name] += row.bikes
        taken[row.date, row.to_station_id, row.to_station_name] += row.bikes
        moved[row.date] += row.bikes
    assert all(bikes <= gained[station] for station, bikes in given.items())
    assert all(bikes <= -gained[station] for station, bikes in taken.items())
    for date in {station[0] for station in gained}:
        changes = [n for station, n in gained.items() if station[0] == date]
        assert moved[date] == min(sum(n for n in changes if n > 0), -sum(n for n in changes if n < 0))


def test_plan_takes_the_short_way_and_leaves_out_stations_without_a_place(spark):
    at = "2023-01-02 10:00:00"
    places = {"a": (41.0, -87.0), "b": (41.1, -87.0), "c": (41.2, -87.0), "d": (41.3, -87.0), "lost": (0.0, 0.0)}
    trip = lambda n, start, end, began=at: (f"r{n}", began, at, start, start.upper(), end, end.upper(), *places[start], *places[end])
    rows = [trip(1, "a", "b"), trip(1, "a", "b"), trip(2, "d", "c"), trip(3, "lost", "lost"), trip(4, "a", "lost", "2023-02-30 10:00:00")]
    plan = stations.rebalancing_plan(spark.createDataFrame(rows, RIDES)).collect()
    assert sorted((r.from_station_id, r.to_station_name, r.bikes) for r in plan) == [("b", "A", 1), ("c", "D", 1)]
    assert plan[0].distance_m == pytest.approx(11_119.5, abs=0.1)
    assert stations.rebalancing_plan(spark.createDataFrame([], RIDES)).count() == 0


def test_forecast_beats_last_week_and_ignores_later_rides(spark):
    chance = random.Random(3)
    rides = [(f"{day}-{i}", "Pier", f"2023-03-{day:02} 08:00:00") for day in range(1, 32) for i in range(chance.randint(5, 15))]
    schema = "ride_id string, start_station_name string, started_at string"
    forecast = lambda rows: {r.date.isoformat(): r for r in stations.ride_demand_forecast(spark.createDataFrame(rows, schema)).collect()}
    found = forecast(rides)
    assert (min(found), max(found)) == ("2023-03-15", "2023-04-07")
    assert found["2023-04-01"].rides is None and found["2023-04-01"].forecast > 0
    counts = Counter(int(ride_id.split("-")[0]) for ride_id, *_ in rides)
    known = [(counts[day], counts[day - 7], found[f"2023-03-{day}"].forecast) for day in range(15, 32)]
    assert sum((n - guess) ** 2 for n, _, guess in known) <= 0.75 * sum((n - before) ** 2 for n, before, _ in known)
    fewer = forecast([ride for ride in rides if ride[2] < "2023-03-20" or ride[2] > "2023-03-31"])
    assert all(fewer[f"2023-03-{day}"].forecast == found[f"2023-03-{day}"].forecast for day in range(15, 27))
    assert not forecast([])
