"""Jobs that plan ahead for stations: bikes to move overnight, and rides to expect next week."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import parse_timestamp
from tablekit.operators import bounded_broadcast
from tablekit.operators.nearest import EARTH_RADIUS_M
from tablekit.operators.transport import cheapest_moves
from tablekit.plans.rides import dated_rides
from tablekit.session import materialize, read_table

MOVES_SCHEMA = (
    "date date, from_station_id string, from_station_name string, to_station_id string, to_station_name string, "
    "bikes bigint, distance_m double"
)
# Distances are compared in whole micrometres, so that the search for the cheapest moves is exact.
UNITS_PER_M = 1_000_000

# A forecast is made this many days ahead, from the mean of so many days before.
DAYS_AHEAD, DAYS_AVERAGED = 7, 28
# The first forecast of a station comes this many days after its first ride.
FIRST_FORECAST_AFTER = 14


def distances_m(places: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """Great-circle distance from each of ``places`` to each of ``others``, in metres."""
    lat, lng = (np.radians(places[c].to_numpy())[:, None] for c in ("lat", "lng"))
    other_lat, other_lng = (np.radians(others[c].to_numpy())[None, :] for c in ("lat", "lng"))
    part = np.sin((other_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(other_lat) * np.sin((other_lng - lng) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(part, 1.0)))


def moves_of_date(stations: pd.DataFrame) -> pd.DataFrame:
    """The moves of one date from its stations' net gains (``gained``) and places."""
    stations = stations.sort_values(["station_id", "station_name"])
    full, short = stations[stations["gained"] > 0], stations[stations["gained"] < 0]
    metres = distances_m(full, short)
    cost = np.rint(metres * UNITS_PER_M).astype(np.int64)
    moved = cheapest_moves(cost, full["gained"].to_numpy(np.int64), -short["gained"].to_numpy(np.int64))
    giving, taking = np.nonzero(moved)
    return pd.DataFrame({
        "date": stations["date"].iloc[0],
        "from_station_id": full["station_id"].to_numpy()[giving],
        "from_station_name": full["station_name"].to_numpy()[giving],
        "to_station_id": short["station_id"].to_numpy()[taking],
        "to_station_name": short["station_name"].to_numpy()[taking],
        "bikes": moved[giving, taking],
        "distance_m": metres[giving, taking],
    })


def rebalancing_plan(rides: DataFrame) -> DataFrame:
    """For each date, the moves between stations that undo its imbalance over the least total distance.

    Copies of a ride count once. A station is a pair of id and name; its place is the
    mean of the coordinates of all rides that start or end there, and stations without
    coordinates are left out. A station gains a bike with each ride that ends there on
    the date and loses one with each that starts there. Rides are added up per date and
    station first, so a task that plans a date holds one row per unbalanced station,
    however many rides there were.
    """
    end = lambda side, at, change: F.struct(
        F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_station_name").alias("station_name"),
        F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lng"),
        F.to_date(parse_timestamp(at)).alias("date"), F.lit(change).alias("gained"),
    )
    ends = rides.dropDuplicates(["ride_id"]).select(
        F.inline(F.array(end("start", "started_at", -1), end("end", "ended_at", 1)))
    ).where("station_id is not null and station_name is not null")
    known = "lat is not null and lng is not null and not isnan(lat) and not isnan(lng) and not (lat = 0 and lng = 0)"
    placed = F.expr(known)
    daily = materialize(ends.groupBy("station_id", "station_name", "date").agg(
        F.sum("gained").alias("gained"), F.count_if(placed).alias("located"),
        F.sum(F.when(placed, F.col("lat"))).alias("lat"), F.sum(F.when(placed, F.col("lng"))).alias("lng"),
    ))
    places = daily.groupBy("station_id", "station_name").agg(
        F.sum("located").alias("located"), F.sum("lat").alias("lat"), F.sum("lng").alias("lng")
    ).where("located > 0").select(
        "station_id", "station_name", (F.col("lat") / F.col("located")).alias("lat"), (F.col("lng") / F.col("located")).alias("lng")
    )
    unbalanced = daily.where("date is not null and gained != 0").select("date", "station_id", "station_name", "gained")
    located = unbalanced.join(bounded_broadcast(places), ["station_id", "station_name"])
    # Planning takes time, not memory: a fixed number of partitions keeps small tables spread over all tasks.
    partitions = int(rides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return located.repartition(partitions, "date").groupBy("date").applyInPandas(moves_of_date, MOVES_SCHEMA)


def ride_demand_forecast(rides: DataFrame) -> DataFrame:
    """Expected rides per station and date, made a week ahead, beside the real counts.

    Copies of a ride count once; rides without a station name or a readable start are
    left out. The forecast is the mean daily count over the four weeks that end a week
    before the date, or over the days since the station's first ride if these are
    fewer. Whole weeks even out weekdays, and many days even out chance. Dates run from
    two weeks after the station's first ride to a week after the last date of all.
    """
    named = rides.where("start_station_name is not null").select("ride_id", "start_station_name", "started_at")
    dated = dated_rides(named.dropDuplicates(["ride_id"])).where("date is not null")
    counts = materialize(dated.groupBy("start_station_name", "date").agg(F.count(F.lit(1)).alias("rides")))
    last = counts.agg(F.max("date")).scalar()
    since = counts.groupBy("start_station_name").agg(F.min("date").alias("first"))
    calendar = since.select("start_station_name", "first", F.explode(F.sequence("first", F.date_add(last, DAYS_AHEAD))).alias("date"))
    daily = calendar.join(counts, ["start_station_name", "date"], "left").withColumn("rides", F.coalesce("rides", F.lit(0)))
    earlier = Window.partitionBy("start_station_name").orderBy(F.unix_date("date")).rangeBetween(
        1 - DAYS_AHEAD - DAYS_AVERAGED, -DAYS_AHEAD
    )
    return daily.withColumn("forecast", F.avg("rides").over(earlier)).where(
        F.col("date") >= F.date_add("first", FIRST_FORECAST_AFTER)
    ).select("start_station_name", "date", F.when(F.col("date") <= last, F.col("rides")).alias("rides"), "forecast")


# Reference SQL: averages the days before each date one by one.
RIDE_DEMAND_FORECAST_SQL = """
WITH r AS (SELECT DISTINCT ON (ride_id) start_station_name AS s, CAST(try_strptime(started_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS d
           FROM rides WHERE start_station_name IS NOT NULL
             AND regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
c AS (SELECT s, d, COUNT(*) AS n FROM r WHERE d IS NOT NULL GROUP BY 1, 2),
f AS (SELECT s, MIN(d) AS first, (SELECT MAX(d) FROM c) AS last FROM c GROUP BY 1),
a AS (SELECT s, first, last, CAST(unnest(generate_series(first + 14, last + 7, INTERVAL 1 DAY)) AS DATE) AS d FROM f)
SELECT a.s AS start_station_name, a.d AS date,
       CASE WHEN a.d <= last THEN COALESCE(SUM(n) FILTER (c.d = a.d), 0)::BIGINT END AS rides,
       COALESCE(SUM(n) FILTER (c.d <= a.d - 7), 0) / least(28, a.d - 7 - first + 1) AS forecast
FROM a LEFT JOIN c ON c.s = a.s AND c.d BETWEEN a.d - 34 AND a.d GROUP BY a.s, a.d, first, last
"""


def rebalancing_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and plan each date's moves between stations."""
    return rebalancing_plan(read_table(spark, data_dir, "rides"))


def ride_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and forecast each station's daily rides a week ahead."""
    return ride_demand_forecast(read_table(spark, data_dir, "rides"))
