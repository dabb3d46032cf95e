"""Bike-trip reports over the quarterly trip export.

The trip table is the largest input, so every report is one scan with column
pruning, a partial aggregate before its shuffle, and windows only over
already-aggregated rows (one row per day and station), except the per-bike
trip sequence, whose window runs over (bike, start hour) partitions.
Functions named after a report take the raw ``trips`` DataFrame; the
``*_job`` functions take ``(spark, data_dir)`` and read the table themselves.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``trips``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import age, clean_number, seconds_between
from tablekit.operators import (
    count_copies,
    daily_counts,
    ranked_within,
    top_one_within,
    top_rows,
    week_over_week,
    weekly_stats,
    with_previous,
)
from tablekit.session import read_table, work_dir

TRIP_COLUMNS = [
    "trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id",
    "from_station_name", "to_station_id", "to_station_name", "usertype", "gender", "birthyear",
]

# Year the rider ages are computed for.
AS_OF_YEAR = 2025


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def typed_trips(trips: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """All trip columns with ``tripduration`` as a number, plus date, month and age."""
    return trips.select(
        *[c for c in TRIP_COLUMNS if c != "tripduration"],
        clean_number("tripduration").alias("duration"),
        F.to_date("start_time").alias("date"),
        F.month("start_time").cast("int").alias("month"),
        age("birthyear", as_of_year).alias("age"),
    )


def _duration(trips: DataFrame):
    """Trip duration in seconds: the parsed column when present, else parsed from text."""
    return F.col("duration") if "duration" in trips.columns else clean_number("tripduration")


def _date(trips: DataFrame):
    """Start date: the parsed column when present, else derived from ``start_time``."""
    return F.col("date") if "date" in trips.columns else F.to_date("start_time")


def _month(trips: DataFrame):
    """Start month number: the parsed column when present, else derived."""
    return F.col("month") if "month" in trips.columns else F.month("start_time").cast("int")


def _age(trips: DataFrame, as_of_year: int):
    return F.col("age") if "age" in trips.columns else age("birthyear", as_of_year)


# --- parsed rows -----------------------------------------------------------

def parsed_trips(trips: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Typed trip rows: the shared input of the trip reports (no shuffle)."""
    return typed_trips(trips, as_of_year).select(
        "trip_id", "date", "month", "duration", "from_station_name", "gender", "age"
    )


PARSED_TRIPS_SQL = """
SELECT trip_id, CAST(start_time AS DATE) AS date, CAST(month(start_time) AS INTEGER) AS month,
       TRY_CAST(CASE WHEN regexp_full_match(replace(trim(tripduration), ',', ''), '[+-]?[0-9]+(\\.[0-9]+)?')
                     THEN replace(trim(tripduration), ',', '') END AS DOUBLE) AS duration,
       from_station_name, gender, CAST(2025 - birthyear AS INTEGER) AS age
FROM trips
"""

_DURATION_SQL = (
    "TRY_CAST(CASE WHEN regexp_full_match(replace(trim(tripduration), ',', ''), "
    "'[+-]?[0-9]+(\\.[0-9]+)?') THEN replace(trim(tripduration), ',', '') END AS DOUBLE)"
)


def trip_dedup(trips: DataFrame) -> DataFrame:
    """Distinct trip rows with the number of copies each had in the input."""
    return count_copies(trips.select(*TRIP_COLUMNS), "copies")


TRIP_DEDUP_SQL = """
SELECT trip_id, start_time, end_time, bikeid, tripduration, from_station_id, from_station_name,
       to_station_id, to_station_name, usertype, gender, birthyear, COUNT(*) AS copies
FROM trips
GROUP BY ALL
"""


# --- daily and periodic reports --------------------------------------------

def daily_avg_duration(trips: DataFrame) -> DataFrame:
    """Mean trip duration in seconds per start date."""
    t = trips.select(_date(trips).alias("date"), _duration(trips).alias("d"))
    return t.groupBy("date").agg(F.avg("d").alias("avgtripduration"))


DAILY_AVG_DURATION_SQL = f"""
SELECT CAST(start_time AS DATE) AS date, AVG({_DURATION_SQL}) AS avgtripduration
FROM trips GROUP BY 1
"""


def daily_trip_count(trips: DataFrame) -> DataFrame:
    """Trips with a known trip id per start date (dates whose ids are all null give 0)."""
    return daily_counts(trips, _date(trips), count_of="trip_id", name="num_trips")


DAILY_TRIP_COUNT_SQL = """
SELECT CAST(start_time AS DATE) AS date, COUNT(trip_id) AS num_trips FROM trips GROUP BY 1
"""


def _daily_rows(trips: DataFrame) -> DataFrame:
    return daily_counts(trips, _date(trips), name="trips")


def weekly_trip_stats(trips: DataFrame) -> DataFrame:
    """Mean, maximum and minimum daily trip counts per ISO week."""
    return weekly_stats(_daily_rows(trips), "trips", prefix="trips")


WEEKLY_TRIP_STATS_SQL = """
WITH d AS (SELECT CAST(start_time AS DATE) AS date, COUNT(*) AS n FROM trips GROUP BY 1)
SELECT CAST(isoyear(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
       AVG(n) AS avg_trips, MAX(n) AS max_trips, MIN(n) AS min_trips
FROM d GROUP BY 1, 2
"""


def trip_week_over_week(trips: DataFrame) -> DataFrame:
    """Every trip day with the change from the same weekday one week earlier."""
    return week_over_week(
        _daily_rows(trips), "trips", last_name="trips_last_week", how="left"
    )


TRIP_WEEK_OVER_WEEK_SQL = """
WITH d AS (SELECT CAST(start_time AS DATE) AS date, COUNT(*) AS trips FROM trips GROUP BY 1)
SELECT a.date, a.trips, b.trips AS trips_last_week, a.trips - b.trips AS diff_from_last_week
FROM d a LEFT JOIN d b ON b.date = a.date - INTERVAL 7 DAY
"""


def monthly_station_counts(trips: DataFrame, by_year: bool = False) -> DataFrame:
    """Trips per (month number, start station name).

    Years are not separated by default, so December of two years is one
    month; ``by_year=True`` adds the year and groups by it too.
    """
    keys = [_month(trips).alias("month"), "from_station_name"]
    if by_year:
        keys.insert(0, F.year("start_time").cast("int").alias("year"))
    return trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("trip_count"))


MONTHLY_STATION_COUNTS_SQL = """
SELECT CAST(month(start_time) AS INTEGER) AS month, from_station_name, COUNT(*) AS trip_count
FROM trips GROUP BY 1, 2
"""


def monthly_top_station(trips: DataFrame, by_year: bool = False) -> DataFrame:
    """The busiest start station of each month number; ties go to the smallest name."""
    group = ["year", "month"] if by_year else ["month"]
    return top_one_within(monthly_station_counts(trips, by_year), group, "from_station_name", "trip_count")


MONTHLY_TOP_STATION_SQL = f"""
SELECT month, from_station_name, trip_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY trip_count DESC, from_station_name) AS r
  FROM ({MONTHLY_STATION_COUNTS_SQL})) WHERE r = 1
"""


def daily_top_stations(trips: DataFrame, days: int = 14, top: int = 3) -> DataFrame:
    """Top ``top`` start stations, ties kept, on each of the last ``days`` days.

    The first date is a scalar subquery, so the plan stays lazy. The filter is on
    the stored column, so that the Parquet reader can skip older data.
    """
    stored = "date" if "date" in trips.columns else "start_time"
    first = F.date_sub(F.to_date(F.max(stored)), days - 1).cast(trips.schema[stored].dataType)
    recent = trips.where(F.col(stored) >= trips.select(first).scalar()).select(_date(trips).alias("date"), "from_station_name")
    counts = recent.groupBy("date", "from_station_name").agg(F.count(F.lit(1)).alias("trip_count"))
    return ranked_within(counts, ["date"], "trip_count", max_rank=top).select(
        "date", "from_station_name", "trip_count"
    )


DAILY_TOP_STATIONS_SQL = """
WITH c AS (
  SELECT CAST(start_time AS DATE) AS date, from_station_name, COUNT(*) AS trip_count
  FROM trips
  WHERE CAST(start_time AS DATE) > (SELECT MAX(CAST(start_time AS DATE)) FROM trips) - 14
  GROUP BY 1, 2)
SELECT date, from_station_name, trip_count FROM (
  SELECT *, RANK() OVER (PARTITION BY date ORDER BY trip_count DESC) AS r FROM c) WHERE r <= 3
"""


def gender_avg_duration(trips: DataFrame) -> DataFrame:
    """Mean trip duration per gender value, null forming its own group."""
    return trips.groupBy("gender").agg(F.avg(_duration(trips)).alias("genderduration"))


GENDER_AVG_DURATION_SQL = f"""
SELECT gender, AVG({_DURATION_SQL}) AS genderduration FROM trips GROUP BY 1
"""


def top_gender_duration(trips: DataFrame) -> DataFrame:
    """The non-null gender with the longest mean duration; ties go to the smallest text."""
    g = gender_avg_duration(trips).where(
        F.col("gender").isNotNull() & F.col("genderduration").isNotNull()
    )
    return top_rows(g, [F.col("genderduration").desc(), F.col("gender").asc()], 1)


TOP_GENDER_DURATION_SQL = f"""
SELECT gender, genderduration FROM ({GENDER_AVG_DURATION_SQL})
WHERE gender IS NOT NULL AND genderduration IS NOT NULL
ORDER BY genderduration DESC, gender LIMIT 1
"""

_WHOLE_TRIP = [
    "trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id",
    "from_station_name", "to_station_id", "to_station_name", "usertype", "gender", "birthyear", "age",
]


def _aged_trips(trips: DataFrame, as_of_year: int) -> DataFrame:
    return trips.where(F.col("birthyear").isNotNull()).select(
        *TRIP_COLUMNS[:4],
        _duration(trips).alias("tripduration"),
        *TRIP_COLUMNS[5:],
        _age(trips, as_of_year).alias("age"),
    )


def longest_trips(trips: DataFrame, n: int = 10, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The ``n`` longest trips of riders with a known birth year, whole rows plus age."""
    order = [
        F.col("tripduration").desc_nulls_last(), F.col("trip_id").asc_nulls_last(),
        F.col("start_time").asc_nulls_last(), F.col("bikeid").asc_nulls_last(),
    ]
    return top_rows(_aged_trips(trips, as_of_year), order, n).select(*_WHOLE_TRIP)


def shortest_trips(trips: DataFrame, n: int = 10, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The ``n`` shortest trips of riders with a known birth year (null durations last)."""
    order = [
        F.col("tripduration").asc_nulls_last(), F.col("trip_id").asc_nulls_last(),
        F.col("start_time").asc_nulls_last(), F.col("bikeid").asc_nulls_last(),
    ]
    return top_rows(_aged_trips(trips, as_of_year), order, n).select(*_WHOLE_TRIP)


_AGED_SQL = f"""
SELECT trip_id, start_time, end_time, bikeid, {_DURATION_SQL} AS tripduration, from_station_id,
       from_station_name, to_station_id, to_station_name, usertype, gender, birthyear,
       CAST(2025 - birthyear AS INTEGER) AS age
FROM trips WHERE birthyear IS NOT NULL
"""

LONGEST_TRIPS_SQL = f"""
SELECT * FROM ({_AGED_SQL})
ORDER BY tripduration DESC NULLS LAST, trip_id ASC NULLS LAST, start_time, bikeid LIMIT 10
"""

SHORTEST_TRIPS_SQL = f"""
SELECT * FROM ({_AGED_SQL})
ORDER BY tripduration ASC NULLS LAST, trip_id ASC NULLS LAST, start_time, bikeid LIMIT 10
"""


# --- routes, stations and bikes --------------------------------------------

def top_routes(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most travelled (from, to) station routes with mean duration."""
    routes = (
        trips.where(F.col("to_station_id").isNotNull())
        .groupBy("from_station_id", "to_station_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(_duration(trips)).alias("avg_duration"))
    )
    order = [F.col("trips").desc(), F.col("from_station_id").asc(), F.col("to_station_id").asc()]
    return top_rows(routes, order, n)


TOP_ROUTES_SQL = f"""
SELECT from_station_id, to_station_id, COUNT(*) AS trips, AVG({_DURATION_SQL}) AS avg_duration
FROM trips WHERE to_station_id IS NOT NULL GROUP BY 1, 2
ORDER BY trips DESC, from_station_id, to_station_id LIMIT 20
"""


def hourly_trip_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per (rider type, hour of day)."""
    return trips.groupBy("usertype", F.hour("start_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(_duration(trips)).alias("avg_duration")
    )


HOURLY_TRIP_PROFILE_SQL = f"""
SELECT usertype, CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS trips,
       AVG({_DURATION_SQL}) AS avg_duration
FROM trips GROUP BY 1, 2
"""


def station_name_variants(trips: DataFrame) -> DataFrame:
    """Station ids seen with two or more names, with the trip ends using each name.

    One scan: each trip gives its two (id, name) ends, which are counted per
    (id, name) on the map side, so the per-id window only sees one row per
    name.
    """
    ends = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("station_name")),
        F.struct(F.col("to_station_id").alias("station_id"), F.col("to_station_name").alias("station_name")),
    )
    pairs = (
        trips.select(F.inline(ends))
        .where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
        .groupBy("station_id", "station_name")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return pairs.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


STATION_NAME_VARIANTS_SQL = """
WITH p AS (
  SELECT from_station_id AS station_id, from_station_name AS station_name FROM trips
  UNION ALL
  SELECT to_station_id, to_station_name FROM trips),
c AS (SELECT station_id, station_name, COUNT(*) AS trips FROM p
      WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c WHERE station_id IN (SELECT station_id FROM c GROUP BY 1 HAVING COUNT(*) >= 2)
"""


# Columns that make the trip order total when distinct rows tie on start time,
# trip id and end time (nulls first, as in the reference SQL).
_TIE_BREAK = ["from_station_id", "to_station_id", "tripduration", "from_station_name", "to_station_name",
              "usertype", "gender", "birthyear"]


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Trips that start away from where the same bike's previous trip ended.

    Exact repeats count once. Each bike's trips are ordered by start time,
    trip id (nulls last) and end time, then by the remaining columns so that
    the order is total; the previous trip comes from a lag
    within (bike, start hour), bridged across hours by ``with_previous``, so a
    bike with a huge history is still split into many small sorts. The table
    is partitioned on (bike, hour) once and the distinct and the window reuse
    that layout.
    """
    t = (
        trips.select(*TRIP_COLUMNS)
        .withColumn("_hour", F.date_trunc("hour", "start_time"))
        .repartition("bikeid", "_hour")
        .distinct()
        .select("bikeid", "trip_id", "start_time", "end_time", *_TIE_BREAK, "_hour")
    )
    order = F.struct(
        F.col("start_time"), F.col("trip_id").isNull(), F.col("trip_id"), F.col("end_time"),
        *[F.col(c) for c in _TIE_BREAK],
    )
    seq = with_previous(t, ["bikeid"], "_hour", order, ["trip_id", "to_station_id", "end_time"])
    moved = seq.where(
        F.col("_has_previous")
        & F.col("prev_to_station_id").isNotNull()
        & (F.col("prev_to_station_id") != F.col("from_station_id"))
    )
    return moved.select(
        "bikeid",
        F.col("prev_trip_id"),
        "trip_id",
        F.col("prev_to_station_id").alias("from_station_id"),
        F.col("from_station_id").alias("to_station_id"),
        seconds_between("prev_end_time", "start_time").alias("gap_seconds"),
    )


BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
s AS (
  SELECT bikeid, trip_id, from_station_id, start_time,
         LAG(trip_id) OVER w AS prev_trip_id, LAG(to_station_id) OVER w AS prev_to,
         LAG(end_time) OVER w AS prev_end, ROW_NUMBER() OVER w AS rn
  FROM t WINDOW w AS (PARTITION BY bikeid ORDER BY start_time, trip_id NULLS LAST, end_time,
       from_station_id NULLS FIRST, to_station_id NULLS FIRST, tripduration NULLS FIRST,
       from_station_name NULLS FIRST, to_station_name NULLS FIRST, usertype NULLS FIRST,
       gender NULLS FIRST, birthyear NULLS FIRST))
SELECT bikeid, prev_trip_id, trip_id, prev_to AS from_station_id, from_station_id AS to_station_id,
       CAST(epoch(start_time) - epoch(prev_end) AS BIGINT) AS gap_seconds
FROM s WHERE rn > 1 AND prev_to IS NOT NULL AND prev_to <> from_station_id
"""


def trips_outside_period(
    trips: DataFrame, first_day: str = "2019-10-01", last_day: str = "2019-12-31"
) -> DataFrame:
    """Trips starting outside the export period or ending before they start."""
    d = F.to_date("start_time")
    reason = (
        F.when(d < F.lit(first_day).cast("date"), "before_period")
        .when(d > F.lit(last_day).cast("date"), "after_period")
        .when(F.col("end_time") < F.col("start_time"), "ends_before_start")
    )
    return trips.select("trip_id", "start_time", "end_time", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


TRIPS_OUTSIDE_PERIOD_SQL = """
SELECT trip_id, start_time, end_time, reason FROM (
  SELECT trip_id, start_time, end_time,
         CASE WHEN CAST(start_time AS DATE) < DATE '2019-10-01' THEN 'before_period'
              WHEN CAST(start_time AS DATE) > DATE '2019-12-31' THEN 'after_period'
              WHEN end_time < start_time THEN 'ends_before_start' END AS reason
  FROM trips) WHERE reason IS NOT NULL
"""


def trip_duration_percentiles(trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile durations per start date.

    ``percentile_approx`` keeps a mergeable sketch per date, so the aggregate
    is partial before the shuffle and only sketches cross the network. With
    ``accuracy`` 1,000 the rank error is at most n / 1,000, a tenth of the 1%
    tolerance a percentile report allows, and every result is an actual
    duration; raise it for tighter ranks at the cost of larger sketches.
    """
    t = trips.select(_date(trips).alias("date"), _duration(trips).alias("d")).where(
        F.col("d").isNotNull()
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("date").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "date", "trips",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def distinct_bikes_per_station(trips: DataFrame) -> DataFrame:
    """Trips and distinct bikes per (start station, month number).

    The count is exact: Spark de-duplicates (station, month, bike) on the map
    side and counts per group, which meets any error bound, including exact
    counts for small groups that a HyperLogLog sketch cannot promise.
    """
    return trips.groupBy("from_station_id", _month(trips).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("bikeid").alias("bikes")
    )


DISTINCT_BIKES_PER_STATION_SQL = """
SELECT from_station_id, CAST(month(start_time) AS INTEGER) AS month, COUNT(*) AS trips,
       COUNT(DISTINCT bikeid) AS bikes
FROM trips GROUP BY 1, 2
"""


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow of bikes per station and day, for rebalancing.

    A trip departs from ``from_station_id`` on its start date and arrives at
    ``to_station_id`` on its end date (trips without an end station only
    depart). One scan: each trip gives its two ends, counted per (date,
    station) on the map side.
    """
    ends = F.array(
        F.struct(F.to_date("start_time").alias("date"), F.col("from_station_id").alias("station_id"),
                 F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.to_date("end_time").alias("date"), F.col("to_station_id").alias("station_id"),
                 F.lit(0).alias("departures"), F.lit(1).alias("arrivals")),
    )
    flows = (
        trips.select(F.inline(ends))
        .where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("date", "station_id")
        .agg(F.sum("departures").cast("bigint").alias("departures"), F.sum("arrivals").cast("bigint").alias("arrivals"))
    )
    return flows.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


STATION_DAILY_NET_FLOW_SQL = """
WITH e AS (
  SELECT CAST(start_time AS DATE) AS date, from_station_id AS station_id, 1 AS dep, 0 AS arr FROM trips
  UNION ALL
  SELECT CAST(end_time AS DATE), to_station_id, 0, 1 FROM trips)
SELECT date, station_id, CAST(SUM(dep) AS BIGINT) AS departures, CAST(SUM(arr) AS BIGINT) AS arrivals,
       CAST(SUM(arr) - SUM(dep) AS BIGINT) AS net_flow
FROM e WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""


# --- jobs over a data folder -------------------------------------------------

def parsed_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`parsed_trips`."""
    return parsed_trips(_trips(spark, data_dir))


def daily_avg_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`daily_avg_duration`."""
    return daily_avg_duration(_trips(spark, data_dir))


def daily_trip_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`daily_trip_count`."""
    return daily_trip_count(_trips(spark, data_dir))


def weekly_trip_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`weekly_trip_stats`."""
    return weekly_trip_stats(_trips(spark, data_dir))


def trip_week_over_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`trip_week_over_week`."""
    return trip_week_over_week(_trips(spark, data_dir))


def monthly_station_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`monthly_station_counts`."""
    return monthly_station_counts(_trips(spark, data_dir))


def monthly_top_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`monthly_top_station`."""
    return monthly_top_station(_trips(spark, data_dir))


def daily_top_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`daily_top_stations`."""
    return daily_top_stations(_trips(spark, data_dir))


def gender_avg_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`gender_avg_duration`."""
    return gender_avg_duration(_trips(spark, data_dir))


def top_gender_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`top_gender_duration`."""
    return top_gender_duration(_trips(spark, data_dir))


def longest_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`longest_trips`."""
    return longest_trips(_trips(spark, data_dir))


def shortest_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`shortest_trips`."""
    return shortest_trips(_trips(spark, data_dir))


def top_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`top_routes`."""
    return top_routes(_trips(spark, data_dir))


def hourly_trip_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`hourly_trip_profile`."""
    return hourly_trip_profile(_trips(spark, data_dir))


def station_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`station_name_variants`."""
    return station_name_variants(_trips(spark, data_dir))


def bike_relocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`bike_relocations`."""
    return bike_relocations(_trips(spark, data_dir))


def trips_outside_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`trips_outside_period`."""
    return trips_outside_period(_trips(spark, data_dir))


def trip_duration_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`trip_duration_percentiles`."""
    return trip_duration_percentiles(_trips(spark, data_dir))


def distinct_bikes_per_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` from ``data_dir`` and run :func:`distinct_bikes_per_station`."""
    return distinct_bikes_per_station(_trips(spark, data_dir))


def trip_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicate ``trips``, write the result as Parquet and return the written table."""
    out = f"{work_dir(spark, 'trip-dedup')}/trips_dedup"
    trip_dedup(_trips(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def station_daily_net_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trips`` and compute each station's daily departures, arrivals and net flow."""
    return station_daily_net_flow(_trips(spark, data_dir))
