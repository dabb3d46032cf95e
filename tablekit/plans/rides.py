"""Ride trends and ride-duration quality over the ride export.

Every time in the ride export is text. ``parsed_rides`` turns it into
TIMESTAMP_NTZ values strictly (``yyyy-MM-dd HH:mm:ss``, real dates only) and
adds the duration, all as column expressions in one projection. The daily
table has one row per date, so everything computed from it (weeks, the
week-earlier join, shares) is bounded by the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import iso_week, iso_year, parse_timestamp, seconds_between
from tablekit.operators import daily_counts, ranked_within, week_over_week, weekly_stats, with_columns_once
from tablekit.quality.expectations import (
    between,
    expect_between,
    in_set,
    not_null,
    unique,
    validate,
)
from tablekit.session import read_table

# Inclusive bounds of a plausible ride, in seconds.
MIN_RIDE_SECONDS = 60
MAX_RIDE_SECONDS = 86_400


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def parsed_rides(rides: DataFrame) -> DataFrame:
    """Rides with ``started``/``ended`` timestamps, start ``date`` and ``duration_seconds``."""
    parsed = with_columns_once(
        rides, {"started": parse_timestamp("started_at"), "ended": parse_timestamp("ended_at")}
    )
    return parsed.select(
        "*",
        F.to_date("started").alias("date"),
        seconds_between("started", "ended").alias("duration_seconds"),
    )


def dated_rides(rides: DataFrame) -> DataFrame:
    """Rides with their ``started`` timestamp and start ``date``; the end is not read."""
    started = with_columns_once(rides, {"started": parse_timestamp("started_at")})
    return started.withColumn("date", F.to_date("started"))


_TS = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_STARTED_SQL = (
    f"CASE WHEN regexp_full_match(started_at, {_TS}) "
    "THEN try_strptime(started_at, '%Y-%m-%d %H:%M:%S') END"
)
_ENDED_SQL = (
    f"CASE WHEN regexp_full_match(ended_at, {_TS}) "
    "THEN try_strptime(ended_at, '%Y-%m-%d %H:%M:%S') END"
)
_PARSED_SQL = f"""
SELECT *, CAST(started AS DATE) AS date,
       CAST(epoch(ended) - epoch(started) AS BIGINT) AS duration_seconds
FROM (SELECT *, {_STARTED_SQL} AS started, {_ENDED_SQL} AS ended FROM rides)
"""


# --- daily counts and trends -----------------------------------------------

def daily_ride_count(rides: DataFrame) -> DataFrame:
    """Rides per start date; rows whose start does not parse are left out."""
    dated = dated_rides(rides).where(F.col("date").isNotNull())
    return daily_counts(dated, "date", name="ride_count")


DAILY_RIDE_COUNT_SQL = f"""
SELECT date, COUNT(*) AS ride_count FROM ({_PARSED_SQL}) WHERE date IS NOT NULL GROUP BY 1
"""


def start_time_report(rides: DataFrame) -> DataFrame:
    """One row: all rides and those whose start time is null or does not parse."""
    p = dated_rides(rides)
    return p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("started").isNull()).alias("unparseable_start"),
    )


def weekly_ride_stats(rides: DataFrame) -> DataFrame:
    """Mean, maximum and minimum of daily ride counts per ISO week."""
    return weekly_stats(daily_ride_count(rides), "ride_count", prefix="rides")


WEEKLY_RIDE_STATS_SQL = f"""
SELECT CAST(isoyear(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
       AVG(ride_count) AS avg_rides, MAX(ride_count) AS max_rides, MIN(ride_count) AS min_rides
FROM ({DAILY_RIDE_COUNT_SQL}) GROUP BY 1, 2
"""


def ride_week_over_week(rides: DataFrame) -> DataFrame:
    """Dates whose date a week earlier also has rides, with the change between them."""
    return week_over_week(
        daily_ride_count(rides), "ride_count", last_name="ride_count_last_week", how="inner"
    )


WEEK_OVER_WEEK_SQL = f"""
WITH d AS ({DAILY_RIDE_COUNT_SQL})
SELECT a.date, a.ride_count, b.ride_count AS ride_count_last_week,
       a.ride_count - b.ride_count AS diff_from_last_week
FROM d a JOIN d b ON b.date = a.date - INTERVAL 7 DAY
"""


def ride_trends(rides: DataFrame) -> DataFrame:
    """Daily counts with their ISO week's statistics and the change from a week earlier.

    One scan and one aggregate give the daily table; the weekly statistics
    and the week-earlier count are windows over that calendar-sized table.
    """
    daily = daily_ride_count(rides).select(
        "date", "ride_count", iso_year("date").alias("iso_year"), iso_week("date").alias("iso_week")
    )
    week = Window.partitionBy("iso_year", "iso_week")
    a_week_earlier = Window.orderBy(F.unix_date("date")).rangeBetween(-7, -7)
    last = F.max("ride_count").over(a_week_earlier)
    return daily.select(
        "date", "ride_count", "iso_year", "iso_week",
        F.avg("ride_count").over(week).alias("avg_rides"),
        F.max("ride_count").over(week).alias("max_rides"),
        F.min("ride_count").over(week).alias("min_rides"),
        last.alias("ride_count_last_week"),
        (F.col("ride_count") - last).alias("diff_from_last_week"),
    )


RIDE_TRENDS_SQL = f"""
WITH d AS (SELECT date, ride_count, CAST(isoyear(date) AS INTEGER) AS iso_year,
                  CAST(week(date) AS INTEGER) AS iso_week FROM ({DAILY_RIDE_COUNT_SQL})),
w AS (SELECT iso_year, iso_week, AVG(ride_count) AS avg_rides, MAX(ride_count) AS max_rides,
             MIN(ride_count) AS min_rides FROM d GROUP BY 1, 2)
SELECT d.date, d.ride_count, d.iso_year, d.iso_week, w.avg_rides, w.max_rides, w.min_rides,
       p.ride_count AS ride_count_last_week, d.ride_count - p.ride_count AS diff_from_last_week
FROM d JOIN w USING (iso_year, iso_week)
LEFT JOIN d p ON p.date = d.date - INTERVAL 7 DAY
"""


def ride_member_daily_counts(rides: DataFrame) -> DataFrame:
    """Rides per (date, rider type, bike type) and their share of the date's rides."""
    dated = dated_rides(rides).where(F.col("date").isNotNull())
    counts = dated.groupBy("date", "member_casual", "rideable_type").agg(
        F.count(F.lit(1)).alias("rides")
    )
    day_total = F.sum("rides").over(Window.partitionBy("date"))
    return counts.withColumn("share", (F.col("rides") / day_total).cast("double"))


RIDE_MEMBER_DAILY_COUNTS_SQL = f"""
SELECT date, member_casual, rideable_type, COUNT(*) AS rides,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY date) AS share
FROM ({_PARSED_SQL}) WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""


def station_daily_ride_counts(rides: DataFrame) -> DataFrame:
    """Rides per (date, start station) with the station's rank that date (ties share)."""
    dated = dated_rides(rides).where(
        F.col("date").isNotNull() & F.col("start_station_name").isNotNull()
    )
    counts = dated.groupBy("date", "start_station_name").agg(F.count(F.lit(1)).alias("rides"))
    return ranked_within(counts, ["date"], "rides", rank_name="day_rank")


STATION_DAILY_RIDE_COUNTS_SQL = f"""
SELECT date, start_station_name, COUNT(*) AS rides,
       CAST(RANK() OVER (PARTITION BY date ORDER BY COUNT(*) DESC) AS INTEGER) AS day_rank
FROM ({_PARSED_SQL}) WHERE date IS NOT NULL AND start_station_name IS NOT NULL GROUP BY 1, 2
"""


# --- durations and quality -------------------------------------------------

def valid_ride_durations(rides: DataFrame, max_seconds: int = MAX_RIDE_SECONDS) -> DataFrame:
    """Rides with 0 < duration <= ``max_seconds``; nulls and negatives are dropped."""
    p = parsed_rides(rides)
    d = F.col("duration_seconds")
    return p.where((d > 0) & (d <= max_seconds)).select(
        "ride_id", F.col("started").alias("started_at"), F.col("ended").alias("ended_at"),
        "duration_seconds",
    )


VALID_RIDE_DURATIONS_SQL = f"""
SELECT ride_id, started AS started_at, ended AS ended_at, duration_seconds
FROM ({_PARSED_SQL}) WHERE duration_seconds > 0 AND duration_seconds <= 86400
"""


def ride_expect_between(
    rides: DataFrame, min_value: int = MIN_RIDE_SECONDS, max_value: int = MAX_RIDE_SECONDS
) -> DataFrame:
    """Range expectation on unfiltered ride durations; one result row."""
    return expect_between(parsed_rides(rides), "duration_seconds", min_value, max_value)


EXPECT_BETWEEN_SQL = f"""
SELECT 'duration_seconds' AS "column", CAST(60 AS BIGINT) AS min_value, CAST(86400 AS BIGINT) AS max_value,
       COUNT(*) AS element_count, COUNT(*) - COUNT(duration_seconds) AS missing_count,
       COUNT(*) FILTER (WHERE duration_seconds NOT BETWEEN 60 AND 86400) AS unexpected_count,
       CASE WHEN COUNT(duration_seconds) > 0 THEN 100.0 *
            COUNT(*) FILTER (WHERE duration_seconds NOT BETWEEN 60 AND 86400) / COUNT(duration_seconds)
       END AS unexpected_percent,
       COUNT(*) FILTER (WHERE duration_seconds NOT BETWEEN 60 AND 86400) = 0 AS success
FROM ({_PARSED_SQL})
"""

RIDE_SUITE = (
    not_null("ride_id"),
    not_null("started"),
    between("duration_seconds", MIN_RIDE_SECONDS, MAX_RIDE_SECONDS),
    in_set("member_casual", ("member", "casual")),
    unique("ride_id"),
)


def ride_validate_suite(rides: DataFrame) -> DataFrame:
    """Evaluate the ride expectation suite in one pass; one row per expectation."""
    return validate(parsed_rides(rides), RIDE_SUITE)


VALIDATE_SUITE_SQL = f"""
WITH p AS ({_PARSED_SQL}),
g AS (SELECT ride_id, COUNT(*) AS n FROM p GROUP BY 1),
t AS (SELECT COUNT(*) AS n, COUNT(ride_id) AS ride_id_nn, COUNT(started) AS started_nn,
             COUNT(duration_seconds) AS dur_nn,
             COUNT(*) FILTER (WHERE duration_seconds NOT BETWEEN 60 AND 86400) AS dur_bad,
             COUNT(member_casual) AS mc_nn,
             COUNT(*) FILTER (WHERE member_casual NOT IN ('member', 'casual')) AS mc_bad
      FROM p),
u AS (SELECT COALESCE(SUM(n) FILTER (WHERE ride_id IS NOT NULL AND n > 1), 0) AS dup FROM g)
SELECT 'not_null' AS expectation, 'ride_id' AS "column", n AS element_count, 0::BIGINT AS missing_count,
       n - ride_id_nn AS unexpected_count,
       CASE WHEN n > 0 THEN 100.0 * (n - ride_id_nn) / n END AS unexpected_percent,
       n - ride_id_nn = 0 AS success FROM t
UNION ALL
SELECT 'not_null', 'started', n, 0, n - started_nn, CASE WHEN n > 0 THEN 100.0 * (n - started_nn) / n END,
       n - started_nn = 0 FROM t
UNION ALL
SELECT 'between', 'duration_seconds', n, n - dur_nn, dur_bad,
       CASE WHEN dur_nn > 0 THEN 100.0 * dur_bad / dur_nn END, dur_bad = 0 FROM t
UNION ALL
SELECT 'in_set', 'member_casual', n, n - mc_nn, mc_bad,
       CASE WHEN mc_nn > 0 THEN 100.0 * mc_bad / mc_nn END, mc_bad = 0 FROM t
UNION ALL
SELECT 'unique', 'ride_id', n, n - ride_id_nn, CAST(dup AS BIGINT),
       CASE WHEN ride_id_nn > 0 THEN 100.0 * dup / ride_id_nn END, dup = 0 FROM t, u
"""


def duration_alerts(rides: DataFrame, max_seconds: int = MAX_RIDE_SECONDS) -> DataFrame:
    """Every ride whose times or duration look wrong, with its first reason and a severity.

    Runs on the unfiltered rows: unparseable times, non-positive durations,
    rides over ``max_seconds``, and (as a warning) otherwise valid rides that
    end on a later calendar date than they start.
    """
    p = parsed_rides(rides)
    d = F.col("duration_seconds")
    reason = (
        F.when(F.col("started").isNull() | F.col("ended").isNull(), "unparseable")
        .when(d <= 0, "non_positive")
        .when(d > max_seconds, "over_24h")
        .when(F.to_date("ended") > F.to_date("started"), "crosses_midnight")
    )
    flagged = p.select("ride_id", "started_at", "ended_at", "duration_seconds", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).withColumn(
        "severity", F.when(F.col("reason") == "crosses_midnight", "warning").otherwise("error")
    )


DURATION_ALERTS_SQL = f"""
SELECT ride_id, started_at, ended_at, duration_seconds, reason,
       CASE WHEN reason = 'crosses_midnight' THEN 'warning' ELSE 'error' END AS severity
FROM (SELECT ride_id, started_at, ended_at, duration_seconds,
        CASE WHEN started IS NULL OR ended IS NULL THEN 'unparseable'
             WHEN duration_seconds <= 0 THEN 'non_positive'
             WHEN duration_seconds > 86400 THEN 'over_24h'
             WHEN CAST(ended AS DATE) > CAST(started AS DATE) THEN 'crosses_midnight' END AS reason
      FROM ({_PARSED_SQL})) WHERE reason IS NOT NULL
"""


def daily_valid_duration_totals(rides: DataFrame, max_seconds: int = MAX_RIDE_SECONDS) -> DataFrame:
    """Sum of valid ride durations per start date, the date as ``yyyy-MM-dd`` text."""
    valid = valid_ride_durations(rides, max_seconds)
    return valid.groupBy(F.date_format("started_at", "yyyy-MM-dd").alias("date")).agg(
        F.sum("duration_seconds").cast("bigint").alias("total_duration_seconds")
    )


RIDE_DURATION_TOTALS_SQL = f"""
SELECT strftime(started_at, '%Y-%m-%d') AS date, CAST(SUM(duration_seconds) AS BIGINT) AS total_duration_seconds
FROM ({VALID_RIDE_DURATIONS_SQL}) GROUP BY 1
"""


# --- jobs over a data folder -------------------------------------------------

def daily_ride_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and count rides per start date."""
    return daily_ride_count(_rides(spark, data_dir))


def start_time_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and report how many start times do not parse."""
    return start_time_report(_rides(spark, data_dir))


def weekly_ride_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and compute weekly statistics of daily counts."""
    return weekly_ride_stats(_rides(spark, data_dir))


def week_over_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and compare each date with the same weekday a week earlier."""
    return ride_week_over_week(_rides(spark, data_dir))


def ride_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and compute daily counts with weekly statistics and weekly change."""
    return ride_trends(_rides(spark, data_dir))


def ride_member_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and count rides per date, rider type and bike type."""
    return ride_member_daily_counts(_rides(spark, data_dir))


def station_daily_ride_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and rank start stations per date."""
    return station_daily_ride_counts(_rides(spark, data_dir))


def valid_ride_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and keep rides with a plausible duration."""
    return valid_ride_durations(_rides(spark, data_dir))


def expect_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and check the duration range expectation."""
    return ride_expect_between(_rides(spark, data_dir))


def validate_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and evaluate the ride expectation suite."""
    return ride_validate_suite(_rides(spark, data_dir))


def duration_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rides`` and flag rides with wrong times or durations."""
    return duration_alerts(_rides(spark, data_dir))


class ExpectationFailed(RuntimeError):
    """Raised when a checked result breaks its expectation and failing was requested."""


def ride_duration_quality(
    rides: DataFrame, out_path: str, fail_on_unexpected: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Daily valid-duration totals, written as Parquet and checked against the ride range.

    Writes the totals to ``out_path`` (replacing an earlier dataset) and
    returns ``(totals, validation)``: the written table read back, and the
    one-row result of checking ``total_duration_seconds`` between 60 and
    86,400 inclusive. By default checking never blocks the write; with
    ``fail_on_unexpected`` a failed check raises :class:`ExpectationFailed`
    before anything is written.
    """
    totals = daily_valid_duration_totals(rides)
    if fail_on_unexpected:
        check = expect_between(totals, "total_duration_seconds", MIN_RIDE_SECONDS, MAX_RIDE_SECONDS).first()
        if not check["success"]:
            raise ExpectationFailed(
                f"{check['unexpected_count']} daily totals outside {MIN_RIDE_SECONDS}..{MAX_RIDE_SECONDS} seconds"
            )
    totals.write.mode("overwrite").parquet(out_path)
    written = rides.sparkSession.read.parquet(out_path)
    validation = expect_between(written, "total_duration_seconds", MIN_RIDE_SECONDS, MAX_RIDE_SECONDS)
    return written, validation
