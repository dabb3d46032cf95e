"""Published reports: one named CSV per report that parses back to the report's rows,
replacing an earlier file of the same name."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tablekit.plans import trips as T
from tablekit.plans.trip_publish import REPORTS, trip_reports, write_parquet_partitioned
from tablekit.sinks.files import read_report_csv, write_single_csv

from .conftest import normalise

SCHEMAS = {
    "daily_avg_duration": "date DATE, avgtripduration DOUBLE",
    "daily_trip_count": "date DATE, num_trips BIGINT",
    "monthly_top_station": "month INT, from_station_name STRING, trip_count BIGINT",
    "daily_top_stations": "date DATE, from_station_name STRING, trip_count BIGINT",
    "top_gender_duration": "gender STRING, genderduration DOUBLE",
    "longest_trips": None,
    "shortest_trips": None,
}


def test_seven_reports_parse_back_to_their_queries(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    folder = tempfile.mkdtemp(prefix="tk-reports-")
    counts = {r["report"]: r["rows"] for r in trip_reports(trips, folder, tempfile.mkdtemp(prefix="tk-work-")).collect()}
    assert sorted(os.listdir(folder)) == sorted(name for name, _, _ in REPORTS)
    for name, query, _ in REPORTS:
        expected = getattr(T, query)(trips)
        schema = SCHEMAS[query] or ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in expected.schema.fields)
        back = read_report_csv(spark, f"{folder}/{name}", schema)
        with open(f"{folder}/{name}") as fh:
            assert fh.readline().strip() == ",".join(expected.columns)
        got = sorted((tuple(normalise(v) for v in r) for r in back.collect()), key=repr)
        want = sorted((tuple(normalise(v) for v in r) for r in expected.collect()), key=repr)
        assert got == want, name
        assert counts[name] == len(want)


def test_single_csv_replaces_an_earlier_file(spark):
    folder = tempfile.mkdtemp(prefix="tk-csv-")
    target = f"{folder}/r.csv"
    write_single_csv(spark.createDataFrame([(1, "a")], "n int, s string"), target)
    write_single_csv(spark.createDataFrame([(2, 'b "q"'), (3, None)], "n int, s string"), target)
    assert os.listdir(folder) == ["r.csv"]
    back = read_report_csv(spark, target, "n INT, s STRING").orderBy("n").collect()
    assert [tuple(r) for r in back] == [(2, 'b "q"'), (3, None)]


def test_partitioned_parquet_replaces_the_dataset(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    path = tempfile.mkdtemp(prefix="tk-pq-") + "/trips"
    first = write_parquet_partitioned(trips.limit(100), path).agg(F.sum("rows")).first()[0]
    assert first == 100
    counts = write_parquet_partitioned(trips, path)
    assert counts.agg(F.sum("rows")).first()[0] == trips.count()
    assert all(d.startswith(("date=", "_", ".")) for d in os.listdir(path))
