"""Drive warnings kept by a stream, against the same rule over all rows at once."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tablekit.plans.drive_wear import DRIVE_WARNINGS_SQL
from tablekit.streaming.drive_warnings import current_warnings, drive_warnings_stream
from tablekit.streaming.jobs import parquet_stream

from .conftest import duckdb_rows, rows_of

SCHEMA = "serial_number string, date date, smart_5_raw bigint, smart_187_raw bigint, smart_197_raw bigint, smart_198_raw bigint"


def arrive(spark, base, reports, files=1):
    reports.repartition(files).write.mode("append").parquet(f"{base}/in")
    stream = parquet_stream(spark, f"{base}/in", SCHEMA)
    drive_warnings_stream(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()


def test_late_reports_add_correct_and_withdraw_warnings(spark):
    base = tempfile.mkdtemp(prefix="tk-warnings-")
    day = lambda n: dt.date(2021, 7, n)
    send = lambda *rows: arrive(spark, base, spark.createDataFrame([("a", day(n), *v) for n, v in rows], SCHEMA))
    found = lambda: sorted((r.attribute, r.date.day, r.value, r.previous_date.day, r.previous_value)
                           for r in current_warnings(spark, f"{base}/out").collect())
    assert current_warnings(spark, f"{base}/out").count() == 0
    send((1, (0, 7, None, None)), (5, (4, 7, None, None)), (5, (4, 7, None, None)))
    assert found() == [(5, 5, 4, 1, 0)]
    send((3, (2, None, None, 1)))
    assert found() == [(5, 3, 2, 1, 0), (5, 5, 4, 3, 2)]
    send((3, (9, None, None, None)), (1, (0, 6, None, None)))
    assert found() == [(5, 3, 9, 1, 0)]


def test_result_is_the_same_in_any_order(spark, sf001):
    base = tempfile.mkdtemp(prefix="tk-warnings-")
    columns = [field.split()[0] for field in SCHEMA.split(", ")]
    reports = spark.read.parquet(f"{sf001}/drive_wear.parquet").select(columns)
    late = F.crc32(F.concat("serial_number", F.col("date").cast("string"))) % 3 == 0
    arrive(spark, base, reports.where(~late), files=2)
    arrive(spark, base, reports.where(late))
    assert rows_of(current_warnings(spark, f"{base}/out")) == duckdb_rows(sf001, DRIVE_WARNINGS_SQL)
