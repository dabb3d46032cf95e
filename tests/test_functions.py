"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from tablekit.functions import (
    brand,
    clean_number,
    file_date,
    hash_key,
    iso_week,
    iso_year,
    parse_slash_date,
    parse_timestamp,
    seconds_between,
    strict_decimal,
    strict_int,
    strip_ws,
    swap_extension,
    url_file_name,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_timestamp_is_strict(spark):
    values = ["2023-01-05 08:00:00", "2023-02-30 08:00:00", "2023-1-5 08:00:00", "NULL", "", None,
              "2023-06-05T25:61:00", "2023-06-05 24:00:00", "2023-06-05 10:00:60", "2024-02-29 23:59:59"]
    got = one_column(spark, values, parse_timestamp)
    assert got == [dt.datetime(2023, 1, 5, 8), None, None, None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_parse_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = one_column(spark, ["2023-03-12 02:30:00"], parse_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2023, 3, 12, 2, 30)]


def test_clean_number(spark):
    got = one_column(spark, ["1,234.0", "61.0", " 7 ", "NaN", "1e3", "", None, "-5"], clean_number)
    assert got == [1234.0, 61.0, 7.0, None, None, None, None, -5.0]


def test_strict_decimal_rejects_flags(spark):
    got = one_column(spark, ["45s", "NaN", "*", "M", " 100 ", "99", "-3.5", None, ""], strict_decimal)
    assert got == [None, None, None, None, 100.0, 99.0, -3.5, None, None]


def test_strict_int_range_and_zeros(spark):
    got = one_column(spark, ["07", " 12 ", "1.0", "2147483648", "-2147483648", "x", None], strict_int)
    assert got == [7, 12, None, None, -2147483648, None, None]


def test_parse_slash_date(spark):
    got = one_column(spark, [" 2023/02/28", "2023/02/30", "2023/2/3", "23/02/03", None], parse_slash_date)
    assert got == [dt.date(2023, 2, 28), None, None, None, None]


def test_strip_ws_unicode(spark):
    got = one_column(spark, ["\t a b \r", " x ", "   ", None], strip_ws)
    assert got == ["a b", "x", "", None]


def test_strip_ws_takes_time_in_proportion_to_the_text(spark):
    text = "a" + " " * 400_000 + "b"
    began = time.monotonic()
    assert one_column(spark, [text + "\u00a0\n", " " * 400_000], strip_ws) == [text, ""]
    assert time.monotonic() - began < 20


def test_iso_week_of_year_end(spark):
    df = spark.createDataFrame([(dt.date(2019, 12, 30),), (dt.date(2023, 1, 1),), (dt.date(2020, 12, 31),)], "d date")
    got = [(r[0], r[1]) for r in df.select(iso_year("d"), iso_week("d")).collect()]
    assert got == [(2020, 1), (2022, 52), (2020, 53)]


def test_brand(spark):
    got = one_column(spark, ["HGX HUH721212", "STX12000NM0008", " SSDX480GB", "A B C", None], brand)
    assert got == ["HGX", "unknown", "", "A", "unknown"]


def test_hash_key_skips_nulls(spark):
    import hashlib

    df = spark.createDataFrame([("2022-01-01", "S1", None), ("2022-01-01", "S1", "M 1")], "a string, b string, c string")
    got = [r[0] for r in df.select(hash_key("a", "b", "c")).collect()]
    assert got == [hashlib.sha256(b"2022-01-01_S1").hexdigest(), hashlib.sha256(b"2022-01-01_S1_M 1").hexdigest()]


def test_seconds_between_can_be_negative(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 10), dt.datetime(2020, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(seconds_between("a", "b")).first()[0] == -10


def test_file_name_helpers(spark):
    assert one_column(spark, ["https://h/x/a.zip", "a.json.json", "plain"], url_file_name) == ["a.zip", "a.json.json", "plain"]
    assert one_column(spark, ["a/b.json", "a.json/b.json", "x.jsonl"], swap_extension) == ["a/b.csv", "a.json/b.csv", "x.jsonl"]
    got = one_column(spark, ["drive-stats 2022-01-02.csv", "drive+stats latest.csv", "x 2022-13-01.csv"], file_date)
    assert got == [dt.date(2022, 1, 2), None, None]
