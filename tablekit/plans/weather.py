"""Weather readings and the directory listings that name their files.

A reading's temperature is its dry-bulb text read strictly as a decimal
number; flagged or missing values (``45s``, ``NaN``, ``*``, ``M``) are
ignored, so a suffixed ``99s`` never beats ``100``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import strict_decimal
from tablekit.operators import bounded_broadcast, rows_at_group_max
from tablekit.session import materialize, read_table
from tablekit.sinks.download import download_files
from tablekit.sources.csv_files import stored_csv_records
from tablekit.sources.html import extract_html_table

READING_COLUMNS = [
    "file_name", "STATION", "DATE", "REPORT_TYPE", "HourlyDryBulbTemperature",
    "HourlyRelativeHumidity", "HourlyWindSpeed", "HourlyVisibility",
]

# The listing entry to look for: its modification time and size as printed.
LISTED_MODIFIED = "2024-01-19 10:27"
LISTED_SIZE = "1.0M"


def temperature(c: str = "HourlyDryBulbTemperature"):
    """The readable dry-bulb temperature of a reading, else null."""
    return strict_decimal(c)


def hottest_readings(readings: DataFrame, group: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Every reading tied at its file's highest readable temperature (repeats kept)."""
    return rows_at_group_max(readings, list(group), temperature())


_TEMP_SQL = (
    "CASE WHEN regexp_full_match(trim(HourlyDryBulbTemperature), '[+-]?[0-9]+(\\.[0-9]+)?') "
    "THEN TRY_CAST(trim(HourlyDryBulbTemperature) AS DOUBLE) END"
)

HOTTEST_READINGS_SQL = f"""
WITH r AS (SELECT *, {_TEMP_SQL} AS t FROM weather_readings)
SELECT file_name, STATION, DATE, REPORT_TYPE, HourlyDryBulbTemperature, HourlyRelativeHumidity,
       HourlyWindSpeed, HourlyVisibility
FROM r WHERE t = (SELECT MAX(t) FROM r r2 WHERE r2.file_name = r.file_name)
"""


def daily_temperature_extremes(readings: DataFrame) -> DataFrame:
    """Highest and lowest readable temperature per (station, day), with counts."""
    t = readings.select(
        "STATION", F.try_to_date(F.substring("DATE", 1, 10), "yyyy-MM-dd").alias("day"),
        temperature().alias("t"),
    )
    return t.groupBy("STATION", "day").agg(
        F.max("t").alias("max_temp"), F.min("t").alias("min_temp"),
        F.count("t").alias("readings"), F.count(F.lit(1)).alias("rows"),
    )


DAILY_TEMPERATURE_EXTREMES_SQL = f"""
SELECT STATION, TRY_CAST(substr(DATE, 1, 10) AS DATE) AS day, MAX({_TEMP_SQL}) AS max_temp,
       MIN({_TEMP_SQL}) AS min_temp, COUNT({_TEMP_SQL}) AS readings, COUNT(*) AS rows
FROM weather_readings GROUP BY 1, 2
"""


def first_listing_match(
    listings: DataFrame, modified: str = LISTED_MODIFIED, size: str = LISTED_SIZE
) -> DataFrame:
    """Per page, the first listed file (document order) with the given time and size."""
    rows = extract_html_table(listings)
    hits = rows.where(
        (F.col("cells")["Last modified"] == modified) & (F.col("cells")["Size"] == size)
    )
    first = hits.groupBy("page_url").agg(
        F.min_by(F.struct("row_no", F.col("cells")["Name"].alias("name")), "row_no").alias("m")
    )
    return first.select(
        "page_url", F.col("m.row_no").alias("row_no"), F.col("m.name").alias("name"),
        F.concat("page_url", "m.name").alias("url"),
    )


def listing_hottest_readings(
    listings: DataFrame, readings: DataFrame, modified: str = LISTED_MODIFIED, size: str = LISTED_SIZE
) -> DataFrame:
    """For each page's matched file, its readings at the file's highest temperature.

    The pages are parsed once and their matches (one row per page) written
    to the checkpoint folder; they are joined to the readings on the file
    name, so only the named files' readings reach the maximum step.
    """
    matched = bounded_broadcast(
        first_listing_match(listings, modified, size).select("page_url", F.col("name").alias("file_name"))
    )
    joined = readings.join(matched, "file_name")
    hottest = rows_at_group_max(joined, ["page_url", "file_name"], temperature())
    return hottest.select("page_url", *READING_COLUMNS)


def pages_without_match(listings: DataFrame, modified: str = LISTED_MODIFIED, size: str = LISTED_SIZE) -> DataFrame:
    """Pages that list no file with the given time and size (the job's report)."""
    matched = first_listing_match(listings, modified, size).select("page_url")
    return listings.select("page_url").join(matched, "page_url", "left_anti")


def ingest_listed_readings(listings: DataFrame, folder: str, mirror: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The readings in every CSV file that the pages list, and a report of all downloads.

    A file's address is its page's followed by its name; ``mirror`` replaces the
    pages' addresses. Names repeated on a page count once, and a file listed on
    several pages is read for each but fetched once per address. Files are
    downloaded into ``folder`` and their columns bound by their own headers.
    Returns ``page_url``, ``file_name`` and the reading's columns as text, and the
    report of :func:`tablekit.sinks.download.download_files`, where files that
    can't be fetched have an error.
    """
    names = extract_html_table(listings).select("page_url", F.col("cells")["Name"].alias("file_name")).where("file_name != ''")
    address = F.lit(mirror) if mirror is not None else F.col("page_url")
    listed = names.distinct().withColumn("url", F.concat(address, "file_name"))
    listed = materialize(listed.withColumn("path", F.sha2("url", 256)))
    report = download_files(listed, folder)
    columns = [c for c in READING_COLUMNS if c != "file_name"]
    records = stored_csv_records(report.where("error is null"), folder, columns)
    rows = records.join(bounded_broadcast(listed), "path").select("page_url", "file_name", *columns)
    return rows, report


# --- jobs over a data folder -------------------------------------------------

def hottest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``weather_readings`` and keep each file's hottest readings."""
    return hottest_readings(read_table(spark, data_dir, "weather_readings"))


def daily_temperature_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``weather_readings`` and compute daily extremes per station."""
    return daily_temperature_extremes(read_table(spark, data_dir, "weather_readings"))


def extract_html_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``listings`` and turn each page's first table into keyed rows."""
    return extract_html_table(read_table(spark, data_dir, "listings"))


def first_listing_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``listings`` and find each page's first file with the wanted time and size."""
    return first_listing_match(read_table(spark, data_dir, "listings"))


def listing_hottest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's listed file, read its readings and keep the hottest."""
    return listing_hottest_readings(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "weather_readings")
    )


def pages_without_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``listings`` and report pages that list no file with the wanted time and size."""
    return pages_without_match(read_table(spark, data_dir, "listings"))
