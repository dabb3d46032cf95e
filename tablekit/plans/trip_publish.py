"""Publishing the trip reports: named CSV files and a date-partitioned dataset.

For the seven-report job the trip rows are parsed once and written as a
Parquet table in the shared work folder; every report then reads that table's
typed columns, so the raw export is scanned and parsed a single time and a
lost executor only recomputes from the written table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans import trips as T
from tablekit.session import read_table, work_dir
from tablekit.sinks.files import read_report_csv, write_parquet, write_single_csv

# Each published report: its file name, the query computing it, its sort order.
REPORTS = [
    ("average_trip_duration.csv", "daily_avg_duration", ["date"]),
    ("trips_each_day.csv", "daily_trip_count", ["date"]),
    ("most_popular_start_station.csv", "monthly_top_station", ["month"]),
    ("top_three_stations.csv", "daily_top_stations", ["date", "trip_count", "from_station_name"]),
    ("male_female_trip.csv", "top_gender_duration", ["gender"]),
    ("top_10_ages_longesttrip.csv", "longest_trips", []),
    ("top_10_ages_shoetesttrip.csv", "shortest_trips", []),
]


def publish_report(df: DataFrame, folder: str, file_name: str, order: list[str] | None = None) -> str:
    """Write ``df`` as the single CSV file ``folder/file_name``, replacing an earlier one."""
    return write_single_csv(df, f"{folder.rstrip('/')}/{file_name}", order)


def write_csv_report(trips: DataFrame, folder: str) -> DataFrame:
    """Publish the daily mean duration report as ``average_trip_duration.csv`` and read it back."""
    spark = trips.sparkSession
    path = publish_report(T.daily_avg_duration(trips), folder, "average_trip_duration.csv", ["date"])
    return read_report_csv(spark, path, "date DATE, avgtripduration DOUBLE")


def write_parquet_partitioned(trips: DataFrame, path: str) -> DataFrame:
    """Write the typed trips partitioned by start date (replacing the dataset) and count it back.

    Rows are clustered by date before the write so each task writes few
    date folders, and a large date is split between tasks; the read-back count per date prunes to the partition column
    and ``duration``.
    """
    parsed = T.parsed_trips(trips)
    write_parquet(parsed.hint("rebalance", "date"), path, partition_by=["date"])
    back = trips.sparkSession.read.parquet(path)
    return back.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("duration").isNull()).alias("nulls")
    )


def trip_reports(trips: DataFrame, folder: str, work: str) -> DataFrame:
    """Compute the seven trip reports from one parse of the trips and publish each as a CSV.

    The trips are parsed once (numeric duration, date, month, age) and
    written as Parquet under ``work``; every report reads those typed columns,
    so neither the parsing nor the source scan is repeated, and a lost
    executor recomputes from the written table. Returns one row per report: file name and the
    number of data rows in the published file, counted from the file itself.
    """
    spark = trips.sparkSession
    staged = f"{work.rstrip('/')}/typed_trips"
    T.typed_trips(trips).write.mode("errorifexists").parquet(staged)
    source = spark.read.parquet(staged)

    def publish(item):
        file_name, query, order = item
        path = publish_report(getattr(T, query)(source), folder, file_name, order)
        back = read_report_csv(spark, path)
        return back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(file_name).alias("report"), "rows")

    # The reports are small, independent jobs; submitting them together lets
    # Spark schedule their tasks side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        counts = list(pool.map(publish, REPORTS))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- jobs over a data folder -------------------------------------------------

def write_csv_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily mean duration report from ``trips`` and return the file's rows."""
    folder = work_dir(spark, "trip-report")
    return write_csv_report(read_table(spark, data_dir, "trips"), folder)


def write_parquet_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed trips partitioned by date and return per-date counts read back."""
    path = f"{work_dir(spark, 'trips-by-date')}/trips"
    return write_parquet_partitioned(read_table(spark, data_dir, "trips"), path)


def trip_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven trip reports from ``trips`` and return their row counts."""
    base = work_dir(spark, "trip-reports")
    return trip_reports(read_table(spark, data_dir, "trips"), f"{base}/reports", f"{base}/work")
