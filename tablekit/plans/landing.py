"""Jobs over a landing area of raw files: gzip text, crawl files, archives, JSON.

The landing table holds one row per file (``path``, ``modified``, ``size``,
``content``), the same shape ``spark.read.format("binaryFile")`` gives for a
folder. Filters on ``path`` run before the bytes are touched, so each job
reads only the files it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import parse_timestamp, strict_int, strict_long, strip_ws
from tablekit.operators import bounded_broadcast
from tablekit.plans.trips import TRIP_COLUMNS
from tablekit.session import materialize, read_table, work_dir
from tablekit.sinks.download import download_files
from tablekit.sources.binary import (
    gzip_errors,
    gzip_lines,
    unzip_members,
    wet_record_stats,
    zipped_csv_records,
    zipped_csv_report,
)
from tablekit.sources.json_docs import (
    flatten_json_records,
    flatten_rejects,
    invalid_documents,
    json_key_profile,
    scan_json,
)


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _path_filter(files: DataFrame, condition) -> DataFrame:
    return files.where(condition).select("path", "content")


# --- gzip text -------------------------------------------------------------------

def scan_gzip_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of every ``.gz`` file (all members, LF or CRLF endings)."""
    return gzip_lines(_path_filter(files, F.col("path").endswith(".gz")))


def head_lines(files: DataFrame, n: int = 21) -> DataFrame:
    """The first ``n`` lines of every ``.gz`` file, stripped of Unicode white space.

    Each file is decompressed only up to its ``n``-th line.
    """
    lines = gzip_lines(_path_filter(files, F.col("path").endswith(".gz")), max_lines=n)
    return lines.select("path", F.col("line_no").cast("int").alias("line_no"), strip_ws("line").alias("line"))


def crawl_record_stats(files: DataFrame) -> DataFrame:
    """Records, lines and bytes of every crawl text file (``.warc.wet.gz``)."""
    return wet_record_stats(_path_filter(files, F.col("path").endswith(".warc.wet.gz")))


def _manifest_entries(files: DataFrame) -> DataFrame:
    """Entries of every ``wet.paths.gz`` manifest: stripped, non-blank lines, numbered from 1."""
    lines = gzip_lines(_path_filter(files, F.col("path").endswith("wet.paths.gz")))
    entries = lines.select(
        F.col("path").alias("manifest"), "line_no", strip_ws("line").alias("entry")
    ).where(F.col("entry") != "")
    numbered = entries.withColumn(
        "entry_no",
        F.row_number().over(Window.partitionBy("manifest").orderBy("line_no")).cast("int"),
    )
    base = F.regexp_extract("manifest", r"^(.*/)?crawl/.*$", 1)
    return numbered.select(
        "manifest", "entry_no", F.concat(base, F.col("entry")).alias("target")
    )


def scan_manifest(files: DataFrame) -> DataFrame:
    """Lines of every file named by a manifest; missing targets give an error row.

    Manifests are decompressed once and their entries written to the
    checkpoint folder and counted; the entries (one row per manifest line)
    are broadcast to the join with the landing table when that count allows,
    so the file bytes never move for the join.
    """
    entries = bounded_broadcast(_manifest_entries(files))
    targets = files.select(F.col("path").alias("target"), "content").join(
        entries.select("target").distinct(), "target", "left_semi"
    )
    lines = gzip_lines(targets.select(F.col("target").alias("path"), "content")).withColumnRenamed(
        "path", "target"
    )
    found = entries.join(lines, "target", "inner").select(
        "manifest", "entry_no", "target", "line_no", "line", F.lit(None).cast("string").alias("error")
    )
    exists = files.select(F.col("path").alias("target"))
    missing = entries.join(exists, "target", "left_anti").select(
        "manifest", "entry_no", "target", F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("line"), F.lit("target not found").alias("error"),
    )
    return found.unionByName(missing)


def manifest_text_head(files: DataFrame, n: int = 21) -> DataFrame:
    """The first ``n`` stripped lines of the first file each manifest names."""
    first = bounded_broadcast(_manifest_entries(files).where(F.col("entry_no") == 1).select("manifest", "target"))
    targets = files.select(F.col("path").alias("target"), "content").join(
        first.select("target").distinct(), "target", "left_semi"
    )
    lines = gzip_lines(targets.select(F.col("target").alias("path"), "content"), max_lines=n)
    lines = lines.withColumnRenamed("path", "target")
    return first.join(lines, "target").select(
        "manifest", "target", F.col("line_no").cast("int").alias("line_no"), strip_ws("line").alias("line")
    )


def unreadable_gzip_files(files: DataFrame) -> DataFrame:
    """``.gz`` files that are damaged or end too early, with the reason; their first lines may still be readable."""
    return gzip_errors(_path_filter(files, F.col("path").endswith(".gz")))


def missing_first_targets(files: DataFrame) -> DataFrame:
    """Manifests whose first entry names a file that isn't there, with that file's path."""
    first = _manifest_entries(files).where(F.col("entry_no") == 1)
    return first.join(files.select(F.col("path").alias("target")), "target", "left_anti").select("manifest", "target")


def download_manifests(files: DataFrame, base_url: str, folder: str) -> DataFrame:
    """Download every file that the manifests name, from ``base_url``, into ``folder``.

    Returns one row per manifest entry: ``manifest``, ``entry_no`` from 1,
    ``target``, and the stored file's ``size`` and ``sha256``, or the ``error``
    that kept it from being stored. A file named by several entries is fetched
    once. Files are stored as they are, under their targets.
    """
    entries = materialize(_manifest_entries(files))
    urls = entries.select(F.concat(F.lit(base_url), F.col("target")).alias("url"), F.col("target").alias("path"))
    report = download_files(urls, folder).select(F.col("path").alias("target"), "size", "sha256", "error")
    return entries.join(report, "target", "left").select("manifest", "entry_no", "target", "size", "sha256", "error")


# --- archives --------------------------------------------------------------------

def zip_members(files: DataFrame) -> DataFrame:
    """Members of every ``.zip`` file, or an error row for files that are not archives."""
    return unzip_members(_path_filter(files, F.col("path").endswith(".zip")))


def typed_trip_rows(records: DataFrame) -> DataFrame:
    """Trip CSV text records converted to the trip table's types (bad text becomes null)."""
    return records.select(
        "archive", "member",
        strict_long("trip_id").alias("trip_id"),
        parse_timestamp("start_time").alias("start_time"),
        parse_timestamp("end_time").alias("end_time"),
        strict_int("bikeid").alias("bikeid"),
        F.col("tripduration"),
        strict_int("from_station_id").alias("from_station_id"),
        F.col("from_station_name"),
        strict_int("to_station_id").alias("to_station_id"),
        F.col("to_station_name"),
        F.col("usertype"),
        F.col("gender"),
        strict_int("birthyear").alias("birthyear"),
    )


def scan_zipped_csv(files: DataFrame) -> DataFrame:
    """Typed trip rows read straight out of the CSV members of ``.zip`` files."""
    zips = _path_filter(files, F.col("path").endswith(".zip"))
    return typed_trip_rows(zipped_csv_records(zips, TRIP_COLUMNS))


def zipped_csv_problems(files: DataFrame) -> DataFrame:
    """Archives that give no trip rows: not a ZIP, no CSV member, or only empty CSVs."""
    zips = _path_filter(files, F.col("path").endswith(".zip"))
    return zipped_csv_report(zips).where(F.col("error").isNotNull())


# --- JSON --------------------------------------------------------------------------

def json_files(files: DataFrame) -> DataFrame:
    """Landing files under a ``json`` folder whose name ends in ``.json``."""
    return _path_filter(
        files, F.col("path").contains("/json/") & F.substring_index("path", "/", -1).endswith(".json")
    )


def scan_json_records(files: DataFrame) -> DataFrame:
    """Records of the landing tree's JSON documents."""
    return scan_json(json_files(files))


def invalid_json_files(files: DataFrame) -> DataFrame:
    """Empty or invalid JSON documents of the landing tree."""
    return invalid_documents(json_files(files))


def json_keys(files: DataFrame) -> DataFrame:
    """Profile of the top-level keys of the landing tree's JSON records."""
    return json_key_profile(json_files(files))


def flatten_landing_json(files: DataFrame) -> DataFrame:
    """All JSON records of the landing tree flattened into one table."""
    return flatten_json_records(json_files(files))


def landing_json_rejects(files: DataFrame) -> DataFrame:
    """JSON records refused by the flattening because two keys flatten to one name."""
    return flatten_rejects(json_files(files))


# --- jobs over a data folder -------------------------------------------------------

def scan_gzip_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and number the lines of every gzip file."""
    return scan_gzip_lines(_landing(spark, data_dir))


def head_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and return the first 21 stripped lines of every gzip file."""
    return head_lines(_landing(spark, data_dir))


def wet_record_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and count records, lines and bytes of crawl files."""
    return crawl_record_stats(_landing(spark, data_dir))


def scan_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and follow every manifest entry to its lines."""
    return scan_manifest(_landing(spark, data_dir))


def manifest_text_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and return the head of each manifest's first file; missing files are written to a report."""
    files = _landing(spark, data_dir)
    missing_first_targets(files).write.parquet(work_dir(spark, "missing-targets"))
    return manifest_text_head(files)


def unreadable_gzip_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and report gzip files that are damaged or end too early."""
    return unreadable_gzip_files(_landing(spark, data_dir))


def unzip_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and list the members of every archive."""
    return zip_members(_landing(spark, data_dir))


def scan_zipped_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and read trip rows out of zipped CSV members."""
    return scan_zipped_csv(_landing(spark, data_dir))


def scan_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and parse its JSON documents into records."""
    return scan_json_records(_landing(spark, data_dir))


def json_key_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and profile its JSON keys."""
    return json_keys(_landing(spark, data_dir))


def flatten_json_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and flatten all its JSON records into one table; refused ones are written to a report."""
    files = _landing(spark, data_dir)
    landing_json_rejects(files).write.parquet(work_dir(spark, "json-rejects"))
    return flatten_landing_json(files)


def landing_json_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and list JSON records refused by the flattening."""
    return landing_json_rejects(_landing(spark, data_dir))


def zipped_csv_problems_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and report archives that give no trip rows."""
    return zipped_csv_problems(_landing(spark, data_dir))


def invalid_json_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and report empty or invalid JSON documents."""
    return invalid_json_files(_landing(spark, data_dir))
