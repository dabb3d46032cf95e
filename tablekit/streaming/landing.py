"""Convert JSON files to CSV as they land in a folder tree, each file exactly once.

Spark's file stream source ignores empty files and names starting with ``_``
or ``.``, which a landing area must still convert, so this watcher runs its own
micro-batches over a listing of the tree. Its progress record is a Parquet
table of converted files: every micro-batch converts the oldest files not yet
in the record and appends their results to it. Converting a file replaces its
CSV by name, so a batch repeated after a crash (converted but not recorded)
rewrites the same files and records them once; a restart reads the record
and carries on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sinks.files import path_exists
from tablekit.sources.files import discover_files
from tablekit.sources.json_docs import json_tree_to_csv

RESULT_COLUMNS = ["source_path", "csv_path", "header", "rows", "error"]


def pending_files(spark: SparkSession, root: str, record_path: str, folder_marker: str = "/json/") -> DataFrame:
    """JSON files under ``root`` (inside a ``folder_marker`` folder) not yet in the record."""
    listing = discover_files(spark, root, "*.json").where(F.col("relative").contains(folder_marker))
    if path_exists(spark, record_path):
        done = spark.read.parquet(record_path).select(F.col("source_path").alias("relative"))
        listing = listing.join(done, "relative", "left_anti")
    return listing


def convert_batch(spark: SparkSession, root: str, out_root: str, record_path: str, files_per_batch: int) -> bool:
    """One micro-batch: convert up to ``files_per_batch`` of the oldest pending files.

    Returns whether anything was pending. The conversions and their record
    rows are one Spark job whose output is committed to the record at once.
    """
    batch = pending_files(spark, root, record_path).orderBy("modified", "relative").limit(files_per_batch)
    if batch.isEmpty():
        return False
    spread = batch.repartition(max(1, min(files_per_batch, spark.sparkContext.defaultParallelism)))
    converted = json_tree_to_csv(spread, out_root).select(*RESULT_COLUMNS)
    converted.write.mode("append").parquet(record_path)
    return True


def watch_json_landing(
    spark: SparkSession,
    root: str,
    out_root: str,
    record_path: str,
    files_per_batch: int = 5,
    max_batches: int | None = None,
) -> DataFrame:
    """Run micro-batches until no file is pending (or ``max_batches`` ran); return the record."""
    batches = 0
    while max_batches is None or batches < max_batches:
        if not convert_batch(spark, root, out_root, record_path, files_per_batch):
            break
        batches += 1
    if not path_exists(spark, record_path):
        return spark.createDataFrame(
            [], "source_path string, csv_path string, header string, rows bigint, error string"
        )
    return spark.read.parquet(record_path)
