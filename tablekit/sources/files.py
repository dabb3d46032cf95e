"""Folder trees as tables: discovery by name pattern and reading file bytes.

Spark's file sources skip empty files and names starting with ``_`` or
``.``; landing areas keep such files, so tasks list the tree level by level,
and read the bytes, one file per row.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import materialize
from tablekit.sinks.landing import _filesystem


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for folder, inside in zip(batch["path"], batch["relative"]):
            fs, local = _filesystem(folder)
            entries = fs.get_file_info(pafs.FileSelector(local, allow_not_found=True))
            # Hadoop keeps checksums beside local files, in files of their own.
            entries = [e for e in entries if not (e.base_name.startswith(".") and e.base_name.endswith(".crc"))]
            if not entries:
                continue
            yield pd.DataFrame({
                "path": [f"{folder}/{e.base_name}" for e in entries],
                "relative": [f"{inside}{e.base_name}" for e in entries],
                "folder": [e.type == pafs.FileType.Directory for e in entries],
                "size": [e.size or 0 for e in entries],
                "modified_ms": [(e.mtime_ns or 0) // 1_000_000 for e in entries],
            })


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: full path, path relative to ``root``, size and modification time.

    The tree is walked level by level. The folders of a level are the rows of a
    DataFrame; tasks list them, and what they find is written before the next level,
    so the driver never holds the listing.
    """
    schema = "path string, relative string, folder boolean, size bigint, modified_ms bigint"
    folders = spark.createDataFrame([(root.rstrip("/"), "")], "path string, relative string")
    found = None
    while True:
        level = materialize(folders.mapInPandas(_list_folders, schema))
        files = level.where("not folder")
        found = files if found is None else found.union(files)
        below = level.where("folder").select("path", F.concat("relative", F.lit("/")).alias("relative"))
        if below.isEmpty():
            break
        folders = below.repartition(spark.sparkContext.defaultParallelism)
    return found.select(
        "path", "relative", "size", F.timestamp_millis("modified_ms").cast("timestamp_ntz").alias("modified")
    )


def discover_files(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Files under ``root`` at any depth whose last path segment matches ``pattern``.

    The match is case-sensitive; empty files and hidden-looking names are kept.
    """
    listing = list_tree(spark, root)
    return listing.where(F.substring_index("relative", "/", -1).rlike(_glob_regex(pattern)))


def _glob_regex(pattern: str) -> str:
    return "^" + fnmatch.translate(pattern).removeprefix("(?s:").removesuffix(")\\Z") + "$"


def _read_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # One file leaves the task before the next is read.
        for number, path in enumerate(batch["path"]):
            fs, local = _filesystem(path)
            with fs.open_input_stream(local, compression=None) as stream:
                yield batch.iloc[number : number + 1].assign(content=[stream.read()])


def read_file_bytes(listing: DataFrame) -> DataFrame:
    """Add each listed file's bytes as ``content``; the listing's rows are spread over tasks."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in listing.schema.fields)
    n = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(n).mapInPandas(_read_bytes, f"{fields}, content binary")
