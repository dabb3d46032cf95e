"""Landing fetched files and archive members, exactly once and without partial files.

Fetched bodies are written once to a Parquet table so later jobs never fetch
again. Archive members are written by the executors that unpack them: each
member goes to a run-private staging folder beside the landed folder and is
then moved onto ``<landed>/<archive file name>/<member name>``, replacing an
earlier copy. The landed folder therefore only ever holds complete files, and
a rerun after a stop rewrites the same names instead of appending.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sinks.files import remove_own
from tablekit.sources.binary import fetch_urls, new_run_id

LANDED_SCHEMA = "url string, file_name string, member string, size bigint, is_csv boolean, error string"


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system and in-system path for a Spark-style path or URI.

    Local paths and ``file:`` URIs use the local file system (shared mounts
    included); ``s3a://`` and ``s3n://`` are Hadoop spellings of ``s3://``;
    other URIs (``s3://``, ``gs://``, ``hdfs://``) go to Arrow's own clients.
    """
    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), local
    if path.startswith(("s3a://", "s3n://")):
        path = "s3://" + path.split("://", 1)[1]
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def safe_member_path(member: str) -> str | None:
    """A member name as a relative path, or None when it would leave its folder."""
    parts = [p for p in member.replace("\\", "/").split("/") if p not in ("", ".")]
    if not parts or any(p == ".." for p in parts) or member.startswith("/"):
        return None
    return "/".join(parts)


def fetch_to_table(urls: DataFrame, path: str, **fetch_options) -> DataFrame:
    """Fetch every URL once, write the results (bodies included) as Parquet, return the table.

    Bodies are kept as a binary column, which suits files up to a few hundred
    megabytes each; much larger downloads should be landed as files.
    """
    fetch_urls(urls, **fetch_options).write.mode("errorifexists").parquet(path)
    return urls.sparkSession.read.parquet(path)


def _land(batches: Iterator[pd.DataFrame], landed: str, staging: str) -> Iterator[pd.DataFrame]:
    fs, landed_root = _filesystem(landed)
    _, staging_root = _filesystem(staging)
    for batch in batches:
        rows: dict[str, list] = {k: [] for k in ("url", "file_name", "member", "size", "is_csv", "error")}

        def add(url, file_name, member, size, error):
            is_csv = None if member is None else (member.endswith(".csv") and not member.startswith("__MACOSX/"))
            for key, value in zip(rows, (url, file_name, member, size, is_csv, error)):
                rows[key].append(value)

        for url, file_name, ok, error, content in zip(
            batch["url"], batch["file_name"], batch["ok"], batch["error"], batch["content"]
        ):
            if not ok:
                add(url, file_name, None, None, error or "fetch failed")
                continue
            try:
                zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
            except (zipfile.BadZipFile, OSError, ValueError) as exc:
                add(url, file_name, None, None, f"not a zip archive: {exc}")
                continue
            with zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    relative = safe_member_path(info.filename)
                    if relative is None:
                        add(url, file_name, None, None, f"unsafe member name: {info.filename}")
                        continue
                    target = posixpath.join(landed_root, file_name, relative)
                    temp = posixpath.join(staging_root, new_run_id())
                    try:
                        size = 0
                        fs.create_dir(posixpath.dirname(temp), recursive=True)
                        with zf.open(info) as member, fs.open_output_stream(temp, compression=None) as out:
                            while chunk := member.read(1 << 20):
                                out.write(chunk)
                                size += len(chunk)
                        fs.create_dir(posixpath.dirname(target), recursive=True)
                        fs.move(temp, target)
                        add(url, file_name, info.filename, size, None)
                    except (zipfile.BadZipFile, OSError, zlib.error, EOFError, NotImplementedError, RuntimeError) as exc:
                        add(url, file_name, info.filename, None, f"unreadable member: {exc}")
        if any(rows.values()):
            yield pd.DataFrame(rows)


def land_archives(fetched: DataFrame, landed: str) -> DataFrame:
    """Unpack fetched archives and write each member's bytes under ``landed``.

    ``fetched`` has the columns of :func:`tablekit.sources.binary.fetch_urls`.
    Returns one row per landed member, failed fetch or bad archive. Runs as a
    write-once action: the rows are written to a table beside ``landed`` and
    read back, so the landing side effect happens exactly once per call.
    """
    spark = fetched.sparkSession
    run = new_run_id()
    staging = f"{landed.rstrip('/')}.staging-{run}"
    report = f"{landed.rstrip('/')}.report-{run}"
    result = fetched.mapInPandas(lambda it: _land(it, landed, staging), LANDED_SCHEMA)
    result.write.mode("errorifexists").parquet(report)
    remove_own(spark, staging)
    return spark.read.parquet(report)


def landed_files(spark: SparkSession, landed: str) -> DataFrame:
    """Every file under ``landed`` as ``(file_name, member, size)``: the archive folder and member path."""
    from tablekit.sources.files import list_tree

    listing = list_tree(spark, landed)
    return listing.select(
        F.substring_index("relative", "/", 1).alias("file_name"),
        F.expr("substring(relative, length(substring_index(relative, '/', 1)) + 2)").alias("member"),
        "size",
    )
