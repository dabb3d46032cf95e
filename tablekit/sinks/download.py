"""Downloads of any size into files of a shared folder, piece by piece."""

from __future__ import annotations

import hashlib
import http.client
import posixpath
import urllib.request
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tablekit.session import work_dir
from tablekit.sinks.landing import _filesystem, safe_member_path
from tablekit.sources.binary import new_run_id

PIECE_BYTES = 1 << 20
DOWNLOAD_SCHEMA = "url string, path string, size bigint, sha256 string, error string"


def _download(fs, url: str, target: str, timeout: float) -> tuple[int, str]:
    """Store the body behind ``url`` as file ``target``; returns its length and digest.

    The body goes to a file of another name first, so that ``target`` is either
    complete or absent.
    """
    digest, size = hashlib.sha256(), 0
    part = f"{target}.{new_run_id()}.part"
    with urllib.request.urlopen(url, timeout=timeout) as response:
        status, promised = getattr(response, "status", None), response.headers.get("Content-Length")
        if status not in (None, 200):
            raise OSError(f"HTTP status {status}")
        fs.create_dir(posixpath.dirname(target), recursive=True)
        try:
            with fs.open_output_stream(part, compression=None) as out:
                while piece := response.read(PIECE_BYTES):
                    out.write(piece)
                    digest.update(piece)
                    size += len(piece)
            if promised is not None and size != int(promised):
                raise OSError(f"{size} of {promised} bytes arrived")
            fs.move(part, target)
        except Exception:
            fs.delete_file(part)
            raise
    return size, digest.hexdigest()


def download_files(urls: DataFrame, folder: str, partitions: int | None = None, timeout: float = 60.0) -> DataFrame:
    """Download each distinct ``url`` of ``urls`` to its relative ``path`` under ``folder``.

    Tasks hold one piece of one body at a time, whatever its size, and hash it on
    the way. Returns ``url``, ``path``, ``size``, ``sha256`` and ``error``; a file
    that can't be fetched or stored has an error and the others go on. The report
    is written as the downloads end and read from there, so using it again
    fetches nothing. A repeated or retried download replaces the file by its equal.
    """

    def stored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = _filesystem(folder)
        for batch in batches:
            for url, path in zip(batch["url"], batch["path"]):
                size = digest = error = None
                try:
                    relative = safe_member_path(path)
                    if relative is None:
                        raise ValueError("the path leaves the folder")
                    size, digest = _download(fs, url, posixpath.join(root, relative), timeout)
                except (OSError, ValueError, http.client.HTTPException, pa.ArrowException) as exc:
                    error = f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame({"url": [url], "path": [path], "size": pd.array([size], "Int64"), "sha256": [digest], "error": [error]})

    spark = urls.sparkSession
    tasks = partitions or spark.sparkContext.defaultParallelism
    report = f"{work_dir(spark, 'downloads')}/report"
    urls.select("url", "path").distinct().repartition(tasks).mapInPandas(stored, DOWNLOAD_SCHEMA).write.parquet(report)
    return spark.read.parquet(report)
