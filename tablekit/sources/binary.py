"""Readers over raw file bytes: gzip text, ZIP archives, CSV inside ZIPs, URLs.

Each reader takes a DataFrame of files, ``(path, content BINARY)`` as given
by ``spark.read.format("binaryFile")`` or a landing table, and expands it on
the executors with ``mapInPandas``. Files are independent, so the work spreads
over the partitions of the file table; within a task every file is streamed
(gzip members, ZIP members, CSV records) and rows leave in bounded batches,
so no file's expansion is held whole in memory; the Arrow batches that carry
files into a task are bounded in bytes by Spark
(``spark.sql.execution.arrow.maxBytesPerBatch``). Failures become rows with
an ``error`` text instead of failing the job.
"""

from __future__ import annotations

import csv
import gzip
import io
import urllib.request
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 8192

# The longest CSV field that is read; the module's own limit would end a member early.
csv.field_size_limit(2**31 - 1)

# What a damaged, encrypted or unsupported archive member raises.
MEMBER_ERRORS = (
    zipfile.BadZipFile, OSError, zlib.error, EOFError, NotImplementedError, RuntimeError, csv.Error,
)

LINES_SCHEMA = "path string, line_no bigint, line string"
MEMBERS_SCHEMA = "archive string, member string, size bigint, crc32 bigint, error string"
WET_SCHEMA = "path string, records bigint, lines bigint, bytes bigint, conversion_bytes bigint"
FETCH_SCHEMA = "url string, file_name string, ok boolean, size bigint, error string, content binary"


def _flush(rows: dict[str, list]) -> pd.DataFrame:
    frame = pd.DataFrame(rows)
    for values in rows.values():
        values.clear()
    return frame


# --- gzip text ---------------------------------------------------------------

def iter_gzip_lines(content: bytes, max_lines: int | None = None) -> Iterator[str]:
    """Lines of gzip bytes over all members, split at LF with a trailing CR removed.

    Decompression streams and stops after ``max_lines`` lines when given.
    """
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        for n, raw in enumerate(stream, start=1):
            if max_lines is not None and n > max_lines:
                return
            if raw.endswith(b"\n"):
                raw = raw[:-1].removesuffix(b"\r")
            yield raw.decode("utf-8", errors="replace")


def _lines(batches: Iterator[pd.DataFrame], max_lines: int | None) -> Iterator[pd.DataFrame]:
    out: dict[str, list] = {"path": [], "line_no": [], "line": []}
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for i, line in enumerate(iter_gzip_lines(bytes(content), max_lines), start=1):
                    out["path"].append(path)
                    out["line_no"].append(i)
                    out["line"].append(line)
                    if len(out["path"]) >= BATCH_ROWS:
                        yield _flush(out)
            except (OSError, EOFError, zlib.error):
                continue
    if out["path"]:
        yield _flush(out)


def gzip_lines(files: DataFrame, max_lines: int | None = None) -> DataFrame:
    """Numbered lines ``(path, line_no, line)`` of gzip text files.

    With ``max_lines``, each file is decompressed only as far as needed.
    Unreadable files give no rows (see :func:`gzip_errors`).
    """
    narrow = files.select("path", "content")
    return narrow.mapInPandas(lambda it: _lines(it, max_lines), LINES_SCHEMA)


def _gzip_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        paths, errors = [], []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                with gzip.GzipFile(fileobj=io.BytesIO(bytes(content))) as stream:
                    while stream.read(1 << 20):
                        pass
            except (OSError, EOFError, zlib.error) as exc:
                paths.append(path)
                errors.append(f"{type(exc).__name__}: {exc}")
        if paths:
            yield pd.DataFrame({"path": paths, "error": errors})


def gzip_errors(files: DataFrame) -> DataFrame:
    """Files that are not readable gzip text, with the reason."""
    return files.select("path", "content").mapInPandas(_gzip_errors, "path string, error string")


def _wet_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows: dict[str, list] = {k: [] for k in ("path", "records", "lines", "bytes", "conversion_bytes")}
        for path, content in zip(batch["path"], batch["content"]):
            records = lines = size = declared = 0
            in_header = False
            try:
                with gzip.GzipFile(fileobj=io.BytesIO(bytes(content))) as stream:
                    for raw in stream:
                        size += len(raw)
                        lines += 1
                        text = raw.rstrip(b"\r\n").decode("utf-8", errors="replace")
                        if text == "WARC/1.0":
                            records += 1
                            in_header = True
                        elif in_header and text == "":
                            in_header = False
                        elif in_header and text.lower().startswith("content-length:"):
                            value = text.split(":", 1)[1].strip()
                            if value.isdigit():
                                declared += int(value)
            except (OSError, EOFError, zlib.error):
                continue
            for key, value in zip(rows, (path, records, lines, size, declared)):
                rows[key].append(value)
        if any(rows.values()):
            yield pd.DataFrame(rows)


def wet_record_stats(files: DataFrame) -> DataFrame:
    """Per crawl text file: records, lines, decompressed bytes and declared content bytes."""
    return files.select("path", "content").mapInPandas(_wet_stats, WET_SCHEMA)


# --- ZIP archives ------------------------------------------------------------

def _crc_and_size(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[int, int]:
    crc, size = 0, 0
    with zf.open(info) as member:
        while chunk := member.read(1 << 20):
            crc = zlib.crc32(chunk, crc)
            size += len(chunk)
    return size, crc & 0xFFFFFFFF


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows: dict[str, list] = {k: [] for k in ("archive", "member", "size", "crc32", "error")}

        def add(archive, member, size, crc, error):
            for key, value in zip(rows, (archive, member, size, crc, error)):
                rows[key].append(value)

        for path, content in zip(batch["path"], batch["content"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
            except (zipfile.BadZipFile, OSError, ValueError) as exc:
                add(path, None, None, None, f"not a zip archive: {exc}")
                continue
            with zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    try:
                        size, crc = _crc_and_size(zf, info)
                        add(path, info.filename, size, crc, None)
                    except MEMBER_ERRORS as exc:
                        add(path, info.filename, None, None, f"unreadable member: {exc}")
        if any(rows.values()):
            yield pd.DataFrame(rows)


def unzip_members(files: DataFrame) -> DataFrame:
    """One row per member of each archive (directories excluded), or one error row per bad archive."""
    return files.select("path", "content").mapInPandas(_members, MEMBERS_SCHEMA)


def bound_records(text: Iterable[str], columns: list[str]) -> Iterator[list[str | None]]:
    """The records of CSV text as the values of ``columns``, found by the names in its header.

    Empty fields and columns that the header lacks are null. Blank lines are no records.
    """
    reader = csv.reader(text)
    position = {h.strip(): i for i, h in enumerate(next(reader, []))}
    places = [position.get(c) for c in columns]
    for record in filter(None, reader):
        yield [(record[i] or None) if i is not None and i < len(record) else None for i in places]


def _csv_records(
    batches: Iterator[pd.DataFrame], columns: list[str]
) -> Iterator[pd.DataFrame]:
    names = ["archive", "member", *columns]
    out: dict[str, list] = {k: [] for k in names}
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
            except (zipfile.BadZipFile, OSError, ValueError):
                continue
            with zf:
                for info in zf.infolist():
                    name = info.filename
                    if info.is_dir() or not name.endswith(".csv") or name.startswith("__MACOSX/"):
                        continue
                    try:
                        with zf.open(info) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="")
                            for record in bound_records(text, columns):
                                for column, value in zip(names, (path, name, *record)):
                                    out[column].append(value)
                                if len(out["archive"]) >= BATCH_ROWS:
                                    yield _flush(out)
                    except MEMBER_ERRORS:
                        continue
    if out["archive"]:
        yield _flush(out)


def zipped_csv_records(files: DataFrame, columns: list[str]) -> DataFrame:
    """CSV records of the CSV members of ZIP archives, as text bound by header name.

    Members are streamed record by record without extracting anything to
    disk; quoted separators, doubled quotes and newlines stay inside fields.
    Empty fields are null. Columns missing from a member's header are null.
    """
    schema = "archive string, member string, " + ", ".join(f"`{c}` string" for c in columns)
    return files.select("path", "content").mapInPandas(lambda it: _csv_records(it, columns), schema)


def _csv_report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows: dict[str, list] = {k: [] for k in ("archive", "csv_members", "data_rows", "error")}
        for path, content in zip(batch["path"], batch["content"]):
            members = data_rows = 0
            error = None
            try:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                    for info in zf.infolist():
                        name = info.filename
                        if info.is_dir() or not name.endswith(".csv") or name.startswith("__MACOSX/"):
                            continue
                        members += 1
                        with zf.open(info) as raw:
                            reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline=""))
                            if next(reader, None) is not None:
                                data_rows += sum(1 for record in reader if record)
                if members == 0:
                    error = "no csv member"
                elif data_rows == 0:
                    error = "csv members hold no data rows"
            except (*MEMBER_ERRORS, ValueError) as exc:
                error = f"not a readable zip archive: {exc}"
            for key, value in zip(rows, (path, members, data_rows, error)):
                rows[key].append(value)
        if any(rows.values()):
            yield pd.DataFrame(rows)


def zipped_csv_report(files: DataFrame) -> DataFrame:
    """Per archive: CSV members, data rows and an error when it yields no trip rows."""
    schema = "archive string, csv_members bigint, data_rows bigint, error string"
    return files.select("path", "content").mapInPandas(_csv_report, schema)


# --- fetching ------------------------------------------------------------------

def _fetch_one(url: str, timeout: float) -> tuple[bool, bytes | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None)
            body = response.read()
            if status is not None and status != 200 and not url.startswith("file:"):
                return False, None, f"HTTP status {status}"
            return True, body, None
    except Exception as exc:  # every failure becomes an error row
        return False, None, f"{type(exc).__name__}: {exc}"


def _fetch(batches: Iterator[pd.DataFrame], timeout: float, threads: int) -> Iterator[pd.DataFrame]:
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for batch in batches:
            # Bodies leave the task after each round of threads, not after the batch.
            for first in range(0, len(batch), threads):
                urls = list(batch["url"][first : first + threads])
                results = list(pool.map(lambda u: _fetch_one(u, timeout), urls))
                yield pd.DataFrame({
                    "url": urls,
                    "file_name": [u.rsplit("/", 1)[-1] for u in urls],
                    "ok": [r[0] for r in results],
                    "size": [len(r[1]) if r[0] else None for r in results],
                    "error": [r[2] for r in results],
                    "content": [r[1] for r in results],
                })


def fetch_urls(urls: DataFrame, partitions: int | None = None, timeout: float = 60.0, threads: int = 8) -> DataFrame:
    """Fetch every URL of ``urls`` (column ``url``): ``(url, file_name, ok, size, error, content)``.

    URLs are spread round-robin over ``partitions`` tasks (the cluster's
    default parallelism when not given) and each task fetches ``threads`` at
    a time. A failed fetch is a row with ``ok`` false and an error, never a
    job failure. Fetching is a side effect: persist the result (see
    :func:`tablekit.sinks.landing.fetch_to_table`) before using it twice.
    """
    n = partitions or urls.sparkSession.sparkContext.defaultParallelism
    spread = urls.select("url").repartition(n)
    return spread.mapInPandas(lambda it: _fetch(it, timeout, threads), FETCH_SCHEMA)


def new_run_id() -> str:
    """A short unique id for one run's staging files."""
    return uuid.uuid4().hex[:12]
