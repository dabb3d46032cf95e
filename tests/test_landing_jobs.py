"""Jobs without a SQL statement, checked against plain-Python brute force over the same tables."""

from __future__ import annotations

import csv
import gzip
import io
import json
import math
import zipfile
import zlib

import pyarrow.parquet as pq
import pytest

from tablekit.plans import landing, trips, weather

FOLDERS = ["sf0.01", "odd"]


def landing_rows(data_dir):
    table = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    return {r["path"]: bytes(r["content"]) for r in table}


def python_lines(content: bytes) -> list[str]:
    try:
        text = gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        return []
    parts = text.split(b"\n")
    if parts and parts[-1] == b"":
        parts = parts[:-1]
    return [p[:-1].decode("utf-8", "replace") if p.endswith(b"\r") else p.decode("utf-8", "replace") for p in parts]


@pytest.mark.parametrize("folder", FOLDERS)
def test_gzip_lines_and_heads(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    files = landing_rows(data_dir)
    expected = sorted((p, i, line) for p, c in files.items() if p.endswith(".gz")
                      for i, line in enumerate(python_lines(c), start=1))
    got = sorted(tuple(r) for r in landing.scan_gzip_lines_job(spark, data_dir).collect())
    assert got == expected
    heads = sorted(tuple(r) for r in landing.head_lines_job(spark, data_dir).collect())
    strip = " \t\r\n\x0b\x0c\xa0               　"
    assert heads == sorted((p, i, line.strip(strip)) for p, i, line in expected if i <= 21)


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawl_record_stats(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = []
    for path, content in landing_rows(data_dir).items():
        if not path.endswith(".warc.wet.gz"):
            continue
        raw = gzip.decompress(content)
        lines = python_lines(content)
        declared, header = 0, False
        for line in lines:
            if line == "WARC/1.0":
                header = True
            elif header and line == "":
                header = False
            elif header and line.lower().startswith("content-length:") and line.split(":", 1)[1].strip().isdigit():
                declared += int(line.split(":", 1)[1].strip())
        expected.append((path, sum(1 for x in lines if x == "WARC/1.0"), len(lines), len(raw), declared))
    got = sorted(tuple(r) for r in landing.wet_record_stats_job(spark, data_dir).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_zip_members_and_trip_rows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    members, records = [], []
    for path, content in landing_rows(data_dir).items():
        if not path.endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            members.append((path, None, None, None, True))
            continue
        for info in zf.infolist():
            if info.is_dir():
                continue
            data = zf.read(info)
            members.append((path, info.filename, len(data), zlib.crc32(data), False))
            if info.filename.endswith(".csv") and not info.filename.startswith("__MACOSX/"):
                rows = list(csv.reader(io.StringIO(data.decode("utf-8-sig"), newline="")))
                if rows:
                    header = [h.strip() for h in rows[0]]
                    for row in rows[1:]:
                        rec = dict(zip(header, row))
                        records.append((path, info.filename, rec.get("trip_id") or None, rec.get("tripduration") or None,
                                        rec.get("from_station_name") or None))
    got = [(r["archive"], r["member"], r["size"], r["crc32"], r["error"] is not None)
           for r in landing.unzip_members_job(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(members, key=repr)
    rows = landing.scan_zipped_csv_job(spark, data_dir).collect()
    got_records = sorted(((r["archive"], r["member"], None if r["trip_id"] is None else str(r["trip_id"]),
                          r["tripduration"], r["from_station_name"]) for r in rows), key=repr)
    want = sorted(((a, m, t if t is None or t.strip().lstrip("-").isdigit() else None, d, n)
                   for a, m, t, d, n in records), key=repr)
    assert got_records == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_records_and_key_profile(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    records, keys = [], {}
    for path, content in landing_rows(data_dir).items():
        if "/json/" not in path or not path.rsplit("/", 1)[-1].endswith(".json"):
            continue
        try:
            doc = json.loads(content.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        for i, rec in enumerate(doc if isinstance(doc, list) else [doc]):
            records.append((path, i, rec.get("name") if isinstance(rec, dict) else None))
            for k, v in (rec.items() if isinstance(rec, dict) else []):
                files, n, nulls = keys.get(k, (set(), 0, 0))
                files.add(path)
                keys[k] = (files, n + 1, nulls + (v is None))
    got = [(r["path"], r["record_no"], r["name"]) for r in landing.scan_json_job(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(records, key=repr)
    profile = {r["key_name"]: (r["files"], r["records"], r["null_records"])
               for r in landing.json_key_profile_job(spark, data_dir).collect()}
    assert profile == {k: (len(f), n, nulls) for k, (f, n, nulls) in keys.items()}


def test_manifest_heads_follow_the_first_entry(spark, sf001):
    files = landing_rows(sf001)
    expected = []
    for path, content in files.items():
        if not path.endswith("wet.paths.gz"):
            continue
        entries = [line.strip() for line in python_lines(content) if line.strip()]
        if not entries:
            continue
        target = path[: path.rfind("crawl/")] + entries[0]
        if target in files:
            for i, line in enumerate(python_lines(files[target])[:21], start=1):
                expected.append((path, target, i, line.strip()))
    got = sorted(tuple(r) for r in landing.manifest_text_head_job(spark, sf001).collect())
    assert got == sorted(expected)
    rows = landing.scan_manifest_job(spark, sf001).collect()
    assert any(r["error"] is not None for r in rows)
    assert all((r["line"] is None) == (r["error"] is not None) for r in rows)


def test_listing_match_is_first_in_document_order(spark, sf001):
    rows = weather.extract_html_table_job(spark, sf001).collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r["page_url"], r["row_no"])):
        c = r["cells"]
        if c.get("Last modified") == "2024-01-19 10:27" and c.get("Size") == "1.0M" and r["page_url"] not in first:
            first[r["page_url"]] = (r["row_no"], c.get("Name"))
    got = {r["page_url"]: (r["row_no"], r["name"]) for r in weather.first_listing_match_job(spark, sf001).collect()}
    assert got == first and got


def test_duration_percentiles_are_close_ranked_actual_values(spark, sf001):
    table = pq.read_table(f"{sf001}/trips.parquet", columns=["start_time", "tripduration"]).to_pylist()
    by_day: dict = {}
    for r in table:
        text = (r["tripduration"] or "").replace(",", "").strip()
        try:
            value = float(text) if text and text.replace(".", "", 1).lstrip("+-").isdigit() else None
        except ValueError:
            value = None
        if value is not None:
            by_day.setdefault(r["start_time"].date(), []).append(value)
    got = {r["date"]: r for r in trips.trip_duration_percentiles_job(spark, sf001).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row["trips"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks, (day, name)
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


def test_reports_of_missing_targets_and_damaged_gzip_files(spark):
    # Made-up landing files: one manifest names a missing file, one archive ends too early.
    lines = gzip.compress(b"one\n" * 5_000)
    items = [("s/a.wet.paths.gz", gzip.compress(b"crawl/none.gz\n")), ("s/crawl/b.wet.paths.gz", gzip.compress(b"\ncrawl/text.gz\n")),
             ("s/crawl/text.gz", lines), ("s/crawl/cut.gz", lines[:-9])]
    items.append(("s/crawl/c.wet.paths.gz", gzip.compress(b"crawl/gone.gz\n")))
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in items], "path string, content binary")
    missing = [tuple(r) for r in landing.missing_first_targets(files).where("manifest like 's/crawl/%'").collect()]
    assert missing == [("s/crawl/c.wet.paths.gz", "s/crawl/gone.gz")]
    assert [r.path for r in landing.unreadable_gzip_files(files).collect()] == ["s/crawl/cut.gz"]
