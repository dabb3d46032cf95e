"""Downloads into files, and tables read from what pages list."""

from __future__ import annotations

import gzip
import hashlib

from tablekit.plans.landing import download_manifests
from tablekit.plans.weather import ingest_listed_readings
from tablekit.sinks.download import download_files


def test_files_are_stored_whole_and_failures_reported(spark, tmp_path):
    source, folder = tmp_path / "source", tmp_path / "stored"
    source.mkdir()
    body = bytes(range(256)) * 20_000
    (source / "big.bin").write_bytes(body)
    (source / "empty.gz").write_bytes(b"")
    rows = [(f"file://{source}/{name}", path) for name, path in (
        ("big.bin", "a/b/big.bin"), ("big.bin", "a/b/big.bin"), ("empty.gz", "empty.gz"), ("none", "none"), ("big.bin", "../out"))]
    found = {r.path: r for r in download_files(spark.createDataFrame(rows, "url string, path string"), str(folder)).collect()}
    assert (folder / "a/b/big.bin").read_bytes() == body and (folder / "empty.gz").read_bytes() == b""
    assert (found["a/b/big.bin"].size, found["a/b/big.bin"].sha256) == (len(body), hashlib.sha256(body).hexdigest())
    assert found["none"].error and found["none"].size is None and found["../out"].error
    assert sorted(p.name for p in folder.rglob("*") if p.is_file() and not p.name.endswith(".crc")) == ["big.bin", "empty.gz"]


def test_every_manifest_entry_is_reported(spark, tmp_path):
    # Made-up manifests: entries with blanks around them, one without a file, one named twice.
    (tmp_path / "web/x/crawl").mkdir(parents=True)
    (tmp_path / "web/x/crawl/one.gz").write_bytes(b"not even gzip")
    manifest = gzip.compress(b"crawl/one.gz\r\n\n  crawl/two.gz\t\ncrawl/one.gz")
    files = spark.createDataFrame([("x/crawl/wet.paths.gz", manifest), ("y/crawl/wet.paths.gz", gzip.compress(b""))], "path string, content binary")
    found = download_manifests(files, f"file://{tmp_path}/web/", str(tmp_path / "stored")).orderBy("entry_no").collect()
    assert [(r.entry_no, r.target, r.size, r.error is None) for r in found] == [
        (1, "x/crawl/one.gz", 13, True), (2, "x/crawl/two.gz", None, False), (3, "x/crawl/one.gz", 13, True)]
    assert (tmp_path / "stored/x/crawl/one.gz").read_bytes() == b"not even gzip"


def test_listed_files_give_one_table_whatever_their_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('STATION,DATE,HourlyVisibility\nS1,"2024\n01",\nS1,x, 5 \n')
    (tmp_path / "b.csv").write_text("DATE,STATION\ny,S2\n")
    page = lambda *names: "<table><tr><th>Name</th></tr>" + "".join(f"<tr><td><a>{n}</a>&nbsp;</td></tr>" for n in names) + "</table>"
    pages = [("p/", page("a.csv", "a.csv", "b.csv", "missing.csv")), ("q/", page("b.csv")), ("r/", "<pre>a.csv</pre>")]
    table = spark.createDataFrame(pages, "page_url string, html string")
    rows, report = ingest_listed_readings(table, str(tmp_path / "stored"), f"file://{tmp_path}/")
    found = sorted((r.page_url, r.file_name, r.STATION, r.DATE, r.HourlyVisibility, r.REPORT_TYPE) for r in rows.collect())
    assert found == [("p/", "a.csv", "S1", "2024\n01", None, None), ("p/", "a.csv", "S1", "x", " 5 ", None),
                     ("p/", "b.csv", "S2", "y", None, None), ("q/", "b.csv", "S2", "y", None, None)]
    assert [r.url.rsplit("/", 1)[-1] for r in report.where("error is not null").collect()] == ["missing.csv"]
