"""Landing archive members: exact bytes, no partial files, failures reported, reruns replace."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from tablekit.sinks.landing import land_archives, landed_files, safe_member_path


def zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buffer.getvalue()


def fetched_frame(spark, rows):
    schema = "url string, file_name string, ok boolean, size bigint, error string, content binary"
    return spark.createDataFrame(
        [(u, u.rsplit("/", 1)[-1], ok, None if c is None else len(c), e, None if c is None else bytearray(c))
         for u, ok, e, c in rows],
        schema,
    )


def test_members_land_with_their_exact_bytes(spark):
    # Made-up archives: nested member names, an empty member, a path that tries to leave its folder.
    good = zip_bytes([("a.csv", b"x,y\n1,2\n"), ("__MACOSX/._a.csv", b"\x00\x01"), ("d/e.txt", b""),
                      ("../escape.txt", b"no")])
    rows = [("file:///in/A.zip", True, None, good), ("file:///in/B.zip", True, None, b"not a zip"),
            ("file:///in/C.zip", False, "URLError: missing", None)]
    landed = tempfile.mkdtemp(prefix="tk-landed-") + "/landed"
    report = {(r["file_name"], r["member"]): r for r in land_archives(fetched_frame(spark, rows), landed).collect()}
    assert report[("A.zip", "a.csv")]["is_csv"] is True
    assert report[("A.zip", "__MACOSX/._a.csv")]["is_csv"] is False
    assert report[("B.zip", None)]["error"] and report[("C.zip", None)]["error"]
    assert any(r["error"] and "unsafe" in r["error"] for r in report.values())
    with open(f"{landed}/A.zip/a.csv", "rb") as fh:
        assert fh.read() == b"x,y\n1,2\n"
    assert os.path.getsize(f"{landed}/A.zip/d/e.txt") == 0
    files = sorted(tuple(r) for r in landed_files(spark, landed).collect())
    assert files == [("A.zip", "__MACOSX/._a.csv", 2), ("A.zip", "a.csv", 8), ("A.zip", "d/e.txt", 0)]
    land_archives(fetched_frame(spark, rows), landed)
    assert sorted(tuple(r) for r in landed_files(spark, landed).collect()) == files


def test_safe_member_path():
    assert safe_member_path("a/b.csv") == "a/b.csv"
    assert safe_member_path("./a//b.csv") == "a/b.csv"
    assert safe_member_path("../x") is None and safe_member_path("/etc/x") is None and safe_member_path("") is None
