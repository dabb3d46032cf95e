"""File readers on bytes built in the test: gzip, ZIP, CSV, HTML and JSON edge cases."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tablekit.sources.binary import gzip_lines, unzip_members, wet_record_stats, zipped_csv_records, zipped_csv_report
from tablekit.sources.files import discover_files
from tablekit.sources.html import first_table_rows
from tablekit.sources.json_docs import (
    document_csv,
    flatten_json_records,
    flatten_record,
    flatten_rejects,
    json_key_profile,
    json_tree_to_csv,
    parse_document,
    scan_json,
)


def files_frame(spark, items):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in items], "path string, content binary")


def test_gzip_lines_members_crlf_and_final_newline(spark):
    two_members = gzip.compress(b"a\r\nb\n") + gzip.compress(b" c \n\nd")
    items = [("x.gz", two_members), ("empty.gz", gzip.compress(b"")), ("bad.gz", b"not gzip")]
    got = sorted(tuple(r) for r in gzip_lines(files_frame(spark, items)).collect())
    assert got == [("x.gz", 1, "a"), ("x.gz", 2, "b"), ("x.gz", 3, " c "), ("x.gz", 4, ""), ("x.gz", 5, "d")]
    head = sorted(tuple(r) for r in gzip_lines(files_frame(spark, items), max_lines=2).collect())
    assert head == [("x.gz", 1, "a"), ("x.gz", 2, "b")]


def test_wet_record_stats(spark):
    # A made-up crawl text file with two records.
    text = (b"WARC/1.0\nWARC-Type: conversion\nContent-Length: 5\n\nhello\n"
            b"WARC/1.0\nContent-Length: 7\n\nworld!!\n")
    r = wet_record_stats(files_frame(spark, [("c.warc.wet.gz", gzip.compress(text))])).first()
    assert (r["records"], r["lines"], r["bytes"], r["conversion_bytes"]) == (2, 9, len(text), 12)


def zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buffer.getvalue()


def test_unzip_members_and_failures(spark):
    archive = zip_bytes([("a.csv", b"x,y\n1,2\n"), ("__MACOSX/._a.csv", b"junk"), ("dir/", b""), ("e.txt", b"")])
    items = [("ok.zip", archive), ("bad.zip", b"PK but not really")]
    got = sorted((r["archive"], r["member"], r["size"], r["crc32"], r["error"] is None)
                 for r in unzip_members(files_frame(spark, items)).collect())
    assert ("bad.zip", None, None, None, False) in got
    assert ("ok.zip", "a.csv", 8, zlib.crc32(b"x,y\n1,2\n"), True) in got
    assert ("ok.zip", "e.txt", 0, 0, True) in got
    assert not any(m == "dir/" for _, m, *_ in got)


def test_zipped_csv_binds_by_header_and_keeps_quoted_newlines(spark):
    # Made-up trip export: reordered columns, a quoted newline and doubled quotes.
    csv_text = 'b,a\n"x, ""y""\nz",1\n,2\n'
    items = [("t.zip", zip_bytes([("t.csv", csv_text), ("__MACOSX/t.csv", "b,a\nq,9\n")])),
             ("none.zip", zip_bytes([("r.txt", "hi")])), ("empty.zip", zip_bytes([("e.csv", "")]))]
    rows = zipped_csv_records(files_frame(spark, items), ["a", "b", "c"]).collect()
    assert sorted((r["a"], r["b"], r["c"]) for r in rows) == [("1", 'x, "y"\nz', None), ("2", None, None)]
    report = {r["archive"]: r["error"] for r in zipped_csv_report(files_frame(spark, items)).collect()}
    assert report["t.zip"] is None and report["none.zip"] and report["empty.zip"]


def test_first_table_rows():
    # A made-up listing page with separators, entities, links and a second table.
    html = """<html><table><tr><th>&nbsp;</th><th><a href='?'>Name</a></th><th>Size</th></tr>
    <tr><th colspan=3><hr></th></tr>
    <tr><td>&nbsp;</td><td><a href='a%20b.csv'>a&amp;b.csv</a></td><td align=right> 1.0M </td></tr>
    <tr><td></td><td>c.csv<td>2K</tr></table><table><tr><th>Name</th></tr><tr><td>no</td></tr></table>"""
    assert first_table_rows(html) == [{"Name": "a&b.csv", "Size": "1.0M"}, {"Name": "c.csv", "Size": "2K"}]
    assert first_table_rows("<pre>no table</pre>") == []


def test_flatten_record_cases():
    def flat(doc):
        pairs, collision = flatten_record(json.loads(json.dumps(doc)))
        return {"_".join(map(str, p)): v for p, v in pairs}, collision

    assert flat({"a": {"b": {"c": "1"}}})[0] == {"a_b_c": "1"}
    assert flat({"a": [{"x": 1}, {"x": 2, "y": 3}]})[0] == {"a_0_x": "1", "a_1_x": "2", "a_1_y": "3"}
    assert flat({"a": [], "b": {}, "c": None})[0] == {"c": None}
    assert flat({"a_b": 1, "a": {"b": 2}})[1] == "a_b"


def test_document_csv_follows_export_rules():
    header, rows = document_csv(b'[{"a": [-7, 5.25], "t": [true, null, "s"], "n": [[1, 2], [3]]}, {"b": "q"}]')
    assert header == ["a", "t", "n", "b"]
    assert rows == [["-7,5.25", "True,None,s", "[1, 2],[3]", None], [None, None, None, "q"]]
    header, rows = document_csv(b'{"a_b": 1, "a": {"b": 2}, "e": [], "o": {}}')
    assert header == ["a_b"] and rows == [["2"]]


def test_json_table_flatten_union_and_rejects(spark):
    docs = [
        ("j/1.json", b'{"name": "p", "geo": {"type": "Point", "c": [-87, 41.50]}, "f": [{"x": 1}]}'),
        ("j/2.json", b'[{"name": "q", "f": [{"x": 2}, {"y": 3}], "tags": [true, null, "s", [1, 2]]}, {}]'),
        ("j/3.json", b'{"geo": {"type": "P"}, "geo_type": "clash"}'),
        ("j/4.json", b'{"name": "trunc'),
        ("j/5.json", b""),
    ]
    files = files_frame(spark, docs)
    out = flatten_json_records(files)
    assert out.columns == ["path", "record_no", "name", "geo_type", "geo_c", "f_0_x", "f_0_y", "f_1_x", "f_1_y", "tags"]
    rows = {(r["path"], r["record_no"]): r for r in out.collect()}
    assert len(rows) == 3
    assert rows[("j/1.json", 0)]["geo_c"] == "-87,41.50"
    assert rows[("j/2.json", 0)]["tags"] == "true,None,s,[1,2]"
    assert rows[("j/2.json", 0)]["f_1_y"] == "3"
    rejects = [tuple(r) for r in flatten_rejects(files).collect()]
    assert rejects == [("j/3.json", 0, "geo_type")]
    records = {(r["path"], r["record_no"]): r for r in scan_json(files).collect()}
    assert set(records) == {("j/1.json", 0), ("j/2.json", 0), ("j/2.json", 1), ("j/3.json", 0)}
    profile = {r["key_name"]: (r["files"], r["records"], r["null_records"], list(r["kinds"]))
               for r in json_key_profile(files).collect()}
    assert profile["tags"] == (1, 1, 0, ["array"])
    assert profile["geo"] == (2, 2, 0, ["object"])


def test_same_flat_name_from_different_records_is_one_column(spark):
    docs = [("a.json", b'{"geo": {"type": "P"}}'), ("b.json", b'{"geo": {}, "geo_type": "Q"}')]
    out = flatten_json_records(files_frame(spark, docs))
    assert out.columns == ["path", "record_no", "geo_type"]
    assert sorted(r["geo_type"] for r in out.collect()) == ["P", "Q"]


_json_leaf = st.one_of(st.none(), st.booleans(), st.integers(-1000, 1000), st.text("abc_", max_size=3))
_json_value = st.recursive(
    _json_leaf,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from("abxy_"), inner, max_size=3)),
    max_leaves=8,
)
_document = st.one_of(
    st.dictionaries(st.sampled_from(["a", "b", "a_b", "c"]), _json_value, max_size=4),
    st.lists(st.dictionaries(st.sampled_from(["a", "b", "a_b"]), _json_value, max_size=3), max_size=3),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(_document, min_size=1, max_size=4))
def test_flattening_keeps_every_record(spark, documents):
    """Flattened rows plus refused records equal the records read, and values land in their columns."""
    items = [(f"d/{i}.json", json.dumps(doc).encode()) for i, doc in enumerate(documents)]
    files = files_frame(spark, items)
    flat = flatten_json_records(files)
    rejected = flatten_rejects(files).count()
    records = sum(len(d) if isinstance(d, list) else 1 for d in documents)
    rows = flat.collect()
    assert len(rows) + rejected == records
    by_key = {(r["path"], r["record_no"]): r for r in rows}
    for i, doc in enumerate(documents):
        for j, record in enumerate(doc if isinstance(doc, list) else [doc]):
            pairs, collision = flatten_record(parse_document(json.dumps(record)))
            if collision is not None:
                continue
            row = by_key[(f"d/{i}.json", j)]
            for path, value in pairs:
                assert row["_".join(map(str, path))] == value


def test_discover_files_keeps_hidden_and_empty_files(spark, tmp_path):
    from tablekit.sources.files import discover_files, read_file_bytes

    (tmp_path / "json" / "a" / "b").mkdir(parents=True)
    (tmp_path / "json" / "top.json").write_text("{}")
    (tmp_path / "json" / "a" / "_hidden.json").write_text('{"x": 1}')
    (tmp_path / "json" / "a" / "b" / ".dot.json").write_text("[]")
    (tmp_path / "json" / "a" / "b" / "empty.json").write_text("")
    (tmp_path / "json" / "a" / "decoy.csv").write_text("a,b\n")
    (tmp_path / "json" / "a" / "upper.JSON").write_text("{}")
    found = discover_files(spark, str(tmp_path), "*.json")
    got = sorted((r["relative"], r["size"]) for r in found.collect())
    assert got == [("json/a/_hidden.json", 8), ("json/a/b/.dot.json", 2), ("json/a/b/empty.json", 0), ("json/top.json", 2)]
    contents = {r["relative"]: bytes(r["content"]) for r in read_file_bytes(found).collect()}
    assert contents["json/a/_hidden.json"] == b'{"x": 1}' and contents["json/a/b/empty.json"] == b""


def test_zipped_csv_reads_long_fields_and_skips_blank_lines(spark):
    import io
    import zipfile

    from tablekit.sources.binary import zipped_csv_records

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr("a.csv", "id,name\n1," + "x" * 200_000 + "\n\n2,b\n")
    files = spark.createDataFrame([("a.zip", buffer.getvalue())], "path string, content binary")
    assert [(r.id, len(r.name)) for r in zipped_csv_records(files, ["id", "name"]).collect()] == [("1", 200_000), ("2", 1)]


def test_encrypted_member_is_reported(spark):
    import io
    import zipfile

    from tablekit.sources.binary import unzip_members

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr("a.txt", "text")
    # Made up for the test: the flag says that the member is encrypted.
    content = bytearray(buffer.getvalue())
    content[6] |= 1
    content[content.index(b"PK\x01\x02") + 8] |= 1
    row = unzip_members(spark.createDataFrame([("a.zip", bytes(content))], "path string, content binary")).first()
    assert row.member == "a.txt" and "unreadable member" in row.error


def test_final_carriage_return_without_line_feed_stays():
    import gzip

    from tablekit.sources.binary import iter_gzip_lines

    assert list(iter_gzip_lines(gzip.compress(b"a\r\nb\r"))) == ["a", "b\r"]


def test_flattened_json_keeps_null_keys_array_widths_and_number_text(spark):
    from tablekit.sources.json_docs import flatten_json_records, flatten_rejects, invalid_documents

    # Made-up documents, one of them invalid and one with names that collide.
    docs = ['{"n": null, "f": [{"x": 1}, {}], "g": [[1.50]]}', '{"a_b": null, "a": {"b": 1}}', '{"x": NaN}']
    files = spark.createDataFrame([(f"{i}.json", d.encode()) for i, d in enumerate(docs)], "path string, content binary")
    row = flatten_json_records(files).first().asDict()
    assert row == {"path": "0.json", "record_no": 0, "n": None, "f_0_x": "1", "f_1_x": None, "g": "[1.50]"}
    assert [r.colliding_name for r in flatten_rejects(files).collect()] == ["a_b"]
    assert [r.path for r in invalid_documents(files).collect()] == ["2.json"]


def test_arrays_of_empty_objects_count_towards_the_width(spark):
    # Made-up documents; the longest array holds no field at all.
    docs = ['{"f": [{"x": 1}], "h": [{}]}', '{"f": [{}, {}, {}], "g": 2}']
    files = spark.createDataFrame([(f"{i}.json", d.encode()) for i, d in enumerate(docs)], "path string, content binary")
    assert flatten_json_records(files).columns == ["path", "record_no", "f_0_x", "f_1_x", "f_2_x", "g"]


def test_listing_finds_files_at_any_depth(spark, tmp_path):
    names = ["a.json", "_b.json", "x/.c.json", "x/y/z/d.json", "x/y/e.csv", "x/y/F.JSON"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}" if name == "a.json" else "")
    (tmp_path / "empty").mkdir()
    for root in (f"{tmp_path}", f"file:{tmp_path}/", f"file://{tmp_path}"):
        found = {r.relative: r for r in discover_files(spark, root).collect()}
        assert sorted(found) == ["_b.json", "a.json", "x/.c.json", "x/y/z/d.json"]
        assert (found["a.json"].size, found["_b.json"].size) == (2, 0)
        assert found["a.json"].path.endswith(f"{tmp_path}/a.json") and found["a.json"].modified.year > 2000
    assert discover_files(spark, f"{tmp_path}/absent").count() == 0


def test_csv_tree_is_written_once_and_leaves_nothing_else(spark, tmp_path):
    # Made-up documents, one of them empty.
    rows = [("a.json", "a.json", b'[{"x": 1}, {"y": {"z": null}}]'), ("d/b.json", "d/b.json", b"")]
    files = spark.createDataFrame(rows, "path string, relative string, content binary")
    report = json_tree_to_csv(files, f"{tmp_path}/csv")
    written = (tmp_path / "csv/a.csv").stat().st_mtime_ns
    assert sorted((r.csv_path, r.header, r.rows) for r in report.collect()) == [("a.csv", "x,y_z", 2), ("d/b.csv", None, None)]
    assert report.where("error is not null").count() == 1
    assert (tmp_path / "csv/a.csv").stat().st_mtime_ns == written
    assert (tmp_path / "csv/a.csv").read_text() == "x,y_z\n1,\n,\n"
    assert [p.name for p in tmp_path.iterdir()] == ["csv"] and not list(tmp_path.rglob("b.csv"))
