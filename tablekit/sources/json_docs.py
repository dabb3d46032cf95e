"""Whole-file JSON documents: records, key profiles, flattening and per-file CSV.

Documents are parsed on the executors with the standard ``json`` module,
keeping every number's text exactly as written (``-87`` stays ``-87``), so no
schema inference pass and no type widening are needed. The per-document work
is a small helper; columns sets, profiles and unions are Spark aggregates.
"""

from __future__ import annotations

import csv
import io
import json
import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import materialize
from tablekit.sinks.files import remove_own

# The scalar fields read from each record, and the nested point field.
RECORD_FIELDS = ["name", "id", "nametype", "recclass", "mass", "fall", "year", "reclat", "reclong"]
RECORDS_SCHEMA = (
    "path string, record_no int, "
    + ", ".join(f"{f} string" for f in RECORD_FIELDS)
    + ", geolocation struct<type: string, coordinates: array<string>>"
)


class _Text(str):
    """A JSON number kept as its original text."""


class _Index(int):
    """An element's place in an array, with the last place of that array."""

    def __new__(cls, place: int, last: int):
        index = super().__new__(cls, place)
        index.last = last
        return index


def _refused(constant: str):
    raise ValueError(f"{constant} is not valid JSON")


def parse_document(text: str):
    """Parse JSON keeping numbers as their source text; raises ValueError when invalid."""
    return json.loads(text, parse_int=_Text, parse_float=_Text, parse_constant=_refused)


def document_records(content: bytes) -> list:
    """The records of a document: an object is one record, a top-level array one per element."""
    text = bytes(content).decode("utf-8")
    if not text.strip():
        raise ValueError("empty document")
    doc = parse_document(text)
    return doc if isinstance(doc, list) else [doc]


def json_text(value) -> str | None:
    """A value as JSON text: strings unquoted, numbers as written, null as None."""
    if value is None:
        return None
    if isinstance(value, _Text):
        return str(value)
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return _inner_text(value)


def _inner_text(value) -> str:
    """JSON text with numbers as written."""
    if isinstance(value, _Text):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(_inner_text, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{_inner_text(k)}:{_inner_text(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def _kind(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, _Text):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


# --- records -----------------------------------------------------------------

def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ["path", "record_no", *RECORD_FIELDS, "geolocation"]}
        for path, content in zip(batch["path"], batch["content"]):
            try:
                records = document_records(content)
            except (ValueError, UnicodeDecodeError):
                continue
            for i, record in enumerate(records):
                if not isinstance(record, dict):
                    record = {}
                out["path"].append(path)
                out["record_no"].append(i)
                for f in RECORD_FIELDS:
                    out[f].append(json_text(record.get(f)))
                geo = record.get("geolocation")
                if isinstance(geo, dict):
                    coords = geo.get("coordinates")
                    coords = [json_text(c) for c in coords] if isinstance(coords, list) else None
                    out["geolocation"].append({"type": json_text(geo.get("type")), "coordinates": coords})
                else:
                    out["geolocation"].append(None)
        if any(out.values()):
            yield pd.DataFrame(out)


def scan_json(files: DataFrame) -> DataFrame:
    """Records of whole-file JSON documents with the known fields as text."""
    return files.select("path", "content").mapInPandas(_records, RECORDS_SCHEMA)


def _invalid(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        paths, errors = [], []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                document_records(content)
            except (ValueError, UnicodeDecodeError) as exc:
                paths.append(path)
                errors.append(f"{type(exc).__name__}: {exc}")
        if paths:
            yield pd.DataFrame({"path": paths, "error": errors})


def invalid_documents(files: DataFrame) -> DataFrame:
    """Files that are empty or not valid JSON, with the reason."""
    return files.select("path", "content").mapInPandas(_invalid, "path string, error string")


# --- key profile -------------------------------------------------------------

def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out: dict[str, list] = {"path": [], "record_no": [], "key_name": [], "kind": []}
        for path, content in zip(batch["path"], batch["content"]):
            try:
                records = document_records(content)
            except (ValueError, UnicodeDecodeError):
                continue
            for i, record in enumerate(records):
                if not isinstance(record, dict):
                    continue
                for key, value in record.items():
                    out["path"].append(path)
                    out["record_no"].append(i)
                    out["key_name"].append(key)
                    out["kind"].append(_kind(value))
        if any(out.values()):
            yield pd.DataFrame(out)


def json_key_profile(files: DataFrame) -> DataFrame:
    """Per top-level key: files and records holding it, null records and value kinds."""
    keys = files.select("path", "content").mapInPandas(
        _keys, "path string, record_no int, key_name string, kind string"
    )
    return keys.groupBy("key_name").agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind").isNull()).alias("null_records"),
        F.sort_array(F.collect_set("kind")).alias("kinds"),
    )


# --- flattening for one table ------------------------------------------------

def flatten_record(record: dict) -> tuple[list[tuple[tuple, str | None]], str | None]:
    """Flatten one record into ``(path, value)`` pairs; also the colliding name, if any.

    A path is a tuple of keys and element indexes. Objects recurse; an array
    whose elements are all objects recurses with the index; any other array
    becomes its elements' JSON text joined by ``,`` (null as ``None``). A null
    gives a pair without a value; empty arrays and objects give no pair.
    """
    pairs: list[tuple[tuple, str | None]] = []

    def walk(prefix: tuple, value) -> None:
        if isinstance(value, dict):
            for k, v in value.items():
                walk(prefix + (k,), v)
        elif isinstance(value, list):
            if not value:
                return
            if all(isinstance(v, dict) for v in value):
                for i, v in enumerate(value):
                    walk(prefix + (_Index(i, len(value) - 1),), v)
            else:
                pairs.append((prefix, ",".join("None" if v is None else json_text(v) for v in value)))
        else:
            pairs.append((prefix, json_text(value)))

    walk((), record)
    seen: set[str] = set()
    for path, _ in pairs:
        name = flat_name(path)
        if name in seen:
            return pairs, name
        seen.add(name)
    return pairs, None


def flat_name(path: tuple) -> str:
    return "_".join(str(p) for p in path)


def _template(path: tuple) -> str:
    return json.dumps(["*" if isinstance(p, int) else p for p in path])


def object_arrays(value, path: tuple = ()) -> Iterator[tuple]:
    """The place of every array of objects in a record, each ending in an index that knows its length."""
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from object_arrays(inner, path + (key,))
    elif isinstance(value, list) and value and all(isinstance(v, dict) for v in value):
        yield path + (_Index(0, len(value) - 1),)
        for i, inner in enumerate(value):
            yield from object_arrays(inner, path + (_Index(i, len(value) - 1),))


def _shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out: dict[str, list] = {"template": [], "slot": [], "index": [], "path": [], "record_no": [], "pos": []}
        for path, content in zip(batch["path"], batch["content"]):
            try:
                records = document_records(content)
            except (ValueError, UnicodeDecodeError):
                continue
            for r, record in enumerate(records):
                if not isinstance(record, dict):
                    continue
                pairs, collision = flatten_record(record)
                if collision is not None:
                    continue
                places = [p for p, _ in pairs] + list(object_arrays(record))
                for pos, p in enumerate(places):
                    indexes = [x.last for x in p if isinstance(x, int)] or [-1]
                    for slot, index in enumerate(indexes):
                        out["template"].append(_template(p))
                        out["slot"].append(slot)
                        out["index"].append(index)
                        out["path"].append(path)
                        out["record_no"].append(r)
                        out["pos"].append(pos)
        if any(out.values()):
            yield pd.DataFrame(out)


def flattened_columns(files: DataFrame) -> list[str]:
    """The flattened column names of all valid records, in first-seen order.

    Computed by one aggregate over the documents: each path template's first
    position (by file path, record and key order) and the largest index of
    each array slot. Only that small summary reaches the driver. An array of
    objects gives ``key_i_field`` for every index below its largest length and
    every field seen in any element.
    """
    shapes = files.select("path", "content").mapInPandas(
        _shapes, "template string, slot int, index int, path string, record_no int, pos int"
    )
    summary = shapes.groupBy("template", "slot").agg(
        F.max("index").alias("max_index"),
        F.min(F.struct("path", "record_no", "pos")).alias("first"),
    ).collect()
    firsts: dict[str, tuple] = {}
    widths: dict[str, dict[int, int]] = {}

    def group_key(template: str) -> str:
        parts = json.loads(template)
        if "*" in parts:
            return json.dumps(["array", parts[: parts.index("*")]])
        return json.dumps(["plain", parts])

    # The last index of each outer array, also of arrays whose objects are all empty.
    last_index: dict[str, int] = {}
    for row in summary:
        if json.loads(row["template"])[-1] == "*":
            if row["slot"] == 0:
                key = group_key(row["template"])
                last_index[key] = max(last_index.get(key, 0), row["max_index"])
            continue
        first = (row["first"]["path"], row["first"]["record_no"], row["first"]["pos"])
        firsts[row["template"]] = min(firsts.get(row["template"], first), first)
        widths.setdefault(row["template"], {})[row["slot"]] = row["max_index"]

    groups: dict[str, list[str]] = {}
    for template in sorted(firsts, key=lambda t: firsts[t]):
        groups.setdefault(group_key(template), []).append(template)
    group_order = sorted(groups, key=lambda g: min(firsts[t] for t in groups[g]))

    columns: list[str] = []
    for g in group_order:
        templates = groups[g]
        if "*" not in json.loads(templates[0]):
            for t in templates:
                name = flat_name(tuple(json.loads(t)))
                if name not in columns:
                    columns.append(name)
            continue
        for i in range(last_index[g] + 1):
            for t in templates:
                parts = json.loads(t)
                filled = []
                slot = 0
                for p in parts:
                    if p == "*":
                        filled.append(i if slot == 0 else 0)
                        slot += 1
                    else:
                        filled.append(p)
                if slot > 1:
                    for extra in _nested_indexes(widths[t]):
                        expanded = list(filled)
                        k = 0
                        for j, p in enumerate(parts):
                            if p == "*":
                                if k > 0:
                                    expanded[j] = extra[k - 1]
                                k += 1
                        name = flat_name(tuple(expanded))
                        if name not in columns:
                            columns.append(name)
                else:
                    name = flat_name(tuple(filled))
                    if name not in columns:
                        columns.append(name)
    return columns


def _nested_indexes(width: dict[int, int]) -> list[tuple[int, ...]]:
    ranges = [range(width[s] + 1) for s in sorted(width) if s > 0]
    combos: list[tuple[int, ...]] = [()]
    for r in ranges:
        combos = [c + (i,) for c in combos for i in r]
    return combos


def _flat_rows(batches: Iterator[pd.DataFrame], columns: list[str], rejects: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if rejects:
            out: dict[str, list] = {"path": [], "record_no": [], "colliding_name": []}
        else:
            out = {k: [] for k in ["path", "record_no", *columns]}
        for path, content in zip(batch["path"], batch["content"]):
            try:
                records = document_records(content)
            except (ValueError, UnicodeDecodeError):
                continue
            for r, record in enumerate(records):
                if not isinstance(record, dict):
                    record = {}
                pairs, collision = flatten_record(record)
                if rejects:
                    if collision is not None:
                        out["path"].append(path)
                        out["record_no"].append(r)
                        out["colliding_name"].append(collision)
                    continue
                if collision is not None:
                    continue
                values = {flat_name(p): v for p, v in pairs}
                out["path"].append(path)
                out["record_no"].append(r)
                for c in columns:
                    out[c].append(values.get(c))
        if any(out.values()):
            yield pd.DataFrame(out)


def flatten_json_records(files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """All records flattened into one table: ``path, record_no`` then one column per field.

    The column set is the union over all records (see
    :func:`flattened_columns`); a record whose own key collides with another
    key's flattened name is left out here and listed by
    :func:`flatten_rejects`.
    """
    columns = flattened_columns(files) if columns is None else columns
    schema = "path string, record_no int" + "".join(f", `{c}` string" for c in columns)
    return files.select("path", "content").mapInPandas(lambda it: _flat_rows(it, columns, False), schema)


def flatten_rejects(files: DataFrame) -> DataFrame:
    """Records refused by :func:`flatten_json_records`, with the colliding flattened name."""
    schema = "path string, record_no int, colliding_name string"
    return files.select("path", "content").mapInPandas(lambda it: _flat_rows(it, [], True), schema)


# --- one CSV file per document -------------------------------------------------

def _python_text(value) -> str:
    if value is None:
        return "None"
    if isinstance(value, bool):
        return "True" if value else "False"
    if isinstance(value, _Text):
        return str(json.loads(str(value)))
    if isinstance(value, list):
        return "[" + ", ".join(_python_repr(v) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + ", ".join(f"{k!r}: {_python_repr(v)}" for k, v in value.items()) + "}"
    return str(value)


def _python_repr(value) -> str:
    if isinstance(value, str) and not isinstance(value, _Text):
        return repr(value)
    return _python_text(value)


def flatten_document_record(record: dict) -> dict[str, str | None]:
    """Flatten one record the way the per-file CSV export does.

    Nested keys join with ``_``; an array of objects
    gives ``key_i_field``; any other array becomes its elements' text joined
    by ``,`` (``None``, ``True``/``False``, inner arrays as ``[1, 2]``); empty
    arrays and objects give no column; when two keys flatten to one name the
    later value wins (the column keeps its first position).
    """
    out: dict[str, str | None] = {}

    def walk(prefix: str, value) -> None:
        if isinstance(value, dict):
            for k, v in value.items():
                walk(f"{prefix}_{k}" if prefix else k, v)
        elif isinstance(value, list):
            if not value:
                return
            if all(isinstance(v, dict) for v in value):
                for i, v in enumerate(value):
                    walk(f"{prefix}_{i}", v)
            else:
                out[prefix] = ",".join(_python_text(v) for v in value)
        else:
            out[prefix] = None if value is None else _python_text(value)

    walk("", record)
    return out


def document_csv(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of the flattened CSV for one JSON document (raises when invalid)."""
    records = document_records(content)
    header: list[str] = []
    rows = []
    for record in records:
        flat = flatten_document_record(record if isinstance(record, dict) else {})
        for k in flat:
            if k not in header:
                header.append(k)
        rows.append(flat)
    return header, [[r.get(h) for h in header] for r in rows]


def _convert(batches: Iterator[pd.DataFrame], out_root: str, staging: str) -> Iterator[pd.DataFrame]:
    from tablekit.sinks.landing import _filesystem

    fs, root = _filesystem(out_root)
    _, unfinished = _filesystem(staging)
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ("source_path", "csv_path", "header", "rows", "error")}
        contents = batch["content"] if "content" in batch else [None] * len(batch)
        for path, rel, content in zip(batch["path"], batch["relative"], contents):
            csv_rel = rel[: -len(".json")] + ".csv" if rel.endswith(".json") else rel + ".csv"
            try:
                if content is None:
                    src_fs, src = _filesystem(path)
                    with src_fs.open_input_stream(src, compression=None) as stream:
                        content = stream.read()
                header, rows = document_csv(content)
            except (ValueError, UnicodeDecodeError) as exc:
                for k, v in zip(out, (rel, csv_rel, None, None, f"{type(exc).__name__}: {exc}")):
                    out[k].append(v)
                continue
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator="\n")
            writer.writerow(header)
            writer.writerows([["" if v is None else v for v in r] for r in rows])
            target = posixpath.join(root, csv_rel)
            temp = posixpath.join(unfinished, uuid.uuid4().hex)
            fs.create_dir(unfinished, recursive=True)
            fs.create_dir(posixpath.dirname(target), recursive=True)
            with fs.open_output_stream(temp, compression=None) as stream:
                stream.write(buffer.getvalue().encode("utf-8"))
            fs.move(temp, target)
            header_line = buffer.getvalue().split("\n", 1)[0] if header else ""
            for k, v in zip(out, (rel, csv_rel, header_line, len(rows), None)):
                out[k].append(v)
        if any(out.values()):
            yield pd.DataFrame(out)


def json_tree_to_csv(files: DataFrame, out_root: str) -> DataFrame:
    """Write one flattened CSV per JSON file under ``out_root``, mirroring ``relative`` paths.

    ``files`` has ``path``, ``relative`` (the path below the tree's root) and,
    optionally, ``content``; without it each task reads its files itself, so
    the bytes never cross a shuffle. Each file is converted by one task, written
    to a folder of this run beside ``out_root`` and moved onto its final name, so a
    rerun replaces a file instead of appending, and a task that is killed leaves no
    part of a file in the tree. All files are written by this call, once, however
    often its result is read. Returns ``(source_path, csv_path, header, rows,
    error)``; empty or invalid files get an error and no CSV.
    """
    schema = "source_path string, csv_path string, header string, rows bigint, error string"
    cols = ["path", "relative"] + (["content"] if "content" in files.columns else [])
    staging = f"{out_root.rstrip('/')}.staging-{uuid.uuid4().hex}"
    report = materialize(files.select(*cols).mapInPandas(lambda it: _convert(it, out_root, staging), schema))
    remove_own(files.sparkSession, staging)
    return report
