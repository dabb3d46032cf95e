"""Key, type, check and reference rules for text-file loads.

Parquet tables do not enforce keys or checks, so the rules of a typed table
are stated once as a :class:`TableSpec` and evaluated with DataFrames before
anything is written. Every check is a projection or an aggregate that joins
back on the key; none collects rows to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions import parse_slash_date, strict_int, trimmed_or_null
from tablekit.operators import bounded_broadcast, with_columns_once


@dataclass(frozen=True)
class ColumnSpec:
    """One typed column: ``int``, ``date`` or ``text`` with an optional length limit."""

    name: str
    type: str = "text"
    max_length: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` must exist in ``parent``'s key column."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    """A target table: its columns, key, row checks and references."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: str
    checks: tuple[tuple[str, str], ...] = ()
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        """Spark DDL schema of the typed table."""
        kinds = {"int": "INT", "date": "DATE", "text": "STRING"}
        return ", ".join(f"{c.name} {kinds[c.type]}" for c in self.columns)


# The three tables of the retail load, with the declared types, lengths, key,
# check and references of the target schema.
PRODUCTS = TableSpec(
    "products",
    (
        ColumnSpec("product_id", "int"),
        ColumnSpec("product_code", "int"),
        ColumnSpec("product_description", "text"),
    ),
    key="product_id",
)
CUSTOMERS = TableSpec(
    "customers",
    (
        ColumnSpec("customer_id", "int"),
        ColumnSpec("first_name", "text", 50),
        ColumnSpec("last_name", "text", 50),
        ColumnSpec("address_1", "text", 255),
        ColumnSpec("address_2", "text", 255, required=False),
        ColumnSpec("city", "text", 100),
        ColumnSpec("state", "text", 50),
        ColumnSpec("zip_code", "text", 10),
        ColumnSpec("join_date", "date"),
    ),
    key="customer_id",
)
TRANSACTIONS = TableSpec(
    "transactions",
    (
        ColumnSpec("transaction_id", "text", 50),
        ColumnSpec("transaction_date", "date"),
        ColumnSpec("product_id", "int"),
        ColumnSpec("product_code", "int"),
        ColumnSpec("product_description", "text", 255),
        ColumnSpec("quantity", "int"),
        ColumnSpec("account_id", "int"),
    ),
    key="transaction_id",
    checks=(("quantity_positive", "quantity > 0"),),
    references=(
        Reference("product_id", "products", "product_id"),
        Reference("account_id", "customers", "customer_id"),
    ),
)
RETAIL_TABLES = (PRODUCTS, CUSTOMERS, TRANSACTIONS)


def trim_all(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim every (or the given) text column; empty text becomes null."""
    columns = list(columns or df.columns)
    trimmed = with_columns_once(df, {c: trimmed_or_null(c) for c in columns})
    return trimmed.select(*df.columns)


def typed_value(spec: ColumnSpec, c: Column) -> Column:
    """The typed value of trimmed text under ``spec`` (null when it does not convert)."""
    if spec.type == "int":
        return strict_int(c)
    if spec.type == "date":
        return parse_slash_date(c)
    return c


def type_problem(spec: ColumnSpec, c: Column) -> Column:
    """The rule a non-null trimmed value breaks (``int``, ``date`` or ``length``), else null."""
    if spec.type in ("int", "date"):
        return F.when(c.isNotNull() & typed_value(spec, c).isNull(), F.lit(spec.type))
    if spec.max_length is not None:
        return F.when(F.length(c) > spec.max_length, F.lit("length"))
    return F.lit(None).cast("string")


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trimmed text converted to the table's column types, in the table's column order."""
    return df.select(*[typed_value(c, F.col(c.name)).alias(c.name) for c in spec.columns])


def key_problems(trimmed: DataFrame, key: str, table_name: str) -> DataFrame:
    """Null and repeated keys: ``(table_name, key_value, problem, rows)``.

    Counted with one aggregate per key; keys held once are dropped.
    """
    counts = trimmed.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    problem = F.when(F.col("key_value").isNull(), "null").when(F.col("rows") > 1, "duplicate")
    return counts.select(
        F.lit(table_name).alias("table_name"), "key_value", problem.alias("problem"), "rows"
    ).where(F.col("problem").isNotNull())


def missing_counts(trimmed: DataFrame, spec: TableSpec) -> DataFrame:
    """Null or empty values of each required column, zero counts included."""
    required = [c.name for c in spec.columns if c.required]
    totals = trimmed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    rows = [
        F.struct(F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("bigint").alias("missing_rows"))
        for c in required
    ]
    return totals.select(F.inline(F.array(*rows)))


def type_violations(trimmed: DataFrame, spec: TableSpec) -> DataFrame:
    """Values that do not fit their column type or length, counted per distinct value."""
    judged = with_columns_once(trimmed, {f"_rule_{c.name}": type_problem(c, F.col(c.name)) for c in spec.columns})
    found = F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).alias("bad_value"),
                 F.col(f"_rule_{c.name}").alias("rule"))
        for c in spec.columns
    ])
    bad = judged.select(F.explode(F.filter(found, lambda s: s["rule"].isNotNull())).alias("v"))
    return bad.groupBy("v.column_name", "v.bad_value", "v.rule").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit(spec.name).alias("table_name"), "column_name", "bad_value", "rule", "rows")


def _on_typed(expression: str, names: Sequence[str]) -> Column:
    """A check expression evaluated over the typed values of the row."""
    pattern = r"\b(" + "|".join(re.escape(n) for n in names) + r")\b"
    return F.expr(re.sub(pattern, lambda m: "_t_" + m.group(1), expression))


def broken_rules(
    trimmed: DataFrame,
    spec: TableSpec,
    stored_keys: DataFrame | None = None,
    parent_keys: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """``trimmed`` plus ``_broken``: every rule of ``spec`` that the row breaks, with its column.

    Rules are ``key_null``, ``key_duplicate`` (in the batch), ``key_stored``
    (in ``stored_keys``), ``required``, ``int``, ``date``, ``length``,
    ``check`` (a null result passes, as in SQL) and ``reference`` (to a key in
    ``parent_keys``, where the parent is given). Repeated and stored keys come
    from aggregates joined back on the key, so no key is gathered into one task.
    """
    key, names = spec.key, [c.name for c in spec.columns]
    df = with_columns_once(trimmed, {f"_t_{c.name}": typed_value(c, F.col(c.name)) for c in spec.columns})
    typed_key = F.col(f"_t_{key}")
    repeated = (
        df.where(typed_key.isNotNull()).groupBy(typed_key.alias("_dup_key"))
        .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_dup_key")
    )
    df = df.join(bounded_broadcast(repeated), typed_key == F.col("_dup_key"), "left")
    flags = [("key_null", key, F.col(key).isNull()), ("key_duplicate", key, F.col("_dup_key").isNotNull())]
    if stored_keys is not None:
        df = df.join(stored_keys.select(F.col(key).alias("_stored_key")).distinct(), typed_key == F.col("_stored_key"), "left")
        flags.append(("key_stored", key, F.col("_stored_key").isNotNull()))
    for c in spec.columns:
        if c.required:
            flags.append(("required", c.name, F.col(c.name).isNull()))
        if c.type in ("int", "date") or c.max_length is not None:
            rule = c.type if c.type in ("int", "date") else "length"
            flags.append((rule, c.name, type_problem(c, F.col(c.name)).isNotNull()))
    for check_name, expression in spec.checks:
        flags.append(("check", check_name, ~F.coalesce(_on_typed(expression, names), F.lit(True))))
    for i, ref in enumerate(spec.references):
        parents = (parent_keys or {}).get(ref.parent)
        if parents is None:
            continue
        alias = f"_parent_{i}"
        keys = parents.select(F.col(ref.parent_key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
        df = df.join(keys, F.col(f"_t_{ref.column}") == F.col(alias), "left")
        flags.append(("reference", ref.column, F.col(f"_t_{ref.column}").isNotNull() & F.col(alias).isNull()))
    broken = F.array(*[
        F.when(flag, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for rule, col, flag in flags
    ])
    return df.select(*trimmed.columns, F.filter(broken, lambda b: b.isNotNull()).alias("_broken"))


def rule_breaches(
    trimmed: DataFrame, spec: TableSpec, parent_keys: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Rows breaking each rule of ``spec``: ``(table_name, rule, column_name, rows)``.

    One row per rule and column that any row breaks, counted in one pass over
    the file. :func:`broken_rules` names the rules.
    """
    exploded = broken_rules(trimmed, spec, parent_keys=parent_keys).select(F.explode("_broken").alias("b"))
    return exploded.groupBy("b.rule", "b.column_name").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(spec.name).alias("table_name"), "rule", "column_name", "rows"
    )
