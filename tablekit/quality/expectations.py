"""Column expectations evaluated as Spark aggregates.

A suite is a list of :class:`Expectation`. All row-level expectations become
0/1 flag columns summed in one aggregate. A ``unique`` expectation needs the
count of each value, so the suite is grouped by that column first and the other
flags are summed per group on the way, keeping the whole suite to one shuffle.
Results come back as one row per expectation, the shape a data team can gate
on or store.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = [
    "expectation", "column", "element_count", "missing_count",
    "unexpected_count", "unexpected_percent", "success",
]


@dataclass(frozen=True)
class Expectation:
    """One rule on one column.

    ``kind`` is ``not_null``, ``between`` (inclusive ``min_value`` and
    ``max_value``), ``in_set`` (``values``) or ``unique``.
    """

    kind: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    values: tuple = field(default_factory=tuple)


def not_null(column: str) -> Expectation:
    return Expectation("not_null", column)


def between(column: str, min_value: float, max_value: float) -> Expectation:
    return Expectation("between", column, min_value=min_value, max_value=max_value)


def in_set(column: str, values: Sequence) -> Expectation:
    return Expectation("in_set", column, values=tuple(values))


def unique(column: str) -> Expectation:
    return Expectation("unique", column)


def _unexpected(e: Expectation) -> Column:
    c = F.col(e.column)
    if e.kind == "not_null":
        return c.isNull()
    if e.kind == "between":
        return c.isNotNull() & ~c.between(e.min_value, e.max_value)
    if e.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(e.values))
    raise ValueError(f"not a row-level expectation: {e.kind}")


def _flag(pred: Column) -> Column:
    return F.when(pred, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def validate(df: DataFrame, suite: Sequence[Expectation]) -> DataFrame:
    """Evaluate ``suite`` over ``df``; one result row per expectation, in suite order.

    Columns: expectation, column, element_count, missing_count (nulls; 0 for
    not_null), unexpected_count, unexpected_percent (of all rows for not_null,
    of non-null rows otherwise; null when that base is 0) and success.
    """
    row_level = [(i, e) for i, e in enumerate(suite) if e.kind != "unique"]
    uniques = [(i, e) for i, e in enumerate(suite) if e.kind == "unique"]
    flags = {}
    for i, e in row_level:
        flags[f"_m{i}"] = _flag(F.col(e.column).isNull())
        flags[f"_u{i}"] = _flag(_unexpected(e))

    results = []
    if uniques:
        first_i, first = uniques[0]
        grouped = df.groupBy(F.col(first.column).alias("_key")).agg(
            F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(k) for k, v in flags.items()]
        )
        totals = grouped.agg(
            F.sum("_n").alias("_rows"),
            *[F.sum(k).alias(k) for k in flags],
            F.sum(F.when(F.col("_key").isNull(), F.col("_n")).otherwise(0)).alias(f"_m{first_i}"),
            F.sum(
                F.when(F.col("_key").isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)
            ).alias(f"_u{first_i}"),
        )
        results.append((totals, row_level + [(first_i, first)]))
        for i, e in uniques[1:]:
            g = df.groupBy(F.col(e.column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
            t = g.agg(
                F.sum("_n").alias("_rows"),
                F.sum(F.when(F.col("_key").isNull(), F.col("_n")).otherwise(0)).alias(f"_m{i}"),
                F.sum(
                    F.when(F.col("_key").isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)
                ).alias(f"_u{i}"),
            )
            results.append((t, [(i, e)]))
    else:
        totals = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.sum(v).alias(k) for k, v in flags.items()]
        )
        results.append((totals, row_level))

    frames = []
    for totals, members in results:
        structs = [_result_struct(i, e) for i, e in members]
        frames.append(totals.select(F.inline(F.array(*structs))).select(*RESULT_COLUMNS, "_order"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("_order").drop("_order")


def _result_struct(i: int, e: Expectation) -> Column:
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("bigint")
    bad = F.coalesce(F.col(f"_u{i}"), F.lit(0)).cast("bigint")
    if e.kind == "not_null":
        missing = F.lit(0).cast("bigint")
        base = rows
    else:
        missing = nulls
        base = rows - nulls
    percent = F.when(base > 0, F.lit(100.0) * bad / base)
    return F.struct(
        F.lit(e.kind).alias("expectation"),
        F.lit(e.column).alias("column"),
        rows.alias("element_count"),
        missing.alias("missing_count"),
        bad.alias("unexpected_count"),
        percent.cast("double").alias("unexpected_percent"),
        (bad == 0).alias("success"),
        F.lit(i).alias("_order"),
    )


def expect_between(
    df: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """One-row result of an inclusive range check on the non-null values of ``column``."""
    c = F.col(column)
    totals = df.agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(c.isNull()).alias("missing_count"),
        F.count_if(c.isNotNull() & ~c.between(min_value, max_value)).alias("unexpected_count"),
    )
    non_null = F.col("element_count") - F.col("missing_count")
    return totals.select(
        F.lit(column).alias("column"),
        F.lit(min_value).cast("bigint").alias("min_value"),
        F.lit(max_value).cast("bigint").alias("max_value"),
        "element_count",
        "missing_count",
        "unexpected_count",
        F.when(non_null > 0, F.lit(100.0) * F.col("unexpected_count") / non_null)
        .cast("double")
        .alias("unexpected_percent"),
        (F.col("unexpected_count") == 0).alias("success"),
    )
