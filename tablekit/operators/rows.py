"""Row-level operators: copies, ties at a maximum, ordered top rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row (null equal to null) with its number of copies.

    A single hash aggregate over every column: copies are combined on the map
    side, so the sum of ``name`` equals the input row count.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def rows_at_group_max(
    df: DataFrame, group: Sequence[str], value: Column | str, *, value_name: str = "_value"
) -> DataFrame:
    """Every row whose ``value`` equals the largest value of its group; ties all kept.

    The maxima come from a partial aggregate (one row per group) joined back on
    the group key, rather than a window, so a group holding a third of the
    rows is never sorted in one task. The maxima are broadcast when their row
    count is within the checked bound and joined with a shuffle otherwise.
    """
    v = F.col(value) if isinstance(value, str) else value
    with_value = df.withColumn(value_name, v)
    maxima = (
        with_value.where(F.col(value_name).isNotNull())
        .groupBy(*group)
        .agg(F.max(value_name).alias("_group_max"))
    )
    joined = with_value.join(bounded_broadcast(maxima), list(group), "inner")
    return joined.where(F.col(value_name) == F.col("_group_max")).select(*df.columns)


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in a total ``order``; Spark plans a per-task top-n and merge."""
    return df.orderBy(*order).limit(n)


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add (or replace) columns whose expressions are evaluated once per row.

    Catalyst folds projections together and copies a projected expression
    into every later reference, so an expensive parse used five times is run
    five times per row. Computing the new columns inside a one-element
    ``inline`` generator keeps them a single step; later expressions read
    the results.
    """
    keep = [c for c in df.columns if c not in columns]
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
