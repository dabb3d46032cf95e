"""Ranks over a whole table and previous-row lookups within long sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast
from tablekit.operators.running import running_total


def dense_rank_desc(df: DataFrame, value: str, rank_name: str) -> DataFrame:
    """Gap-free rank of every row by descending ``value``; nulls rank after every value.

    The distinct values are numbered by ranges, so that a column with as many
    values as rows doesn't land in one task, and joined back on the value with
    null-safe equality, broadcast when the number of values is within the
    checked bound.
    """
    values = df.select(F.col(value).alias("_rank_value")).distinct()
    ranks = running_total(values, [F.col("_rank_value").desc_nulls_last()], F.lit(1), rank_name)
    ranks = ranks.withColumn(rank_name, F.col(rank_name).cast("int"))
    ranks = bounded_broadcast(ranks)
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]), "left")
    return joined.drop("_rank_value")


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    bucket: str,
    order: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``carry`` columns within each ``key`` sequence.

    ``order`` is a sortable expression (usually a struct) giving the sequence
    order, and ``bucket`` a column that never decreases along it (such as the
    start date). The lag is taken inside each (key, bucket) window partition,
    so one key holding a third of all rows is still spread over many tasks.
    The first row of each bucket takes the last row of the key's previous
    non-empty bucket from a bucket-level table, joined on (key, bucket). All
    lags share one window, the bucket-level table is taken from the same
    windowed rows (its source exchange is reused, not recomputed), and the
    windowed rows are already partitioned by (key, bucket), so the join
    shuffles only the bucket-level side.
    """
    key = list(key)
    parts = key + [bucket]
    w = Window.partitionBy(*parts).orderBy("_order")
    within = df.withColumn("_order", order).select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.lead(F.lit(True)).over(w).isNull().alias("_is_last"),
        *[F.lag(c).over(w).alias(prefix + c) for c in carry],
    )
    carried = F.struct(*[F.col(c).alias(c) for c in carry])
    previous_bucket = within.where("_is_last").select(
        *parts,
        F.lag(carried).over(Window.partitionBy(*key).orderBy(bucket)).alias("_prev_bucket_last"),
    )
    joined = within.join(previous_bucket, parts, "left")
    first = F.col("_pos") == 1
    out = joined
    for c in carry:
        out = out.withColumn(
            prefix + c,
            F.when(first, F.col(f"_prev_bucket_last.{c}")).otherwise(F.col(prefix + c)),
        )
    has_previous = (~first) | F.col("_prev_bucket_last").isNotNull()
    return out.withColumn("_has_previous", has_previous).drop(
        "_prev_bucket_last", "_order", "_pos", "_is_last"
    )
