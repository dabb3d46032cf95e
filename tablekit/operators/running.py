"""Running totals over a whole table, worked out by ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import materialize


def running_total(df: DataFrame, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over all rows up to and including this one.

    ``order`` sorts the rows; rows equal in it share their total. A window
    without a partition key would pull the table into one task. Instead the rows
    are sorted into ranges, which are written once; each range is added up by a
    task of its own, and only the totals of the ranges are carried from one to
    the next.
    """
    part, amount = "_range", "_amount"
    ranges = materialize(df.withColumn(amount, value).repartitionByRange(*order).withColumn(part, F.spark_partition_id()))
    totals = ranges.groupBy(part).agg(F.sum(amount).alias("_total"))
    carried = totals.select(part, (F.sum("_total").over(Window.orderBy(part)) - F.col("_total")).alias("_carried"))
    within = F.sum(amount).over(Window.partitionBy(part).orderBy(*order))
    summed = ranges.withColumn(name, within).join(F.broadcast(carried), part)
    return summed.withColumn(name, F.col(name) + F.col("_carried")).drop(part, amount, "_carried")
