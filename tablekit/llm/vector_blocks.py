"""Tables of vectors as blocks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    is_finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, is_finite), F.lit(False))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components finite, and not all of them zero."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def blocks(vectors: DataFrame, rows: int, key: str) -> tuple[DataFrame, int]:
    """``vectors`` in blocks of about ``rows``: ``size``, ``block``, ``members``; and the number of blocks.

    Columns ``key`` and ``vector`` and any others become the fields of
    ``members``. Vectors of different lengths are never in one block.
    """
    count = max(1, -(-vectors.count() // rows))
    block = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    grouped = vectors.groupBy(F.size("vector").alias("size"), block.alias("block"))
    return grouped.agg(F.collect_list(F.struct(*vectors.columns)).alias("members")), count


def member_arrays(members: pa.ListScalar) -> dict[str, np.ndarray]:
    """The fields of one block as arrays; ``vector`` has a row for each member."""
    found = {}
    for field in members.values.type:
        values = members.values.field(field.name)
        if pa.types.is_list(field.type):
            found[field.name] = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        else:
            found[field.name] = values.to_numpy(zero_copy_only=False)
    return found
