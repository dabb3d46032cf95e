"""Near-duplicate vectors by products of int8 tiles with error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.frames import load, written
from tablekit.llm.vector_blocks import blocks, member_arrays, usable

LEAST_COSINE = 0.9

# Vectors on each side of a tile, and how many of its rows are multiplied at once.
TILE_ROWS, STRIP_ROWS = 4_096, 256
# Covers the rounding of single and double precision beside the quantisation error.
ROUNDING = 1e-5


class Quantised:
    """Unit vectors as int8 codes with one scale, and how far each is from its codes."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors.astype(np.float64)
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.exact, self.exact))
        largest = np.abs(self.exact).max(axis=1, keepdims=True)
        scaled = self.exact / largest
        unit = scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
        self.unit = unit
        self.scale = np.abs(unit).max() / 127
        self.codes = np.rint(unit / self.scale).astype(np.int8)
        self.error = np.linalg.norm(unit - self.codes * self.scale, axis=1)


def tile_links(left: Quantised, right: Quantised, least: float):
    """Row and column numbers of all pairs with a cosine of ``least`` or more, strip by strip.

    A product of codes, exact in single precision, is at most
    ``error_i + error_j + error_i * error_j`` from the cosine. Pairs whose
    bounds leave it open are computed again in double precision.
    """
    scale = left.scale * right.scale
    columns = right.codes.T.astype(np.float32)
    widest = right.error.max()
    for first in range(0, len(left.codes), STRIP_ROWS):
        rows = left.codes[first : first + STRIP_ROWS].astype(np.float32)
        product = rows @ columns
        error = left.error[first : first + STRIP_ROWS].max()
        open_from = (least - ROUNDING - error - widest - error * widest) / scale
        i, j = np.nonzero(product >= open_from)
        cosine = product[i, j] * scale
        i += first
        bound = left.error[i] + right.error[j] + left.error[i] * right.error[j] + ROUNDING
        unsure = np.flatnonzero(np.abs(cosine - least) <= bound)
        for part in np.array_split(unsure, len(unsure) // 100_000 + 1):
            cosine[part] = exactly_near(left, right, i[part], j[part], least)
        keep = cosine >= least
        yield i[keep], j[keep]


def exactly_near(left: Quantised, right: Quantised, i: np.ndarray, j: np.ndarray, least: float) -> np.ndarray:
    """1 for pairs whose cosine in double precision is ``least`` or more, else -1."""
    return np.where(np.einsum("ij,ij->i", left.unit[i], right.unit[j]) >= least, 1.0, -1.0)


class Forest:
    """Groups of linked members; takes links in bulk and keeps one tree per group."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def compare_tile(table: pa.Table, same: bool, least: float) -> pa.Table:
    """Links within one tile: for each vector how many it has, and one it is reachable by.

    The table holds the two blocks of the tile, or the one block that is to be
    compared with itself if ``same``. Few vectors of one length don't fill all
    blocks, so one of two may be missing; then there is nothing to compare. A
    link to a vector that stands for copies counts them all.
    """
    if not same and len(table) < 2:
        return pa.table({name: pa.array([], pa.int64()) for name in ("id", "links", "reached")})
    sides = [member_arrays(members) for members in table["members"]]
    left, right = Quantised(sides[0]["vector"]), None
    right = left if same else Quantised(sides[1]["vector"])
    ids = np.concatenate([side["id"] for side in sides])
    copies = np.concatenate([side["copies"] for side in sides])
    start = 0 if same else len(left.codes)
    found, forest = np.zeros(len(ids), dtype=np.int64), Forest(len(ids))
    for i, j in tile_links(left, right, least):
        j = j + start
        i, j = i[i != j], j[i != j]
        found += np.bincount(i, copies[j], len(ids)).astype(np.int64)
        if not same:
            found += np.bincount(j, copies[i], len(ids)).astype(np.int64)
        forest.link(i, j)
    linked = found > 0
    return pa.table({"id": ids[linked], "links": found[linked], "reached": ids[forest.root[linked]]})


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links and component of every vector of ``vectors`` (``id`` long, ``vector`` array).

    Returns ``id``, ``n_links``, ``component_id`` and ``kept``. Vectors that
    are null, zero or not finite, and vectors of different lengths, link with
    nothing. Equal vectors are compared once: the one with the smallest id
    stands for all, and its copies share its links. A tile returns sums and
    trees, never pairs, so that large groups of near copies stay cheap.
    """
    rows = written(vectors.select(F.col("id").cast("long"), "vector"), "vectors")
    distinct = rows.where(usable(F.col("vector"))).groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct = written(distinct, "distinct-vectors")
    parts, count = blocks(distinct, TILE_ROWS, "id")
    other = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    tile = [F.col("size"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = key
        return compare_tile(table, low == high, least)

    compared = other.groupBy(*tile).applyInArrow(compare, "id long, links long, reached long")
    compared = written(compared, "compared-tiles")
    groups = connected_components(compared.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    found = (
        distinct.join(compared.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return rows.join(found, "vector", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``embeddings``: which vectors have a cosine of 0.9 or more with others."""
    vectors = load(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return near_vectors(vectors).withColumnRenamed("id", "vec_id")
