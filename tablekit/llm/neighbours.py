"""Nearest neighbours by collision counting over sorted projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.frames import load, written
from tablekit.llm.vector_blocks import blocks, member_arrays, usable

NEAREST = 20

# Vectors indexed together, and queries that search them together.
INDEX_ROWS, QUERY_ROWS = 16_384, 1_024

# Projections, and the collisions that make a vector a candidate; half widths of
# the windows from round to round, in standard deviations of a projection; and
# the candidates at which a search stops, at least and as a share of the block.
PROJECTIONS, COLLISIONS = 128, 75
WIDTHS = (*np.geomspace(1.0, 4.0, 24), np.inf)
LEAST_CANDIDATES, CANDIDATE_SHARE = 400, 0.05

# Runs of each sorted projection; a window is widened by whole runs.
RUNS = 256


class CollisionIndex:
    """Sorted projections of a block of vectors, for search by largest inner product.

    Vectors are scaled to length 1 at most and given one more component that
    makes their length 1, so that the largest inner product is the smallest
    distance. Each projection is one sorted array, cut into runs of equal
    length. A search opens a window around the query's place in every array and
    widens all windows together, run by run, until enough vectors lie in
    ``COLLISIONS`` windows or more.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        scaled = self.vectors / lengths.max()
        rest = np.sqrt(np.maximum(0, 1 - (lengths / lengths.max()) ** 2))
        chance, size = np.random.default_rng(11), vectors.shape[1] + 1
        turns = [np.linalg.qr(chance.normal(size=(size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
        self.lines = np.concatenate(turns, axis=1)[:, :PROJECTIONS]
        places = np.ascontiguousarray((scaled @ self.lines[:-1] + rest[:, None] * self.lines[-1]).T)
        self.spread = places.std(axis=1) + 1e-12
        self.runs = np.empty(places.shape, dtype=np.uint8)
        run_of = (np.arange(len(vectors)) * RUNS // len(vectors)).astype(np.uint8)
        for runs, place in zip(self.runs, places):
            runs[np.argsort(place, kind="stable")] = run_of
        places.sort(axis=1)
        self.places, self.run_of = places, run_of

    def windows(self, centres: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """The first run of each query's window in each projection, and how many more it has."""
        first, more = np.empty((2, *centres.shape), dtype=np.uint8)
        last = len(self.run_of) - 1
        for p, (place, spread) in enumerate(zip(self.places, self.spread)):
            low = self.run_of[np.minimum(last, np.searchsorted(place, centres[:, p] - width * spread))]
            high = self.run_of[np.maximum(0, np.searchsorted(place, centres[:, p] + width * spread, "right") - 1)]
            first[:, p], more[:, p] = low, np.maximum(high, low) - low
        return first, more

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[tuple[int, np.ndarray]]:
        """Number of each query and the numbers of the vectors to verify, at least ``wanted`` if there are as many."""
        size = len(self.vectors)
        enough = min(size, max(wanted, LEAST_CANDIDATES, int(CANDIDATE_SHARE * size)))
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        centres, left = queries / lengths[:, None] @ self.lines[:-1], np.arange(len(queries))
        for width in WIDTHS:
            first, more = self.windows(centres[left], width)
            still = []
            for query, low, span in zip(left.tolist(), first, more):
                inside = (self.runs - low[:, None]) <= span[:, None]
                found = np.flatnonzero(np.add.reduce(inside, axis=0, dtype=np.uint8) >= COLLISIONS)
                if len(found) >= enough:
                    yield query, found
                else:
                    still.append(query)
            left = np.array(still, dtype=np.int64)
            if not still:
                break


def search_block(table: pa.Table, nearest: int) -> pa.Table:
    """The best of one indexed block for each query of one query block."""
    sides = {role.as_py(): member_arrays(m) for role, m in zip(table["is_query"], table["members"])}
    out = {"query": [], "id": [], "score": []}
    if len(sides) == 2:
        index, queries = CollisionIndex(sides[False]["vector"]), sides[True]
        ids, exact = sides[False]["id"], queries["vector"].astype(np.float64)
        for number, found in index.candidates(exact, nearest + 1):
            query, vector = queries["id"][number], exact[number]
            found = found[ids[found] != query]
            score = np.einsum("ij,j->i", index.vectors[found], vector)
            best = np.lexsort((ids[found], -score))[:nearest]
            out["query"].append(np.full(len(best), query))
            out["id"].append(ids[found][best])
            out["score"].append(score[best])
    kinds = {"query": np.int64, "id": np.int64, "score": np.float64}
    return pa.table({k: np.concatenate([np.empty(0, kinds[k]), *v]).astype(kinds[k]) for k, v in out.items()})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` vectors found for each query, by largest inner product.

    Both tables have ``id`` (unique, long) and ``vector``. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score`` (in double precision on the
    vectors as given); ties go to the smaller id. A row with the query's own id
    is never its neighbour. Null, zero and not finite vectors take no part, nor
    do vectors of another length. The search can miss neighbours: see the
    constants above for the trade.
    """
    plain = lambda df: df.select(F.col("id").cast("long"), "vector").where(
        F.col("id").isNotNull() & usable(F.col("vector"))
    )
    index, n_index = blocks(written(plain(vectors), "vectors"), INDEX_ROWS, "id")
    asked, n_asked = blocks(written(plain(queries), "queries"), QUERY_ROWS, "id")
    spread = lambda df, count, name: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    index = spread(index.withColumnRenamed("block", "indexed"), n_asked, "asked").withColumn("is_query", F.lit(False))
    asked = spread(asked.withColumnRenamed("block", "asked"), n_index, "indexed").withColumn("is_query", F.lit(True))
    searched = index.unionByName(asked).groupBy("size", "indexed", "asked").applyInArrow(
        lambda t: search_block(t, nearest), "query long, id long, score double"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return searched.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every vector whose id is divisible by 20."""
    vectors = load(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("id % 20 = 0"))
