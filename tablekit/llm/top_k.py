"""Exact top-k search by inner product, with a uniform threshold over partial scores.

A score is the sum of ``LISTS`` partial scores, one for each part of the
components. The search takes three phases. First, every block of vectors gives
the full scores of its leaders in each list, and the k-th best of all of them is
a safe cutoff: no worse vector can be among the k best. Second, each query
carries its cutoff to all blocks, which collect the vectors with at least a
``LISTS``-th of it in some list; one that is below that in every list is below
the cutoff in total. Third, the total scores of the collected vectors settle the
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.exact import LONGS, exact_product, within_long
from tablekit.llm.frames import load, written
from tablekit.llm.vector_blocks import blocks, finite, member_arrays

BEST = 10

# Each component becomes the whole number below it times this.
UNITS = 1024
LISTS = 4

# Vectors and queries that meet in one task, and queries compared at once.
BLOCK_ROWS, QUERY_ROWS, STRIP_ROWS = 16_384, 16_384, 64

FOUND = "query long, id long, score long"


def whole_units(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * UNITS)


def partial_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores by list, query and vector; their sum over the lists is the score."""
    lists = np.array_split(np.arange(vectors.shape[1]), LISTS)
    return np.stack([exact_product(queries[:, part], vectors[:, part].T) for part in lists])


def leaders(partial: np.ndarray, own: np.ndarray, best: int) -> Iterator[np.ndarray]:
    """For each query, the vectors among the ``best`` of some list, itself left out."""
    count = partial.shape[2]
    for lists, itself in zip(partial.transpose(1, 0, 2), own):
        first = max(0, count - best - 1)
        entries = np.unique(np.argpartition(lists, first, axis=1)[:, first:])
        yield entries[~itself[entries]]


def sufficient(partial: np.ndarray, own: np.ndarray, cutoffs: np.ndarray) -> Iterator[np.ndarray]:
    """For each query, the vectors that have their share of its cutoff in some list."""
    share = cutoffs // LISTS + (cutoffs % LISTS > 0)
    yield from map(np.flatnonzero, (partial >= share[:, None]).any(axis=0) & ~own)


def search_tile(index: pa.Table, asked: pa.Table, best: int) -> pa.Table:
    """The ``best`` vectors of one block for each query of another, with their scores.

    Queries without cutoffs choose among the leaders of each list, those with
    cutoffs among all sufficient entries. Equal scores go to the smaller id, so
    that of many equal vectors only ``best`` leave the task.
    """
    found = [pa.table({name: pa.array([], pa.int64()) for name in ("query", "id", "score")})]
    if not len(index) or not len(asked):
        return found[0]
    block, questions = member_arrays(index["members"][0]), member_arrays(asked["members"][0])
    ids, vectors = block["id"], whole_units(block["vector"])
    for first in range(0, len(questions["id"]), STRIP_ROWS):
        strip = {name: values[first : first + STRIP_ROWS] for name, values in questions.items()}
        partial, own = partial_scores(vectors, whole_units(strip["vector"])), strip["id"][:, None] == ids
        chosen = sufficient(partial, own, strip["cutoff"]) if "cutoff" in strip else leaders(partial, own, best)
        for query, scores, entries in zip(strip["id"], partial.sum(axis=0), chosen):
            scores = within_long(scores[entries])
            top = np.lexsort((ids[entries], ~scores))[:best]
            found.append(pa.table({"query": np.full(len(top), query), "id": ids[entries][top], "score": scores[top]}))
    return pa.concat_tables(found)


def exact_top_k(vectors: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest scores of each query among all other ``vectors``.

    Both tables have ``id`` (unique, long) and ``vector``. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``, the inner product of the components in
    whole units of 1/1024, rounded down; a score beyond the range of a long
    becomes its nearest end. Ties go to the smaller id, and a row with the
    query's own id is never its answer. Rows without an id and vectors that are
    null, empty or hold a null or a number that is not finite take no part;
    vectors of different lengths are not compared. A query without candidates
    gives no rows.
    """
    plain = lambda df: df.select(F.col("id").cast("long"), "vector").where(
        F.col("id").isNotNull() & finite(F.col("vector"))
    )
    index, n_index = blocks(written(plain(vectors), "vectors"), BLOCK_ROWS, "id")
    asked = written(plain(queries), "queries")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def search(questions: DataFrame) -> DataFrame:
        """The best of all blocks for each question; each block meets each block of questions once."""
        parts, n_asked = blocks(questions, QUERY_ROWS, "id")
        place = lambda df, own, other, count: df.withColumnRenamed("block", own).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        ).groupBy("size", "indexed", "asked")
        tiles = place(index, "indexed", "asked", n_asked).cogroup(place(parts, "asked", "indexed", n_index))
        found = tiles.applyInArrow(lambda left, right: search_tile(left, right, best), FOUND)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    gathered = search(asked).groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("known"))
    cutoff = F.when(F.col("known") == best, F.col("least")).otherwise(int(LONGS.min))
    cutoffs = asked.join(gathered.withColumnRenamed("query", "id"), "id", "left").select("id", "vector", cutoff.alias("cutoff"))
    return search(written(cutoffs, "cutoffs")).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score"
    )


def search_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest scores among all ``embeddings`` for every vector whose id is divisible by 100."""
    vectors = load(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return exact_top_k(vectors, vectors.where("id % 100 = 0"))
