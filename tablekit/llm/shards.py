"""Uniform shuffle of a table into shards of exact size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.frames import free_name, load, written

SHARDS = 24
SEED = 20_231

# Source blocks, at most: their row counts are what the driver sees.
MOST_BLOCKS = 4_096
# Rows of a shard that one task puts in order.
ROWS_PER_CELL = 200_000
# Population from which NumPy's hypergeometric generator doesn't work.
GENERATOR_LIMIT = 10**9
# Draws from a larger population that are made one by one.
FEW_DRAWS = 32


def communication_matrix(blocks: list[int], shards: list[int], seed: int = SEED) -> np.ndarray:
    """How many rows go from each block to each shard in a uniform shuffle.

    Both lists have the same sum. Rows of the result sum to ``blocks`` and
    columns to ``shards``; each row is drawn from the multivariate
    hypergeometric distribution over the places that are left.
    """
    chance, left = np.random.default_rng(seed), np.array(shards, dtype=np.int64)
    drawn = np.zeros((len(blocks), len(shards)), dtype=np.int64)
    for number, rows in enumerate(blocks[:-1]):
        drawn[number] = _draw(chance, left, rows)
        left = left - drawn[number]
    if blocks:
        drawn[-1] = left
    return drawn


def hypergeometric(chance: np.random.Generator, good: int, bad: int, rows: int) -> int:
    """How many of ``rows`` rows, drawn without replacement, are among the ``good`` ones; for any size.

    From a large population each row is first taken on its own with the right
    chance. That makes a uniform sample of nearly the wanted size; the rows
    that are too many or too few are a uniform sample again, and much smaller.
    """
    if not good or not bad:
        return rows if good else 0
    if good + bad < GENERATOR_LIMIT:
        return int(chance.hypergeometric(good, bad, rows))
    if rows <= FEW_DRAWS:
        taken = 0
        for left in range(good + bad, good + bad - rows, -1):
            taken += int(chance.integers(left) < good - taken)
        return taken
    share = rows / (good + bad)
    some, others = int(chance.binomial(good, share)), int(chance.binomial(bad, share))
    missing = rows - some - others
    if missing < 0:
        return some - hypergeometric(chance, some, others, -missing)
    return some + hypergeometric(chance, good - some, bad - others, missing)


def _draw(chance: np.random.Generator, left: np.ndarray, rows: int) -> np.ndarray:
    """One multivariate hypergeometric draw, by halves so that counts of any size work."""
    total = int(left.sum())
    if len(left) == 1 or rows in (0, total):
        return np.full(len(left), 0) if rows == 0 else left.copy() if rows == total else np.array([rows])
    half = len(left) // 2
    first = int(left[:half].sum())
    taken = hypergeometric(chance, first, total - first, rows)
    return np.concatenate([_draw(chance, left[:half], taken), _draw(chance, left[half:], rows - taken)])


def shuffled_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    Every arrangement of the rows is equally likely and shard sizes differ by
    one at most, however rows repeat. The rows of each source block are put in
    random order; the communication matrix says how many of them go to each
    shard; there they are put in random order again. Existing columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty table.
    """
    rows = rows.drop("shard", "slot")
    block, number, order, cell = (free_name(rows, name) for name in ("block", "number", "order", "cell"))
    numbered = written(
        rows.withColumn(block, F.spark_partition_id() % MOST_BLOCKS).withColumn(number, F.monotonically_increasing_id()),
        "numbered",
    )
    counts = [(r[0], r[1]) for r in numbered.groupBy(block).count().orderBy(block).collect()]
    total = sum(count for _, count in counts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    ends = np.cumsum(communication_matrix([count for _, count in counts], sizes, seed), axis=1)
    places = rows.sparkSession.createDataFrame(
        [(b, row.tolist()) for (b, _), row in zip(counts, ends)], f"{block} int, ends array<bigint>"
    )

    local = Window.partitionBy(block).orderBy(F.xxhash64(F.lit(seed), number), number)
    place = numbered.select(number, block, F.row_number().over(local).alias("place"))
    sent = place.join(F.broadcast(places), block).select(
        number, F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard")
    )
    cells = max(1, -(-total // (shards * ROWS_PER_CELL)))
    sent = sent.withColumn(order, F.xxhash64(F.lit(seed + 1), number)).withColumn(cell, F.pmod(order, F.lit(cells)))
    sent = written(sent, "sent")
    before = Window.partitionBy("shard").orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    first = sent.groupBy("shard", cell).count().select(
        "shard", cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("shard", cell).orderBy(order, number)
    slots = sent.join(first, ["shard", cell]).select(
        number, "shard", (F.col("first") + F.row_number().over(within) - 1).alias("slot")
    )
    return numbered.join(slots, number).drop(block, number)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffled_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
