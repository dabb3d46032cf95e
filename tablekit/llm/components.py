"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.frames import discard, written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, of every id in ``links``.

    ``links`` has columns ``a`` and ``b`` of long ids; direction, repeats and
    links to oneself do not matter. Rows with a null are left out. Each round
    hangs the larger neighbours of every id on its smallest neighbour, then the
    smaller ones, until every id hangs directly on the smallest of its
    component; the number of rounds grows with the logarithm of the longest
    chain. Minima are combined before they are shuffled and written before they
    are joined, so that adaptive execution can broadcast them or split an id
    with very many links.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = written(edges, "links")
    while not only_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = written(least.select("a", F.least("a", "least").alias("least")), "least")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = written(larger.where("a > b").distinct(), "larger")
        discard(edges, least)
        least = written(larger.groupBy("a").agg(F.min("b").alias("least")), "least")
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = written(smaller.where("a > b").distinct(), "links")
        discard(larger, least)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )


def only_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``a`` has one link and is the smaller end of none."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    )).alias("end")).groupBy("end.id").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
    return ends.where("up > 1 or (up = 1 and down = 1)").isEmpty()
