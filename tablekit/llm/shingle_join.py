"""Exact set-similarity join of documents on their word shingles.

Two documents can only be similar if they share one of their rarest shingles, so
only those are indexed, once for all documents with the same set. An index list
holds the documents with one shingle, by set size and by the shingle's place in
the set; members whose sizes or places rule out enough overlap are skipped
without a look at their sets.

Most lists of near copies hold variants of one text. Each document is therefore
compared in full with one leader, and what that shows answers for its neighbours:
two documents with the same leader can only be similar if they share a shingle
that the leader lacks, or if each has enough in common with the leader. The first
are found by an index of the differences, which is short where texts differ by
edits. Documents with different leaders are looked up in the index lists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.frames import computed, discard, load, written
from tablekit.llm.words import BLANK, MIX, Words, mixed
from tablekit.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
# Sets are similar if 100 * intersection >= LEAST_PERCENT * union.
LEAST_PERCENT = 80
# Jaccard distance obeys the triangle inequality: a set further from its leader
# than twice the allowed distance is not similar to any set that the leader is.
LEADER_PERCENT = 2 * LEAST_PERCENT - 100

# Counters that tell frequent shingles from rare ones, at any amount of text.
COUNTERS_LOG2 = 19

# White space parts words; A to Z count as lower case.
WORD_BYTES = bytes(BLANK if b in b" \t\n\v\f\r" else b for b in range(256)).lower()


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Words are what stands between blanks and the control characters 9 to 13, in
    lower case for A to Z. A text with fewer words is one shingle; without words
    it has none.
    """
    words = Words(texts.to_pylist(), WORD_BYTES)
    ends = np.searchsorted(words.row, np.arange(len(texts)), side="right")
    counts = np.diff(ends, prepend=0)
    hashes = np.append(words.complete(), np.zeros(SHINGLE_WORDS, np.uint64))
    length = np.minimum(counts, SHINGLE_WORDS)[words.row]
    found = length.astype(np.uint64)
    for place in range(SHINGLE_WORDS):
        inside = place < length
        found = np.where(inside, found * MIX + hashes[place : len(found) + place], found)
    found = mixed(found)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        own = np.sort(found[end - count : end - max(0, min(count, SHINGLE_WORDS) - 1)])
        sets.append(own[np.append(True, own[1:] != own[:-1])] if count else own)
    return sets


def counter_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How frequent shingles are over all of ``docs``, in a fixed number of shared counters.

    Frequencies only order shingles, so sharing a counter costs time, not
    results, and a byte for each, an eighth of an octave a step, is enough. Each
    task sends one array; a few tasks add them up.
    """

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS_LOG2, dtype="<u4")
        for batch in batches:
            found = [np.empty(0, np.uint64), *shingle_sets(batch.column(0))]
            total += np.bincount(counter_of(np.concatenate(found)), minlength=len(total)).astype("<u4")
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    def of_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS_LOG2, dtype="<i8")
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_buffer(), "<u4")
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(of_texts, "counts binary").repartition(8)
    rows = counts.mapInArrow(of_counts, "counts binary").collect()
    return np.minimum(8 * np.log2(1 + sum(np.frombuffer(row.counts, "<i8") for row in rows)), 255).astype(np.uint8)


def rarest_first(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The shingles of a set in the order that all sets share; equal counts keep the order of the hashes."""
    return found[np.argsort(counts[counter_of(found)], kind="stable")].view(np.int64)


def rarest_shingles(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """``doc_id``, set size ``n``, a digest ``same`` of the set, and its ``rare`` shingles, rarest first.

    A similar set shares at least one of its own rarest with them: there are
    as many as the set can lack, and one more.
    """

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, chosen = [], [], []
            for found in shingle_sets(batch.column(1)):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                kept = len(found) - -(-len(found) * LEAST_PERCENT // 100) + 1 if len(found) else 0
                chosen.append(rarest_first(found, counts)[:kept])
            ends = np.cumsum([0, *map(len, chosen)]).astype(np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int64), *chosen]))
            lists = pa.ListArray.from_arrays(pa.array(ends), values)
            columns = [batch.column(0), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "same", "rare"])

    schema = "doc_id long, n int, same binary, rare array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(rare, schema)


def equal_sets(rare: DataFrame) -> DataFrame:
    """Documents whose set an earlier one has too: ``doc_id``, ``same``, and the ``first`` with it."""
    sets = rare.where("n > 0 and doc_id is not null").select("doc_id", "same")
    shared = sets.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return sets.join(bounded_broadcast(shared.drop("last")), "same").where("doc_id > first").select("doc_id", "same", "first")


def enough(overlap: Column, n: Column, other_n: Column, percent: int = LEAST_PERCENT) -> Column:
    """Whether sets of these sizes with this overlap have a Jaccard similarity of ``percent``."""
    return overlap * (100 + percent) >= (n + other_n) * percent


def most_overlap(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """The largest possible overlap of two sets that share a shingle at these places.

    Both sets are in the same order, so they share at most what the shorter
    part before the shingle holds, and the shorter part from it on.
    """
    return F.least(place, other_place) + F.least(n - place, other_n - other_place)


def differences(docs: DataFrame, pairs: DataFrame, counts: np.ndarray) -> DataFrame:
    """``pairs`` (``a``, ``b``) with their set sizes ``a_n`` and ``n`` and how much they ``shared``.

    ``extra`` holds the rarest of what b has and a lacks, as many as tell whether
    another set can be similar to b.
    """
    pairs = bounded_broadcast(pairs)

    def sets_of(side: str) -> DataFrame:
        """The whole sets of one side of the pairs: made from the texts, which costs less than storing them."""
        ids = bounded_broadcast(pairs.select(F.col(side).alias("doc_id")).distinct())
        wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).join(ids, "doc_id", "left_semi")

        def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [rarest_first(found, counts) for found in shingle_sets(batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], [side, f"{side}_set"])

        return wanted.mapInArrow(full, f"{side} long, {side}_set array<bigint>")

    left, right = sets_of("a"), sets_of("b").join(pairs, "b")
    both = computed(right.join(left, "a"), "extra", F.array_except("b_set", "a_set"))
    rarest = F.floor(F.size("b_set") * (100 - LEAST_PERCENT) / 100) + 1
    found = both.select(
        "a", "b", F.size("a_set").alias("a_n"), F.size("b_set").alias("n"),
        (F.size("b_set") - F.size("extra")).alias("shared"), F.slice("extra", 1, rarest.cast("int")).alias("extra"),
    )
    return written(found.distinct(), "compared")


def central(posted: DataFrame) -> DataFrame:
    """``id`` and how ``central`` it is: the members of its index lists for each of its shingles.

    Edits bring shingles that few others have, so among near copies the text
    they were made from, or the one with the fewest edits, comes first.
    """
    return posted.groupBy("id").agg((F.sum("members") / F.first("n")).alias("central"))


def leaders(lists: DataFrame) -> DataFrame:
    """The leader ``a`` of each document ``b`` that has one.

    Each list proposes its most central document. Of the leaders proposed, a
    document takes the one proposed to most documents, so that the variants of
    one text get one leader.
    """
    first = lists.groupBy("shingle").agg(F.max(F.struct("central", "id", "n", "place")).alias("first"))
    overlap = most_overlap(F.col("n"), F.col("place"), F.col("first.n"), F.col("first.place"))
    led = lists.join(first, "shingle").where("first.id != id").where(
        enough(overlap, F.col("n"), F.col("first.n"), LEADER_PERCENT)
    )
    proposed = written(led.groupBy(F.col("first.id").alias("a"), F.col("id").alias("b")).count(), "proposed")
    reach = proposed.groupBy("a").agg(F.count("*").alias("reach"))
    own = reach.select(F.col("a").alias("b"), F.col("reach").alias("own_reach"))
    ranked = proposed.join(bounded_broadcast(reach), "a").join(own, "b", "left")
    above = F.struct("reach", "a") > F.struct(F.coalesce("own_reach", F.lit(0)).alias("reach"), F.col("b").alias("a"))
    return ranked.where(above).groupBy("b").agg(F.max_by("a", F.struct("reach", "count", "a")).alias("a")).select("a", "b")


def across(rows: DataFrame, keys: list[str], part: str, name: str) -> tuple[DataFrame, DataFrame, Column]:
    """Two sides ``x`` and ``y`` and their join condition: equal ``keys``, different parts and groups.

    The largest part under a key is compared with the others, never with itself.
    """
    sizes = rows.groupBy(*keys, part).count()
    largest = sizes.groupBy(*keys).agg(
        F.max_by(part, F.struct("count", part)).alias("largest"), F.count("*").alias("parts")
    )
    rows = written(rows.join(largest.where("parts > 1").drop("parts"), keys), name)
    x, y = rows.where(F.col(part) != F.col("largest")).alias("x"), rows.alias("y")
    apart = (F.col(f"x.{part}") != F.col(f"y.{part}")) & (F.col("x.group") != F.col("y.group"))
    once = (F.col(f"y.{part}") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))
    for key in keys:
        apart &= F.col(f"x.{key}") == F.col(f"y.{key}")
    return x, y, apart & once


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their shingle sets are similar; ``component_id`` is
    the smallest id that links lead to. A text without words has no shingles and
    its own id. Rows with one id count as one document; rows without an id link
    with nothing. No pair is left out, and no group is written out as pairs.
    """
    counts = shingle_frequencies(docs)
    rare = written(rarest_shingles(docs, counts), "rare-shingles")
    copies = bounded_broadcast(equal_sets(rare).distinct())
    posted = rare.where("doc_id is not null").join(copies, ["doc_id", "same"], "left_anti").select(
        F.col("doc_id").alias("id"), "n", F.posexplode("rare").alias("place", "shingle")
    )
    members = F.count("*").over(Window.partitionBy("shingle"))
    posted = written(posted.withColumn("members", members).where("members > 1"), "posted")
    sizes = written(rare.select("doc_id", F.col("n").cast("long").alias("n_shingles")), "set-sizes")
    discard(rare)
    lists = written(posted.join(central(posted), "id").drop("members"), "lists")
    discard(posted)

    compared = differences(docs, leaders(lists), counts)
    links = compared.where(enough(F.col("shared"), F.col("n"), F.col("a_n"))).select("a", "b")
    groups = connected_components(links)

    # An id with several texts has several answers; it is looked up like one without a leader.
    answers = F.count("*").over(Window.partitionBy("b"))
    led = compared.withColumn("answers", answers).where("answers = 1").select(
        F.col("b").alias("id"), F.col("a").alias("lead"), "n", "shared", "extra"
    )
    led = led.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id")).drop("component_id")
    least = bounded_broadcast(led.groupBy("lead").agg(F.min("n").alias("least")))
    led = written(led.join(least, "lead"), "led")

    member = lists.select("shingle", "id", "n", "place").join(led.select("id", "lead"), "id", "left")
    member = member.join(groups, "id", "left").select(
        "shingle", "id", "n", "place", F.coalesce("lead", "id").alias("lead"), F.coalesce("component_id", "id").alias("group")
    )
    x_n, y_n = F.col("x.n"), F.col("y.n")
    smaller, larger = F.least(x_n, y_n), F.greatest(x_n, y_n)
    a, b = F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    x, y, apart = across(member, ["shingle"], "lead", "open-lists")
    new = (F.col("x.lead") != F.col("y.id")) & (F.col("y.lead") != F.col("x.id"))
    near = enough(most_overlap(x_n, F.col("x.place"), y_n, F.col("y.place")), x_n, y_n) & enough(smaller, smaller, larger)
    found = x.join(y, apart & new & near).groupBy(a, b, smaller.alias("smaller"), larger.alias("larger")).count()
    # Shingles that two sets share are among the rare ones of both, or beyond
    # those of one of them.
    overlap = F.col("count") + F.ceil(F.col("larger") * LEAST_PERCENT / 100) - 1
    found = found.where(enough(overlap, F.col("smaller"), F.col("larger"))).select("a", "b")

    # Same leader: by what both have and the leader lacks, or by what all three share.
    own = led.select("lead", F.explode("extra").alias("shingle"), F.lit(True).alias("own"), "id", "n", "shared", "group")
    inside = led.where(enough(F.col("shared"), F.col("n"), F.col("least"))).drop("n", "extra", "least")
    inside = lists.select("id", "n", "shingle").join(inside, "id").select(
        "lead", "shingle", F.lit(False).alias("own"), "id", "n", "shared", "group"
    )
    x, y, apart = across(own.union(inside), ["lead", "shingle", "own"], "group", "open-differences")
    overlap = F.least("x.shared", "y.shared")
    overlap += F.when(F.col("x.own"), F.least(x_n - F.col("x.shared"), y_n - F.col("y.shared"))).otherwise(0)
    found = found.union(x.join(y, apart & enough(overlap, x_n, y_n)).select(a, b)).distinct()

    more = differences(docs, found, counts).where(enough(F.col("shared"), F.col("n"), F.col("a_n")))
    discard(lists, led)
    every_link = links.union(more.select("a", "b")).union(copies.select("doc_id", "first"))
    components = connected_components(every_link).withColumnRenamed("id", "doc_id")
    return sizes.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return similar_documents(load(spark, data_dir, "documents"))
