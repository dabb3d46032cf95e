"""How the sources of a language differ in their words.

The words worth comparing are those in enough documents. They are found by
prefix: no word is in more documents than its prefix, so prefixes in too few are
given up level by level, before the long and rare words behind them are ever
moved or counted. The last level counts complete words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.frames import load, written
from tablekit.llm.words import BLANK, Words, mixed

LEAST_DOCUMENTS = 3
# Shares are whole billionths, rounded down, plus one.
SHARE = 1_000_000_000
TOP_TERMS = 200

# Lengths in bytes of the prefixes at each level before complete words, 8 at most.
PREFIX_BYTES = (4, 8)

# Kept prefixes are marked in a table of this many bits, whatever their number. Two
# that share a bit cost time, not results: the last level counts exactly.
MARKS_LOG2 = 26

# Bytes of text whose words a task sorts at once; a longer text is taken alone.
CHUNK_BYTES = 12_000_000

# A task compares all sources of a language over some words: so many shares at
# most, and so many sources with all others.
TILE_SHARES, TILE_SOURCES = 100_000, 500

# Bytes of words stay, with A to Z in lower case; all others part words. Every
# byte of a character beyond ASCII belongs to a word.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else BLANK for b in range(256)).lower()


def numbered(groups: pa.ChunkedArray) -> np.ndarray:
    """A number of 64 bits for each text of ``groups``."""
    codes = groups.combine_chunks().dictionary_encode()
    known = [xxhash.xxh64_intdigest(group) for group in codes.dictionary.to_pylist()]
    return np.array(known, dtype=np.uint64)[codes.indices.to_numpy()]


def occurrences(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key: the place of its first occurrence, its occurrences, and the rows that it is in.

    ``rows`` rises, so that a stable sort leaves the rows of a key side by side.
    """
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    new_key = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    new_row = new_key | np.append(True, rows[1:] != rows[:-1])[: len(keys)]
    first = np.flatnonzero(new_key)
    documents = np.add.reduceat(new_row, first, dtype=np.int64) if len(first) else first
    return order[first], np.diff(first, append=len(keys)), documents


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Words]]:
    """Rows of ``lang``, ``source`` and ``text`` with their words, ``CHUNK_BYTES`` at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) > CHUNK_BYTES:
            table, waiting = pa.Table.from_batches(waiting), []
            yield table, Words(table["text"].to_pylist(), WORD_BYTES)
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, Words(table["text"].to_pylist(), WORD_BYTES)


def marked(keys: DataFrame) -> np.ndarray:
    """A table of bits, as bytes, with the places of all ``key`` values set; its size doesn't depend on their number."""
    place = F.col("key").bitwiseAND((1 << MARKS_LOG2) - 1)
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = keys.groupBy(F.shiftright(place, 6).alias("part")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << MARKS_LOG2 - 6, dtype="<i8")
    table[found["part"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint8)


def in_the_running(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which ``keys`` have their bit set."""
    places = keys & np.uint64(8 * len(marks) - 1)
    return marks[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1


def drop_given_up(words: Words, langs: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> None:
    """Drop the words with a prefix that was given up at one of the ``levels``."""
    for length, marks in levels:
        words.keep(in_the_running(mixed(words.prefixes(length) ^ langs[words.row]), marks))


def prefix_documents(texts: DataFrame, levels: list[tuple[int, np.ndarray]], length: int) -> DataFrame:
    """``key`` of each prefix of ``length`` bytes still in the running, and the number of its ``documents``."""
    known = texts.sparkSession.sparkContext.broadcast(levels)

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, words in chunks(batches):
            langs = numbered(table["lang"])
            drop_given_up(words, langs, known.value)
            keys = mixed(words.prefixes(length) ^ langs[words.row])
            first, _, documents = occurrences(keys, words.row)
            yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(documents)], ["key", "documents"])

    return texts.mapInArrow(of_texts, "key long, documents long").groupBy("key").agg(F.sum("documents").alias("documents"))


def word_counts(texts: DataFrame, levels: list[tuple[int, np.ndarray]]) -> DataFrame:
    """Occurrences ``n`` and ``documents`` of each complete word in the running, by ``lang`` and ``source``.

    Texts of one source are brought together first, so that a task counts few
    sources and hands on each word once for many documents. Large sources are
    split and small ones merged by size.
    """
    known = texts.sparkSession.sparkContext.broadcast(levels)

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, words in chunks(batches):
            langs = numbered(table["lang"])
            drop_given_up(words, langs, known.value)
            groups = mixed(langs + mixed(numbered(table["source"])))
            first, n, documents = occurrences(mixed(words.complete() ^ groups[words.row]), words.row)
            own = table.select(["lang", "source"]).take(pa.array(words.row[first])).combine_chunks()
            counts = pa.table([*own.columns, words.texts(first), n, documents], ["lang", "source", "term", "n", "documents"])
            yield from counts.to_batches()

    together = texts.hint("rebalance", "lang", "source")
    found = together.mapInArrow(of_texts, "lang binary, source binary, term binary, n long, documents long")
    return found.groupBy(*(F.col(c).cast("string").alias(c) for c in ("lang", "source", "term"))).agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )


def kept_terms(texts: DataFrame, least: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The words in at least ``least`` documents of their language.

    Returns ``lang``, ``term`` and occurrences ``lang_n``, and how often each
    ``source`` has them, ``n``, as a second table.
    """
    levels: list[tuple[int, np.ndarray]] = []
    for length in PREFIX_BYTES:
        kept = prefix_documents(texts, levels, length).where(F.col("documents") >= least)
        levels.append((length, marked(kept)))
    counts = written(word_counts(texts, levels), "word-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    return written(terms.where(F.col("documents") >= least).drop("documents"), "terms"), counts.drop("documents")


def share(n: str, total: str) -> Column:
    """One more than the billionths that ``n`` and one more make of ``total`` and all terms, rounded down."""
    return F.expr(f"1 + (cast({n} + 1 as decimal(20, 0)) * {SHARE}) div ({total} + terms)")


def distances(table: pa.Table, part: int) -> pa.Table:
    """How far each source of one ``part`` is from all others of its language, over the words of one tile.

    Rows without a word hold the share of words that a source lacks.
    """
    source, term = (table[name].combine_chunks().dictionary_encode() for name in ("source", "term"))
    row, share_of = source.indices.to_numpy(), table["share"].to_numpy()
    lacking = term.indices.is_null().to_numpy(zero_copy_only=False)
    shares = np.empty((len(source.dictionary), len(term.dictionary)), dtype=np.int64)
    shares[row[lacking]] = share_of[lacking, None]
    shares[row[~lacking], term.indices.drop_null().to_numpy()] = share_of[~lacking]
    found = []
    for i in np.unique(row[lacking & (table["part"].to_numpy() == part)]):
        value = ((shares[i] - shares) ** 2 // shares).sum(axis=1)
        others = np.flatnonzero(np.arange(len(shares)) != i)
        names = [source.dictionary.take(pa.array(ids)) for ids in (np.full(len(others), i), others)]
        found.append(pa.table([*names, pa.array(value[others])], names=["source", "item", "value"]))
    empty = pa.table({"source": pa.array([], pa.string()), "item": pa.array([], pa.string()), "value": pa.array([], pa.int64())})
    return pa.concat_tables([empty, *found])


def source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``value``, the distance of each ``source`` from each other one, ``item``, of its ``lang``.

    The words of a language are dealt to tiles; what the tiles find is added up.
    """
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count("*") * F.max("terms") / TILE_SHARES).alias("tiles"), F.ceil(F.count("*") / TILE_SOURCES).alias("parts")
    )
    sizes = sizes.select("lang", F.greatest("tiles", F.lit(1)).alias("tiles"), "parts")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = F.pmod(F.xxhash64("source"), F.col("parts")).alias("part")
    lacking = groups.join(sizes, "lang").withColumn("tile", every("tiles")).withColumn("turn", every("parts")).select(
        "lang", "tile", "turn", "source", own, F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, share("0", "total")).otherwise(1).alias("share"),
    )
    present = shares.join(sizes, "lang").withColumn("tile", F.pmod(F.xxhash64("term"), F.col("tiles"))).withColumn(
        "turn", every("parts")
    ).select("lang", "tile", "turn", "source", own, "term", "share")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = distances(table, key[2].as_py())
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    tiles = lacking.union(present).groupBy("lang", "tile", "turn")
    found = tiles.applyInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Which sources of a language write differently, and the words that set each apart.

    Every ``lang`` and ``source`` in ``docs`` is a group; nulls count as empty
    text, and each row is a document. Words are runs of letters A to Z and of
    characters beyond ASCII, lower case for A to Z. Only words in ``least``
    documents of the language count. A group's share of a word is smoothed, so
    that none is zero. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``: with ``part`` "pair", the distance to each other
    source of the language (0 without words); with "term", the ``top`` words that
    a group uses more than its language, by their weight. Ties go to the item
    that is first by its bytes.
    """
    plain = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    texts = docs.select(plain("lang"), plain("source"), F.col("text").cast("binary").alias("text"))
    binary = texts.select(F.col("lang").cast("binary").alias("lang"), F.col("source").cast("binary").alias("source"), "text")
    terms, counts = kept_terms(binary, least)
    used = written(counts.join(terms, ["lang", "term"]), "used-terms")
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = written(groups.fillna(0, ["total", "terms", "lang_total"]), "groups")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total").alias("share"), share("lang_n", "lang_total").alias("usual")
    )
    above = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(share - usual) * (share - usual) div usual").alias("value"),
    )
    pairs = source_distances(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(above.select("*", rank).where(F.col("rank") <= top))


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ in their words, by language."""
    return source_divergence(load(spark, data_dir, "documents"))
