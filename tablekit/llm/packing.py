"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.frames import free_name, load, written
from tablekit.llm.tokens import token_ids, tokenizer_file

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2

# Pieces packed together by one task. A group leaves a few sequences partly
# filled, so groups are large; their rows are narrow.
PIECES_PER_GROUP = 100_000


class OpenSequences:
    """Sequences with room left, found by a segment tree over remaining capacities.

    Leaf ``c`` of the tree holds the open sequences with exactly ``c`` tokens of
    room; an inner node tells whether any leaf below it holds one. The tightest
    sequence that fits a piece is the first filled leaf at or after its length,
    found in one walk up and one down.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.sequences[room].append(sequence)
        if len(self.sequences[room]) == 1:
            self._mark(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The tightest open sequence with room for ``length``, and its room."""
        filled, node = self.filled, length + self.leaves
        if not filled[node]:
            while node & 1 or not filled[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node <<= 1
                if not filled[node]:
                    node += 1
        room = node - self.leaves
        sequence = self.sequences[room].pop()
        if not self.sequences[room]:
            self._mark(room, -1)
        return sequence, room

    def _mark(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, by best-fit decreasing.

    Lengths are between 0 and ``capacity``. Equal lengths keep their order.
    """
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    tree, count = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        number, room = found
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            tree.add(number, room - length)
    return sequence, offset


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: few sequences, no gaps, none overfull.

    Every row of ``pieces`` has a length from 1 to ``capacity``; rows should be
    narrow and cheap to read twice, such as a written table. They are dealt
    evenly, whatever their keys, into groups of about ``PIECES_PER_GROUP``, and
    each group is packed by one task. Other columns stay, except that existing
    columns named ``sequence_id`` or ``offset`` are replaced. An empty table
    gives an empty table.
    """
    kept = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-kept.count() // PIECES_PER_GROUP))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        sequence, offset = best_fit(table[length].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 33
        table = table.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)

    schema = kept.schema.add("sequence_id", "long").add("offset", "long")
    return kept.repartition(groups).mapInArrow(assign, schema)


def document_pieces(ids: DataFrame, ids_col: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: ``piece``, ``start``, ``length``, ``ids``.

    ``ids_col`` holds packed ids. Only longer documents are cut: the first piece
    takes what is left over, all others are full. The other columns stay.
    """
    tokens = F.length(ids_col) / 4
    last = F.floor((tokens - 1) / capacity).cast("int")
    first = tokens.cast("long") - last * capacity
    cut = ids.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)))))
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece").cast("long") - 1) * capacity)
    length = F.when(F.col("piece") == 0, first).otherwise(capacity)
    part = F.substring(F.col(ids_col), (start * 4 + 1).cast("int"), (length * 4).cast("int"))
    return (
        cut.withColumns({"start": start, "length": length, "ids": part})
        .drop(*{ids_col} - {"ids"})
    )


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids`` of all documents.

    Every document ends with the end-of-text id; a null or empty text is that
    id alone.
    """
    end = F.lit(END_OF_TEXT.to_bytes(4, "little"))
    name = free_name(docs, "token_ids")
    encoded = docs.select("doc_id", token_ids(docs.sparkSession, F.col("text"), tokenizer_path).alias(name))
    return document_pieces(encoded.withColumn(name, F.concat(name, end)), name, capacity)


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset``.

    Texts are tokenised once; what is packed is a written table of piece
    lengths and checksums. ``training_sequences`` turns the plan into ids.
    """
    pieces = tokenised_pieces(docs, tokenizer_path, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(written(pieces, "pieces"), capacity=capacity)


def training_sequences(plan: DataFrame, pieces: DataFrame) -> DataFrame:
    """One row per sequence: its packed ``ids`` and the ``doc_ids`` in them, in order.

    ``plan`` comes from ``packed_documents`` and ``pieces`` from
    ``tokenised_pieces`` over the same documents, whose ids are unique. A
    sequence is bounded, so collecting its pieces is.
    """
    parts = plan.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return parts.groupBy("sequence_id").agg(members.alias("members")).select(
        "sequence_id",
        F.expr("aggregate(members, X'', (joined, m) -> concat(joined, m.ids))").alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents``, packed into sequences of 1,024 tokens."""
    docs = load(spark, data_dir, "documents")
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))
