"""Byte-level BPE on a sentencepiece model built directly from a vocabulary of ranks."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tablekit.llm.frames import load
from tablekit.llm.tokens import SPLIT_PATTERN, PieceEncoder, blank_tokens, byte_alphabet, tokenizer_file


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: base64 token and rank per line."""
    lines = (line.split() for line in vocabulary.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model with the tokens of ``ranks`` as pieces.

    Bytes are mapped to printable characters and scored by negative rank, so
    the model merges in rank order. Piece ``i`` is the ``i``-th token by rank.
    Text is left as it is: no normalisation, no added or escaped blanks.
    """
    shown = byte_alphabet()
    model = model_pb2.ModelProto()
    for token in sorted(ranks, key=ranks.__getitem__):
        model.pieces.add(piece="".join(map(shown.__getitem__, token)), score=-ranks[token])
    unknown = model_pb2.ModelProto.SentencePiece.UNKNOWN
    model.pieces.add(piece="<unk>", score=-len(ranks), type=unknown)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes pre-tokens with the sentencepiece model and decodes ids to bytes."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(vocabulary)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))
        self.split = regex.compile(pattern)
        # No UTF-8 text has the byte 0xFF, so it can stand between pre-tokens. As
        # a line feed it is unknown to the model, and no merge reaches over it.
        self.shown = {b: ord(c) for b, c in byte_alphabet().items()} | {0xFF: ord("\n")}
        to_byte = {c: b for b, c in byte_alphabet().items()}
        # A piece's number is its place by rank; ranks may leave numbers out.
        by_rank = sorted(self.ranks.values())
        self.unknown = len(by_rank)
        self.rank_of = np.array(by_rank, dtype="<u4")
        self.token = {
            rank: bytes(map(to_byte.__getitem__, self.model.id_to_piece(i))) for i, rank in enumerate(by_rank)
        }
        # Tokens that merges in rank order never reach; a pre-token that is one takes its rank.
        self.unmerged = {t for t in self.ranks if b"\xff" not in t and len(self._merge(t)) != 1}
        self.encode = PieceEncoder(self._encode, blank_tokens(self.ranks))

    def _merge(self, tokens: bytes) -> np.ndarray:
        """Ids of pre-tokens that are joined by 0xFF."""
        found = np.array(self.model.encode(tokens.decode("latin-1").translate(self.shown)), dtype=np.int64)
        return self.rank_of[found[found != self.unknown]]

    def _encode(self, text: str) -> np.ndarray:
        tokens = [t.encode() for t in self.split.findall(text)]
        if self.unmerged.isdisjoint(tokens):
            return self._merge(b"\xff".join(tokens))
        whole = [np.array([self.ranks[t]], "<u4") if t in self.unmerged else self._merge(t) for t in tokens]
        return np.concatenate(whole)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, array("I", packed)))


@lru_cache(maxsize=2)
def _coder(vocabulary: bytes) -> ByteBpe:
    return ByteBpe(vocabulary)


class BpeColumns:
    """Column functions of one vocabulary: ``encode`` text to packed ids, ``decode`` them to bytes.

    Packed ids are little-endian unsigned 32-bit integers. A null text counts
    as empty. The vocabulary file, of fixed size, is sent to the executors.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as file:
            vocabulary = spark.sparkContext.broadcast(file.read())

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            coder = _coder(vocabulary.value)
            for texts in batches:
                yield pd.Series([coder.encode(t) for t in texts], dtype=object)

        @F.pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            coder = _coder(vocabulary.value)
            for packed in batches:
                yield pd.Series([coder.decode(p or b"") for p in packed], dtype=object)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    bpe = BpeColumns(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = load(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return docs.withColumn("decoded", bpe.decode(F.col("ids"))).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
