"""Token ids of whole texts, with the pieces between blanks encoded once and remembered."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A text may be cut before a blank if the blank has white space on one side at
# most: no token of the split pattern reaches over such a place.
UNSAFE_BLANK = re.compile(r"\s (?!\S)")
SAFE_BLANK = re.compile(r" (?=\S)")

# Characters of remembered pieces; beyond it a worker starts its memory anew.
REMEMBERED_CHARS = 2_000_000


def pieces_of(text: str) -> list[str]:
    """``text`` cut at its blanks; every piece but the first had one blank before it."""
    return SAFE_BLANK.split(text) if UNSAFE_BLANK.search(text) else text.split(" ")


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of the pieces seen.

    ``encode`` maps a text to its ids (little-endian unsigned 32-bit), and
    ``blank[i]`` tells whether the token with id ``i`` begins with a blank. The
    ids of a text are the joined bytes of its pieces.
    """

    def __init__(self, encode: Callable[[str], np.ndarray], blank: np.ndarray):
        self.encode, self.blank = encode, blank
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = pieces_of(text)
        new = list(set(rest).difference(self.known))
        if new:
            if self.chars > REMEMBERED_CHARS:
                self.known, self.chars = {}, 0
                new = list(set(rest))
            self.known.update(zip(new, self._encode_all(new)))
            self.chars += sum(map(len, new))
        return self.encode(first).tobytes() + b"".join(map(self.known.__getitem__, rest))

    def _encode_all(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with its blank, from one call where that shows where they begin."""
        text = " " + " ".join(pieces)
        ids = self.encode(text)
        starts = np.flatnonzero(self.blank[ids])
        if len(starts) != len(pieces) or text.count(" ") != len(pieces):
            return [self.encode(" " + piece).tobytes() for piece in pieces]
        joined, cuts = ids.tobytes(), [*(starts * 4).tolist(), 4 * len(ids)]
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def blank_tokens(ranks: dict[bytes, int]) -> np.ndarray:
    """By id: whether the token begins with a blank."""
    blank = np.zeros(max(ranks.values()) + 1, dtype=bool)
    blank[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
    return blank


@lru_cache(maxsize=2)
def _ranked_encoder(vocabulary: bytes) -> PieceEncoder:
    """An encoder for the vocabulary of a byte-level ``tokenizer.json`` file.

    Its ids are merge ranks, so the ids of a text follow from the vocabulary alone.
    """
    to_byte = {c: b for b, c in byte_alphabet().items()}
    special = {t["content"] for t in json.loads(vocabulary)["added_tokens"]}
    ranks = {
        bytes(to_byte[c] for c in token): rank
        for token, rank in json.loads(vocabulary)["model"]["vocab"].items()
        if token not in special
    }
    coding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return PieceEncoder(lambda text: np.array(coding.encode_ordinary(text), dtype="<u4"), blank_tokens(ranks))


def token_ids(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Packed ids (binary, little-endian unsigned 32-bit) of ``text``; null is empty.

    ``tokenizer_path`` is a byte-level BPE ``tokenizer.json`` whose ids are its
    merge ranks; its special tokens' strings are ordinary text. The file, a few
    megabytes at any input size, is read once here and sent to the executors.
    """
    with open(tokenizer_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _ranked_encoder(vocabulary.value)
        for texts in batches:
            yield pd.Series([encoder(t) for t in texts], dtype=object)

    return encode(text)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of tokenizer file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
