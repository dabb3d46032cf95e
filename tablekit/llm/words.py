"""The words of many texts at once, as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLANK = 0x20

# Bits of the first bytes of eight, by their number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Other numbers of 64 bits, one for each, whose lowest bits depend on all."""
    numbers = numbers * MIX
    numbers ^= numbers >> np.uint64(32)
    numbers *= MIX
    return numbers ^ numbers >> np.uint64(29)


class Words:
    """The words of a list of texts in UTF-8: where each starts, its length, and the row it is from.

    ``letters`` gives for each byte the one that it counts as, or ``BLANK`` if it parts words.
    """

    def __init__(self, texts: list[bytes | None], letters: bytes):
        joined = b" ".join(text or b"" for text in texts).translate(letters)
        self.bytes = np.frombuffer(joined + bytes(8), dtype=np.uint8)
        inside = self.bytes[: len(joined)] != BLANK
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.start, self.length = edges[::2], edges[1::2] - edges[::2]
        ends = np.cumsum([len(text or b"") + 1 for text in texts])
        self.row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.start, ends), prepend=0))
        self.eights = np.ndarray(len(joined) + 1, dtype="<u8", buffer=self.bytes, strides=(1,))

    def prefixes(self, length: int) -> np.ndarray:
        """The first ``length`` bytes of each word, at most 8, as a number."""
        return self.eights[self.start] & FIRST_BYTES[np.minimum(self.length, length)]

    def complete(self) -> np.ndarray:
        """A number of 64 bits for each complete word."""
        found, longer, at = mixed(self.prefixes(8)), np.flatnonzero(self.length > 8), 8
        while len(longer):
            part = self.eights[self.start[longer] + at] & FIRST_BYTES[np.minimum(self.length[longer] - at, 8)]
            found[longer] = mixed(found[longer] + part + MIX)
            at += 8
            longer = longer[self.length[longer] > at]
        return found

    def keep(self, kept: np.ndarray) -> None:
        self.start, self.length, self.row = self.start[kept], self.length[kept], self.row[kept]

    def texts(self, chosen: np.ndarray) -> pa.Array:
        """The bytes of the ``chosen`` words."""
        start, length = self.start[chosen], self.length[chosen]
        ends = np.cumsum(length)
        places = np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.bytes[places])]
        return pa.BinaryArray.from_buffers(pa.binary(), len(chosen), buffers)
