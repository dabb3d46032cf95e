"""Arithmetic on whole numbers without rounding."""

from __future__ import annotations

import numpy as np

LONGS = np.iinfo(np.int64)


def whole(numbers: np.ndarray, largest: float) -> np.ndarray:
    """``numbers`` without fractions as longs, or as Python's integers if results up to ``largest`` need them."""
    return numbers.astype(np.int64) if largest < 2**62 else np.frompyfunc(int, 1, 1)(numbers)


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right`` of whole numbers held as doubles, with no rounding at any size.

    Sums that stay below 2**53 are exact in double precision, which is fastest.
    """
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[-1])
    if largest < 2**53:
        return (left @ right).astype(np.int64)
    return whole(left, largest) @ whole(right, largest)


def within_long(numbers: np.ndarray) -> np.ndarray:
    """``numbers`` as longs; those beyond the range of a long become its nearest end."""
    return numbers if numbers.dtype == np.int64 else np.clip(numbers, LONGS.min, LONGS.max).astype(np.int64)
