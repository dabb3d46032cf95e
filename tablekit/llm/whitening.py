"""Whitening of vectors by principal components from an exact characteristic polynomial.

Components are counted in whole units, so that the scatter of a table is a matrix
of whole numbers, free of rounding at any number of rows. Its characteristic
polynomial is computed modulo many primes, each in a task, and put together by
the Chinese remainder theorem. The polynomial's roots are the variances; each is
enclosed by exact counts of the roots above a bound, and its component is the
null space of the scatter less the root, found by inverse iteration with many
digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import accumulate, pairwise
from math import isqrt, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.exact import exact_product, whole, within_long
from tablekit.llm.frames import load, written
from tablekit.llm.vector_blocks import finite

COMPONENTS = 32

# A component is counted in units of 1/64. An offset added to all would change nothing.
UNITS = 64
# Whitened components are about 1; their covariance is measured in these units.
WHITENED_UNITS = 1 << 20

# Bits of the sum of all roots when they are enclosed, and digits of the inverse iteration.
ROOT_BITS, DIGITS, ITERATIONS = 200, 90, 2

# Bytes of a number in a table of sums; units are held within 62 bits.
SUM_BYTES, MOST_UNITS = 32, 2.0**62


class Moments(NamedTuple):
    """Number of vectors, and sums of their components and of the products of each two, in whole units."""

    count: int
    sums: np.ndarray
    products: np.ndarray

    def scatter(self) -> np.ndarray:
        """The covariance times the square of ``count``: whole numbers."""
        return self.count * self.products - np.outer(self.sums, self.sums)


class Whitening(NamedTuple):
    """What turns a vector into whitened components."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def whole_units(vectors: np.ndarray, units: float) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * units), -MOST_UNITS, MOST_UNITS)


def rows_of(batch: pa.RecordBatch, column: int) -> np.ndarray:
    """An array column of equally long lists as rows."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def packed(totals: np.ndarray) -> pa.RecordBatch:
    joined = b"".join(int(total).to_bytes(SUM_BYTES, "little", signed=True) for total in totals)
    return pa.RecordBatch.from_pydict({"totals": [joined]})


def unpacked(totals: bytes) -> np.ndarray:
    parts = range(0, len(totals), SUM_BYTES)
    return np.array([int.from_bytes(totals[i : i + SUM_BYTES], "little", signed=True) for i in parts], dtype=object)


def moments(vectors: DataFrame, size: int, units: float = UNITS) -> Moments:
    """The moments of column ``vector``, whose arrays all have ``size`` finite components.

    Each task sends its sums, a few tasks add them up, and the last few sums
    come to the driver: their number depends on ``size`` alone.
    """

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((size + 1) ** 2, dtype=object)
        for batch in batches:
            if batch.num_rows:
                rows = whole_units(rows_of(batch, 0), units)
                rows = np.column_stack([np.ones(len(rows)), rows])
                totals += exact_product(rows.T, rows).ravel().astype(object)
        yield packed(totals)

    def of_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((size + 1) ** 2, dtype=object)
        for batch in batches:
            for part in batch.column(0).to_pylist():
                totals += unpacked(part)
        yield packed(totals)

    parts = vectors.select("vector").mapInArrow(of_vectors, "totals binary").repartition(8)
    rows = parts.mapInArrow(of_totals, "totals binary").collect()
    total = sum(unpacked(bytes(row.totals)) for row in rows).reshape(size + 1, size + 1)
    return Moments(total[0, 0], total[0, 1:], total[1:, 1:])


def primes_below(limit: int, least_product: int) -> list[int]:
    """The largest primes below ``limit`` whose product is above ``least_product``."""
    small = np.ones(isqrt(limit) + 1, dtype=bool)
    small[:2] = False
    for i in range(2, isqrt(len(small)) + 1):
        small[i * i :: i] = False
    found, end, width = [], limit, 1 << 16
    while prod(found) <= least_product:
        first = end - width
        prime = np.ones(width, dtype=bool)
        for divisor in np.flatnonzero(small):
            prime[-first % divisor :: divisor] = False
        found += (first + np.flatnonzero(prime)[::-1]).tolist()
        end = first
    products = accumulate(found, int.__mul__)
    return found[: next(i for i, p in enumerate(products, 1) if p > least_product)]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial modulo a prime below 2**31.

    The matrix is brought to Hessenberg form by similar transformations; the
    polynomials of its leading parts then follow from each other.
    """
    a, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        filled = np.flatnonzero(a[k:, k - 1])
        if not len(filled):
            continue
        swap, back = [k, k + filled[0]], [k + filled[0], k]
        a[swap] = a[back]
        a[:, swap] = a[:, back]
        factors = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, prime) % prime
        a[k + 1 :] = (a[k + 1 :] - factors[:, None] * a[k] % prime) % prime
        a[:, k] = (a[:, k] + (a[:, k + 1 :] * factors % prime).sum(axis=1)) % prime
    found = np.zeros((size + 1, size + 1), dtype=np.int64)
    found[0, 0], below = 1, np.ones(size, dtype=np.int64)
    for k in range(size):
        below[:k] = below[:k] * a[k, k - 1] % prime
        weights = a[: k + 1, k] * below[: k + 1] % prime
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % prime).sum(axis=0)) % prime
    return found[size]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a symmetric matrix of whole numbers without negative roots.

    No coefficient exceeds the product of one and each root, which is largest
    if all roots are equal. One prime is a row, so tasks share them.
    """
    size = len(scatter)
    largest = (int(np.trace(scatter)) // size + 2) ** size
    primes = primes_below(2**31, 2 * largest)

    def of_primes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(0).to_pylist()
            rows = [polynomial_modulo(scatter, prime).tolist() for prime in given]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["prime", "coefficients"])

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(spark.sparkContext.defaultParallelism)
    rows = table.mapInArrow(of_primes, "prime long, coefficients array<long>").collect()
    modulus, total = prod(primes), np.zeros(size + 1, dtype=object)
    for row in rows:
        others = modulus // row.prime
        total += np.array(row.coefficients, dtype=object) * (others * pow(others, -1, row.prime))
    return [c - modulus if 2 * c > modulus else c for c in (total % modulus).tolist()]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``, a positive whole number; all roots must be real.

    The polynomial is moved by ``bound``. As its roots are real, as many are
    positive as its coefficients change their sign.
    """
    rest, moved = [c * bound**k for k, c in enumerate(polynomial)][::-1], []
    while rest:
        rest = list(accumulate(rest))
        moved.append(rest.pop())
    return sum((a > 0) != (b > 0) for a, b in pairwise(filter(None, moved)))


def enclosed_root(polynomial: list[int], number: int, limit: int) -> int:
    """The largest whole number below root ``number`` (1 is the largest root), or 0; no root exceeds ``limit``."""
    low, high = 0, limit + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if roots_above(polynomial, middle) >= number else (low, middle)
    return low


def null_vector(matrix: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The direction that an almost singular matrix of decimals sends next to zero, by inverse iteration."""
    vector = start
    for _ in range(ITERATIONS):
        a = np.column_stack([matrix, vector])
        for k in range(len(matrix)):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
        vector = a[:, -1]
        for k in reversed(range(len(matrix))):
            vector[k] = (vector[k] - a[k, k + 1 : -1] @ vector[k + 1 :]) / a[k, k]
        vector = vector / max(abs(vector))
    return vector


def principal_components(spark: SparkSession, scatter: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest roots of ``scatter`` above zero, at most ``components``, and a unit vector for each as rows.

    Each root is found by a task of its own. Equal roots share a null space: all
    vectors are made orthogonal to the earlier ones.
    """
    size, trace = len(scatter), int(np.trace(scatter))
    bits = max(0, ROOT_BITS - trace.bit_length())
    coefficients = characteristic_polynomial(spark, scatter)
    polynomial = [c << bits * (size - k) for k, c in enumerate(coefficients)]

    def of_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            below = enclosed_root(polynomial, number, trace << bits)
            if not below:
                continue
            with localcontext(prec=DIGITS):
                root = Decimal(2 * below + 1) / 2 ** (bits + 1)
                decimals = np.frompyfunc(Decimal, 1, 1)
                start = decimals(np.random.default_rng(number).normal(size=size))
                vector = null_vector(decimals(scatter) - np.diag([root] * size), start)
                yield pa.RecordBatch.from_pydict({"number": [number], "root": [str(root)], "vector": [[str(v) for v in vector]]})

    numbers = spark.range(1, min(components, size) + 1, numPartitions=min(components, size))
    rows = sorted(numbers.mapInArrow(of_numbers, "number long, root string, vector array<string>").collect())
    vectors: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        for row in rows:
            vector = np.array([Decimal(v) for v in row.vector], dtype=object)
            for earlier in vectors:
                vector = vector - (vector @ earlier) * earlier
            vectors.append(vector / (vector @ vector).sqrt())
        roots = np.array([Decimal(row.root) for row in rows], dtype=object)
    return roots, np.array(vectors, dtype=object).reshape(-1, size)


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Means and principal components of all ``vectors``, whose arrays have ``size`` finite components."""
    found = moments(vectors, size)
    scatter = found.scatter()
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(found.count, found.sums, np.zeros((size, 0)), np.zeros(0))
    roots, units = principal_components(vectors.sparkSession, scatter, components)
    with localcontext(prec=DIGITS):
        directions = np.array([vector / root.sqrt() for root, vector in zip(roots, units)]).astype(np.float64)
        return Whitening(found.count, found.sums, directions.reshape(-1, size).T, (roots / trace).astype(np.float64))


def whitened(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``id``, ``deviation`` and array ``whitened`` of every row of ``vectors`` (``id``, ``vector``).

    ``deviation`` is the squared distance from the mean, in whole units times
    the number of fitted vectors; beyond the range of a long it is its end.
    """
    sums = np.array(fit.sums, dtype=np.float64)

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            units = whole_units(rows_of(batch, 1), UNITS)
            largest = np.abs(units).max() * fit.count + np.abs(sums).max()
            apart = whole(units, largest**2 * len(sums)) * fit.count - whole(fit.sums, largest**2 * len(sums))
            values = (apart.astype(np.float64) @ fit.directions).ravel()
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * fit.directions.shape[1]
            columns = [batch.column(0), pa.array(within_long((apart * apart).sum(axis=1))), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    return vectors.select("id", "vector").mapInArrow(of_vectors, "id long, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable row of ``vectors`` (``id`` long, ``vector``) in its first whitened components.

    Returns a row for each vector and component: ``id``, ``component`` from 1 by
    falling variance, ``n`` fitted vectors, ``deviation``, ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest difference between the covariance of the
    result and the identity. Vectors that are null, empty or hold a null or a
    number that is not finite are left out. So are vectors of another length
    than most, with which they have no covariance. Components without variance
    can't be whitened and give no rows; equal vectors alone thus give none.
    """
    rows = written(vectors.select(F.col("id").cast("long"), "vector").where(finite(F.col("vector"))), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 1
    rows = rows.where(F.size("vector") == size)
    fit = fit_whitening(rows, size, components)
    kept = fit.directions.shape[1]
    result = written(whitened(rows, fit), "whitened")
    error = 0.0
    if kept:
        spread = moments(result.select(F.col("whitened").alias("vector")), kept, WHITENED_UNITS)
        covariance = spread.scatter() / (spread.count * WHITENED_UNITS) ** 2
        error = float(np.abs(covariance.astype(np.float64) - np.eye(kept)).max())
    shares = F.array(*map(F.lit, fit.explained.tolist())) if kept else F.array(F.lit(0.0))
    return result.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "id",
        (F.col("place") + 1).alias("component"),
        F.lit(int(fit.count)).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable ``embeddings`` in their first 32 whitened components."""
    vectors = load(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whitened_components(vectors).withColumnRenamed("id", "vec_id")
