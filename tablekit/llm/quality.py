"""Quality of texts: random-indexing word vectors, pooled, and a small calibrated network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.frames import load
from tablekit.llm.labelled import id_remainder, labelled_sample

FOLDS, HELD_OUT = 5, 0
GOOD_SCORE = 0.3

# Words share this many vectors by hash, so the vectors keep one size at any
# amount of text; each has so many dimensions.
WORD_SLOTS, DIMENSIONS = 8_192, 32
# Every word adds its index vector to the words up to so many places away. An
# index vector has so many places that are not 0, each 1 or -1.
REACH, MARKS = 2, 2
REMEMBERED_WORDS = 300_000
WORDS_AT_ONCE = 100_000

TOKEN = re.compile(r"\w+|[^\w\s]+")


class Slots(dict):
    """The vector slot of a word."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        slot = self[word] = zlib.crc32(word.encode()) % WORD_SLOTS
        return slot


SLOTS = Slots()


def word_slots(text: str | None) -> np.ndarray:
    tokens = TOKEN.findall(text or "")
    return np.fromiter(map(SLOTS.__getitem__, tokens), dtype=np.int64, count=len(tokens))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each slot, the places of its index vector that are not 0, and their signs."""
    chance = np.random.default_rng(17)
    return (
        chance.integers(0, DIMENSIONS, (MARKS, WORD_SLOTS)),
        chance.choice([-1.0, 1.0], (MARKS, WORD_SLOTS)),
    )


def context_sums(texts: Iterator[str | None]) -> np.ndarray:
    """For each slot, the sum of the index vectors of the words around its words."""
    places, signs = index_vectors()
    total = np.zeros(WORD_SLOTS * DIMENSIONS)

    def add(slots: np.ndarray) -> None:
        for away in range(1, REACH + 1):
            for word, near in ((slots[away:], slots[:-away]), (slots[:-away], slots[away:])):
                for place, sign in zip(places, signs):
                    total[:] += np.bincount(word * DIMENSIONS + place[near], sign[near], len(total))

    held, size = [], 0
    # A slot number past the end would be needed to part the texts; instead, the
    # few pairs that reach from one text into the next are part of the sums.
    for text in texts:
        held.append(word_slots(text))
        size += len(held[-1])
        if size > WORDS_AT_ONCE:
            add(np.concatenate(held))
            held, size = [], 0
    if size > REACH:
        add(np.concatenate(held))
    return total


def _summed(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(WORD_SLOTS * DIMENSIONS)
    for part in parts:
        total += part
    yield pa.RecordBatch.from_pydict({"sums": [zlib.compress(total.astype("<f4").tobytes(), 1)]})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all word slots, of length 1 or 0, from every text of ``docs``.

    Each task sums its own texts; the sums, a fixed size each, are added up by
    a few tasks before the driver adds the rest.
    """

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _summed(iter([context_sums(t for b in batches for t in b.column(0).to_pylist())]))

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _summed(np.frombuffer(zlib.decompress(s), "<f4") for b in batches for s in b.column(0).to_pylist())

    sums = docs.select("text").mapInArrow(of_texts, "sums binary").repartition(8).mapInArrow(of_sums, "sums binary")
    total = sum(np.frombuffer(zlib.decompress(row.sums), "<f4").astype(float) for row in sums.collect())
    vectors = np.reshape(total, (WORD_SLOTS, DIMENSIONS))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(slots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors; zeros without words."""
    total, squares = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for first in range(0, len(slots), WORDS_AT_ONCE):
        part = vectors[slots[first : first + WORDS_AT_ONCE]]
        total += part.sum(axis=0)
        squares += np.einsum("ij,ij->j", part, part)
    count = max(1, len(slots))
    mean = total / count
    return np.concatenate([mean, np.sqrt(np.maximum(0, squares / count - mean * mean))])


class QualityModel(NamedTuple):
    """Word vectors and a two-layer network whose output is divided by a fitted temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float

    def signal(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh((features - self.centre) / self.scale @ self.hidden + self.hidden_bias)
        return inner @ self.output + self.output_bias

    def score(self, texts: pd.Series) -> np.ndarray:
        features = np.array([pooled(word_slots(t), self.vectors) for t in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(self.signal(features) / self.temperature, -30, 30)))


def fit_network(vectors: np.ndarray, features: np.ndarray, target: np.ndarray, units: int = 24, rounds: int = 400) -> QualityModel:
    """Trains on four fifths of the rows and fits the temperature on the rest."""
    chance = np.random.default_rng(5)
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    order = chance.permutation(len(target))
    train, rest = order[len(order) // 5 :], order[: len(order) // 5]
    weights = [
        chance.normal(0, features.shape[1] ** -0.5, (features.shape[1], units)), np.zeros(units),
        chance.normal(0, units**-0.5, units), np.zeros(1),
    ]
    x, y = (features[train] - centre) / scale, target[train]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        inner = np.tanh(x @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3][0], -30, 30))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - inner * inner)
        slopes = [x.T @ back, back.sum(axis=0), inner.T @ error, np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-5 * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope * slope
            weights[i] -= 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, centre, scale, *weights[:3], float(weights[3][0]), 1.0)
    return model._replace(temperature=fit_temperature(model.signal(features[rest]), target[rest]))


def fit_temperature(signal: np.ndarray, target: np.ndarray) -> float:
    """The temperature under which the target is likeliest; 1 without rows."""
    if not len(target):
        return 1.0
    choices = np.geomspace(0.25, 8, 41)
    losses = [np.logaddexp(0, np.where(target == 1, -1, 1) * signal / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_quality(docs: DataFrame, sample: DataFrame) -> QualityModel:
    """Word vectors from all ``docs`` and a network fitted on ``text`` and ``target`` of ``sample``.

    If the sample has no rows or one kind of label only, every text gets the
    share of good rows, or 0.5 without rows.
    """
    vectors = word_vectors(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(word_slots(t), vectors).tolist() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["features", "target"])

    rows = sample.select("text", "target").mapInArrow(features, "features array<double>, target int").toPandas()
    target = rows["target"].to_numpy(dtype=float)
    if not len(target) or target.min() == target.max():
        size, share = 2 * DIMENSIONS, np.clip(target.mean() if len(target) else 0.5, 0.01, 0.99)
        flat = [np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1), np.zeros(1)]
        return QualityModel(vectors, *flat, float(np.log(share / (1 - share))), 1.0)
    return fit_network(vectors, np.array(rows["features"].tolist()), target)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that ``text`` is of good quality; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    return score(text)


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model fitted on labelled documents outside the held-out fold."""
    usable = id_remainder(F.col("doc_id"), FOLDS) != HELD_OUT
    return fit_quality(docs, labelled_sample(docs, labels, "quality", usable))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, scored by a model that never saw the held-out fold."""
    docs = load(spark, data_dir, "documents")
    model = quality_model(docs, load(spark, data_dir, "labels"))
    return docs.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
