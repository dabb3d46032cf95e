"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, speech verb or other. A
chain of transducers then rewrites the symbols of a clause: an offence that is
denied, quoted or aimed at someone becomes a symbol of its own. The last
transducer turns symbols into weights. The chain is composed into one machine;
another reads its output backwards, for offences with their target behind them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.frames import load
from tablekit.llm.labelled import id_remainder, labelled_sample

FOLDS, HELD_OUT = 3, 1
TOXIC_SCORE = 0.7

# Words of the grammar that hold for any corpus; offences are also learned from
# labels. Words of context are English, French, German and Spanish.
INSULTS = "idiot moron stupid scum loser pathetic worthless trash disgusting clown bastard filthy vermin".split()
THREATS = "kill hurt destroy beat strangle murder shoot stab".split()
TARGETS = (
    "you your yours he him his she her they them their those these people everyone "
    "tu te toi ton ta tes vous votre vos il elle ils elles lui eux leur leurs ces ceux gens "
    "du dich dir dein deine deinen deiner ihr euch euer eure er ihn ihm sie ihnen diese dieser leute alle "
    "tú ti usted ustedes vosotros vosotras él ella ellos ellas su sus esos esas estos estas gente todos"
).split()
NEGATIONS = (
    "not no never neither nor without isn't aren't wasn't don't doesn't didn't cannot can't "
    "ne pas jamais aucun aucune sans ni non n'est n'es n'êtes n'était n'a n'ai n'ont "
    "nicht kein keine keinen keinem keiner nie niemals ohne weder "
    "nunca jamás sin tampoco ningún ninguna"
).split()
SPEECH = (
    "said says say wrote writes called calls quoted quotes claimed claims reported tells told "
    "dit disait disent écrit écrivait appelle appelé cite cité affirme affirmé déclare déclaré raconte "
    "sagt sagte sagen schreibt schrieb nennt nannte zitiert zitierte behauptet behauptete erzählt erzählte "
    "dice dijo decía dicen escribe escribió llama llamó cita citó afirma afirmó contó"
).split()

TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)*|[.!?;:\n]")
BREAKS = frozenset(".!?;:\n")

# Beginnings of words that are counted along with the words, for inflected forms.
STEM_LENGTHS = (4, 5, 6)
# Offences learned from labels, and how a word earns its place: toxic documents
# with it, and the log of how much likelier it is in a toxic document.
LEARNED_OFFENCES, LEAST_DOCUMENTS, LEAST_LOG_RATIO = 5_000, 4, 2.5
REMEMBERED_WORDS = 300_000


class Transducer(NamedTuple):
    """``arcs[state, symbol]`` is the next state and the symbol put out; state 0 begins a clause."""

    states: int
    arcs: dict[tuple[int, str], tuple[int, str]]


def within_reach(opener: str, reach: int, renamed: dict[str, str]) -> Transducer:
    """Renames symbols that come at most ``reach`` words after an ``opener``."""
    arcs = {}
    for state in range(reach + 1):
        arcs[state, opener] = (reach, opener)
        for symbol in SYMBOLS - {opener}:
            arcs[state, symbol] = (max(0, state - 1), renamed.get(symbol, symbol) if state else symbol)
    return Transducer(reach + 1, arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds what ``first`` puts out to ``second``."""
    arcs = {}
    for a, b, symbol in product(range(first.states), range(second.states), SYMBOLS):
        after, middle = first.arcs[a, symbol]
        last, out = second.arcs[b, middle]
        arcs[a * second.states + b, symbol] = (after * second.states + last, out)
    return Transducer(first.states * second.states, arcs)


# How much of an offence's own weight counts in each setting.
SETTINGS = {
    "insult": 0.8, "threat": 0.6, "denied_insult": 0.3, "denied_threat": 0.1, "quoted_insult": 0.5,
    "quoted_threat": 0.3, "aimed_insult": 1.5, "aimed_threat": 1.5,
}
SYMBOLS = frozenset({*SETTINGS, "target", "negation", "speech", "word"})
AIMED = within_reach("target", 4, {"insult": "aimed_insult", "threat": "aimed_threat"})
CLAUSE_GRAMMAR = compose(
    compose(
        within_reach("negation", 3, {"insult": "denied_insult", "threat": "denied_threat"}),
        within_reach("speech", 8, {"insult": "quoted_insult", "threat": "quoted_threat"}),
    ),
    AIMED,
)


def clause_weight(clause: list[tuple[str, float]]) -> float:
    """Summed weight of a clause, given as symbols and own weights of its words."""
    state, read, weight = 0, [], 0.0
    for symbol, own in clause:
        state, out = CLAUSE_GRAMMAR.arcs[state, symbol]
        read.append((out, own))
    state = 0
    for symbol, own in reversed(read):
        state, out = AIMED.arcs[state, symbol]
        weight += own * SETTINGS.get(out, 0.0)
    return weight


class Lexicon(dict):
    """Symbol and weight of a word, looked up by the word or its longest known beginning."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned
        self.fixed = {w: ("insult", 3.0) for w in INSULTS} | {w: ("threat", 3.0) for w in THREATS}
        for symbol, words in (("target", TARGETS), ("negation", NEGATIONS), ("speech", SPEECH)):
            self.fixed |= dict.fromkeys(words, (symbol, 0.0))

    def __missing__(self, word: str) -> tuple[str, float]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        known = self.fixed.get(word)
        if known is None:
            weights = [self.learned[term] for term in terms_of(word) if term in self.learned]
            known = ("insult", max(weights)) if weights else ("word", 0.0)
        self[word] = known
        return known


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, which are marked by ``*``."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


class ClauseScorer:
    """Weights of the matched clauses of a text."""

    def __init__(self, learned: dict[str, float]):
        self.lexicon = Lexicon(learned)

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Summed weight, heaviest clause, and summed weight per 100 words, all as logs."""
        tokens = TOKEN.findall((text or "").lower())
        read = list(map(self.lexicon.__getitem__, tokens))
        if not any(weight for _, weight in read):
            return 0.0, 0.0, 0.0
        ends = [n for n, token in enumerate(tokens) if token in BREAKS]
        clauses = [read[first:end] for first, end in zip([0, *(n + 1 for n in ends)], [*ends, len(read)])]
        clauses = [clause_weight(clause) if any(own for _, own in clause) else 0.0 for clause in clauses]
        total = sum(clauses)
        return float(np.log1p(total)), float(np.log1p(max(clauses))), float(np.log1p(100 * total / len(tokens)))


class ToxicityModel(NamedTuple):
    """Learned offences and the weights that turn clause features into a probability."""

    offences: dict[str, float]
    weights: tuple[float, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        signal = features @ np.array(self.weights[1:]) + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(signal, -30, 30)))


def learned_offences(sample: DataFrame) -> dict[str, float]:
    """Terms that mark toxic documents of the sample, with the log of how much likelier they are there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, target in zip(*(column.to_pylist() for column in batch.columns)):
                words = set(TOKEN.findall((text or "").lower()))
                (toxic if target else clean).update({term for word in words for term in terms_of(word)})
        terms = list(toxic)
        yield pa.RecordBatch.from_pydict(
            {"term": terms, "toxic": [toxic[t] for t in terms], "clean": [0] * len(terms)}
        )
        terms = list(clean)
        yield pa.RecordBatch.from_pydict(
            {"term": terms, "toxic": [0] * len(terms), "clean": [clean[t] for t in terms]}
        )

    totals = sample.agg(F.sum("target").alias("toxic"), F.sum(1 - F.col("target")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return {}
    ratio = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("clean") + 0.5) / (totals.clean + 1))
    counts = sample.mapInArrow(count, "term string, toxic long, clean long")
    best = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_DOCUMENTS)
        .withColumn("ratio", ratio)
        .where(F.col("ratio") >= LEAST_LOG_RATIO)
        .orderBy(F.desc("toxic"), "term")
        .limit(LEARNED_OFFENCES)
    )
    return {row.term: row.ratio for row in best.collect()}


def logistic(features: np.ndarray, target: np.ndarray, rounds: int = 50) -> tuple[float, ...]:
    """Weights of a logistic regression, the constant first, by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        ridge = 0.1 * np.eye(x.shape[1])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (target - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def clause_features(text: Column, offences: dict[str, float]) -> Column:
    """The clause features of ``text`` as an array of doubles; zeros for a null or clean text."""

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _scorer(tuple(offences.items()))
        for texts in batches:
            yield pd.Series([scorer.features(t) for t in texts], dtype=object)

    return features(text)


@lru_cache(maxsize=1)
def _scorer(offences: tuple[tuple[str, float], ...]) -> ClauseScorer:
    return ClauseScorer(dict(offences))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learns offences and feature weights from ``text`` and ``target`` of a bounded sample.

    Without toxic or without clean rows, the grammar's own words and fixed
    weights are used.
    """
    offences = learned_offences(sample)
    rows = sample.select(clause_features(F.col("text"), offences).alias("features"), "target").collect()
    target = np.array([row.target for row in rows], dtype=float)
    if not len(target) or target.min() == target.max():
        return ToxicityModel(offences, (-4.0, 1.0, 1.0, 0.5))
    return ToxicityModel(offences, logistic(np.array([row.features for row in rows]), target))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that ``text`` is toxic; a null text counts as empty."""
    constant, *weights = model.weights
    features = clause_features(text, model.offences)
    signal = F.aggregate(
        F.zip_with(features, F.array(*map(F.lit, weights)), lambda f, w: f * w), F.lit(constant), lambda s, x: s + x
    )
    return 1 / (1 + F.exp(-signal))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model fitted on labelled documents outside the held-out fold."""
    usable = id_remainder(F.col("doc_id"), FOLDS) != HELD_OUT
    return fit_toxicity(labelled_sample(docs, labels, "toxic", usable))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, scored by a model that never saw the held-out fold."""
    docs = load(spark, data_dir, "documents")
    model = toxicity_model(docs, load(spark, data_dir, "labels"))
    return docs.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
