"""Source divergence against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tablekit.llm import divergence
from tablekit.llm.frames import prepare

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, top):
    """Every value with Python's integers, straight from the definition."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    groups = {(lang or "", source or "") for lang, source, _ in rows}
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = sorted(g[1] for g in groups if g[0] == lang)
        usual = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        by_source, q = {s: shares(counts[lang, s]) for s in sources}, shares(usual)
        for s in sources:
            p = by_source[s]
            pairs = [(o, sum((p[t] - by_source[o][t]) ** 2 // by_source[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, values in (("pair", pairs), ("term", terms)):
                ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))
                ranked = ranked[:top] if part == "term" else ranked
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Random texts of words that share prefixes, with odd characters, nulls and a very long text."""
    chance = random.Random(4)
    stems = ["pre", "prefix", "Prefixes", "prefixation", "prefixations", "ÉTÉ", "été", "日本", "日本語", "a", "it's", "x1y", "no_name", " z"]
    endings = ["", "", "s", "ing", "\U0001f642", "[b]", "\x00c", "K"]
    text = lambda: " ".join(chance.choice(stems) + chance.choice(endings) for _ in range(chance.randrange(12)))
    table = [(chance.choice(["en", "de", "", None]), chance.choice(["a", "b", "c", "Ä", None]), text()) for _ in range(150)]
    return table + [("en", "a", None), ("fr", "a", "once"), ("fr", "b", None), ("xx", "only", ""), ("en", "b", "prefix w" * 50_000)]


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_plain_counting(spark, rows, monkeypatch, small):
    if small:
        monkeypatch.setattr(divergence, "TILE_SHARES", 20)
        monkeypatch.setattr(divergence, "TILE_SOURCES", 2)
        monkeypatch.setattr(divergence, "MARKS_LOG2", 7)
    prepare(spark)
    docs = spark.createDataFrame([(*row, "kept", i) for i, row in enumerate(rows)], "lang string, source string, text string, term string, n int")
    found = [tuple(row) for row in divergence.source_divergence(docs, top=7).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, 7)


def test_words_of_texts_and_their_documents():
    words = divergence.Words([b"ab AB", None, b"", "été-ab unforgettably".encode(), b"unforgettable"], divergence.WORD_BYTES)
    first, n, documents = divergence.occurrences(words.complete(), words.row)
    found = dict(zip(words.texts(first).to_pylist(), zip(n.tolist(), documents.tolist())))
    assert found == {b"ab": (3, 2), "été".encode(): (1, 1), b"unforgettably": (1, 1), b"unforgettable": (1, 1)}


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
