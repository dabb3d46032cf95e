"""Exact top-k search against all scores."""

import numpy as np
import pytest

from tablekit.llm import top_k
from tablekit.llm.exact import exact_product, within_long
from tablekit.llm.frames import prepare


def plain_best(rows: dict[int, list[float]], query: int, best: int) -> list[tuple[int, int]]:
    """Ids and scores with Python's integers."""
    units = lambda vector: [int(np.floor(1024 * float(x))) for x in vector]
    asked = units(rows[query])
    scores = {i: sum(a * b for a, b in zip(asked, units(v))) for i, v in rows.items() if i != query and len(v) == len(asked)}
    return sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:best]


@pytest.fixture(scope="module")
def rows():
    """Vectors with many equal ones, zeros, negative ones only, and large values."""
    chance = np.random.default_rng(3)
    table = chance.normal(size=(600, 12)).astype(np.float32)
    table[100:300] = table[7]
    table[300:310] = 0
    table[320] = -np.abs(table[320])
    table[400] *= 3000
    return {i: v for i, v in enumerate(table.tolist())} | {1000: [0.5, -0.25], 1001: [1.0, 1.0], 1100: [2.0] * 3}


def test_search_equals_all_scores(spark, rows, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 150)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 20)
    prepare(spark)
    odd = [(None, [1.0] * 12), (2000, None), (2020, [None] * 12), (2040, [float("inf")] * 12), (2060, [float("nan")] * 12), (2080, [])]
    table = spark.createDataFrame([*rows.items(), *odd], "id long, vector array<float>")
    found = {}
    for row in top_k.exact_top_k(table, table.where("id % 20 = 0")).orderBy("query_id", "rank").collect():
        answers = found.setdefault(row.query_id, [])
        answers.append((row.vec_id, row.score))
        assert row["rank"] == len(answers)
    expected = {i: plain_best(rows, i, 10) for i in rows if i % 20 == 0}
    assert found == {i: best for i, best in expected.items() if best}
    assert 1100 not in found and len(found[1000]) == 1


def test_search_of_an_empty_table(spark):
    table = spark.createDataFrame([], "id long, vector array<float>")
    assert top_k.exact_top_k(table, table).count() == 0


def test_products_stay_exact_beyond_double_precision():
    left, right = np.full((1, 3), 2.0**40), np.array([[2.0**30], [2.0**14], [-(2.0**14)]])
    assert exact_product(left, right).tolist() == [[2**70]]
    assert exact_product(left, right / 2**14).tolist() == [[2**56]]
    assert within_long(np.array([2**70, -(2**70), 5], dtype=object)).tolist() == [2**63 - 1, -(2**63), 5]
