"""Vector operators against brute force."""

import numpy as np
import pytest

from tablekit.llm.components import connected_components
from tablekit.llm.frames import prepare
from tablekit.llm.near_vectors import near_vectors
from tablekit.llm.neighbours import nearest_neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of near copies with exact copies, and rows that cannot be compared."""
    prepare(spark)
    chance = np.random.default_rng(1)
    centres = chance.normal(size=(40, 16))
    rows = np.repeat(centres, 8, axis=0) + chance.normal(scale=0.3, size=(320, 16))
    rows[10:20] = rows[9]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    listed = [*rows.astype(np.float32).tolist(), *odd]
    return rows.astype(np.float32).astype(float), spark.createDataFrame(list(enumerate(listed)), "id long, vector array<float>")


def test_near_vectors_equal_all_cosines(vectors):
    rows, table = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    for row in near_vectors(table).collect():
        known = row.id < len(rows)
        assert row.n_links == (linked[row.id].sum() if known else 0)
        assert row.component_id == (group[row.id] if known else row.id)
        assert row.kept == (row.component_id == row.id)


def test_links_of_a_rare_length_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr("tablekit.llm.near_vectors.TILE_ROWS", 20)
    common = np.random.default_rng(2).normal(size=(200, 8)).tolist()
    rare = [[1.0, i / 1000] for i in range(12)]
    found = near_vectors(spark.createDataFrame(list(enumerate(rare + common)), "id long, vector array<double>"))
    assert [(r.n_links, r.component_id) for r in found.where("id < 12").collect()] == [(11, 0)] * 12


def test_neighbours_are_found_and_ranked(vectors):
    rows, table = vectors
    found = nearest_neighbours(table, table.where("id % 20 = 0"), nearest=10).toPandas()
    hits = 0
    for query, best in found.sort_values("rank").groupby("query_id"):
        score = rows @ rows[query]
        assert np.allclose(best.score, score[best.vec_id]) and query not in set(best.vec_id)
        score[query] = -np.inf
        hits += len(set(best.vec_id) & set(np.lexsort((np.arange(len(rows)), -score))[:10]))
    assert hits >= 0.9 * len(found) == 0.9 * 160


def test_tables_without_vectors(vectors):
    _, table = vectors
    assert near_vectors(table.limit(0)).count() == 0
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
