"""Whitening against plain linear algebra."""

import numpy as np
import pytest

from tablekit.llm import whitening
from tablekit.llm.frames import prepare


@pytest.fixture(scope="module")
def rows():
    """Correlated vectors of 9 components, two of them equal in all rows, with repeated rows."""
    chance = np.random.default_rng(5)
    table = chance.normal(size=(400, 9)) @ chance.normal(size=(9, 9)) + 3
    table[:, 8] = table[:, 7]
    table[50:60] = table[49]
    return table.astype(np.float32)


def test_whitening_equals_plain_linear_algebra(spark, rows):
    prepare(spark)
    odd = [None, [], [None] * 9, [float("nan")] * 9, [float("inf")] * 9, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows.tolist() + odd)), "id long, vector array<float>")
    found = whitening.whitened_components(table, 8).toPandas()
    units = np.floor(64 * rows.astype(float)) + 1_000_000
    apart = units - units.mean(axis=0)
    variances, vectors = np.linalg.eigh(apart.T @ apart / len(rows))
    assert set(found.component) == set(range(1, 9)) and set(found.n) == {len(rows)}
    exact = [sum((len(rows) * int(x) - int(s)) ** 2 for x, s in zip(row, units.sum(axis=0))) for row in units]
    for component, part in found.groupby("component"):
        part = part.sort_values("id")
        assert part.id.tolist() == list(range(len(rows))) and part.deviation.tolist() == exact
        expected = apart @ vectors[:, -component] / np.sqrt(variances[-component])
        expected *= np.sign(expected @ part.whitened.to_numpy())
        assert np.allclose(part.whitened, expected, atol=1e-9)
        assert np.allclose(part.explained, variances[-component] / variances.sum())
    assert found.identity_error.max() < 1e-6


def test_equal_variances_have_orthogonal_components(spark):
    square = [[x, y, 0.0, 5.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    found = whitening.whitened_components(spark.createDataFrame(list(enumerate(square)), "id long, vector array<double>"))
    assert found.count() == 8 and found.first().identity_error < 1e-6


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, vector array<double>")
    assert whitening.whitened_components(table).count() == 0
    assert whitening.whitened_components(table.limit(0)).count() == 0


def test_huge_components_stay_exact(spark):
    table = spark.createDataFrame([(1, [1e300, 1.0]), (2, [0.0, 2.0]), (3, [-1e17, 0.0])], "id long, vector array<double>")
    found = whitening.whitened_components(table, 1).collect()
    assert len(found) == 3 and found[0].identity_error < 1e-4 and max(r.deviation for r in found) == 2**63 - 1


def test_polynomial_of_whole_numbers(spark):
    matrix = np.array([[2, 0, 0], [0, 3, 4], [0, 4, 9]], dtype=object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [-22, 35, -14, 1]
    assert [whitening.roots_above(polynomial, bound) for bound in (1, 2, 10, 11)] == [2, 1, 1, 0]
