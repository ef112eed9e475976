"""Whitened coordinates against numpy's eigensolver.  All vectors are invented for the tests."""

import numpy as np
import pytest

from offerlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def table(spark, vectors):
    """Vectors with two columns whose names the result also uses."""
    return spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("values", [[9, 4, 1], [5, 5, 5, 3, 3, 1, 1e-3, 0, 0], [2, 2 - 1e-9, 1], [0, 0], [7]])
def test_eigenpairs_of_equal_close_and_missing_values(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 32)
    assert np.allclose(found, [v for v in values if v > 0], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_counts_follow_every_shift():
    draw = np.random.default_rng(4).standard_normal((20, 20))
    matrix = draw + draw.T
    values = np.linalg.eigvalsh(matrix)
    assert [whitening.count_above(matrix, s) for s in range(-12, 12)] == [int((values > s).sum()) for s in range(-12, 12)]


def test_coordinates_match_a_plain_version(spark):
    draw = np.random.default_rng(5).standard_normal((60, 6)).astype(np.float32)
    vectors = [(i % 50, [float(c) for c in v]) for i, v in enumerate(draw)]  # ids repeat
    odd = [(100, None), (101, []), (102, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (103, [float("nan")] * 6), (104, [float("inf")] * 6), (105, [1.0, 2.0])]
    got = whitening.whiten(table(spark, vectors + odd + [(None, vectors[0][1])]), components=4).collect()
    x = np.floor(64 * np.vstack([draw, draw[:1]]).astype(float)) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = np.abs((x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert len(got) == 61 * 4 and {r.n for r in got} == {61} and {r.vec_id for r in got} == {None, *range(50)}
    order = [i for i, _ in vectors] + [None]
    assert sorted((str(r.vec_id), r.component, round(abs(r.whitened), 6)) for r in got) == sorted(
        (str(i), c + 1, round(w[c], 6)) for i, w in zip(order, want) for c in range(4)
    )
    ints = [[int(c) for c in row] for row in x]
    sums = [sum(column) for column in zip(*ints)]
    exact = sorted(sum((61 * c - s) ** 2 for c, s in zip(row, sums)) for row in ints)
    assert sorted(r.deviation for r in got if r.component == 1) == exact
    assert max(r.identity_error for r in got) < 1e-9
    assert sum(r.explained for r in got) / 61 == pytest.approx(values[::-1][:4].sum() / values.sum())


def test_nothing_to_whiten(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None)])).count() == 0
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0])] * 3)).count() == 0  # equal vectors have no variance


def test_huge_entries_have_no_exact_deviation(spark):
    rows = whitening.whiten(table(spark, [(1, [3e38, 0.0]), (2, [-3e38, 1.0]), (3, [0.0, 5.0])])).collect()
    assert rows and {r.deviation for r in rows if r.vec_id == 1} == {None}
