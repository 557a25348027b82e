import numpy as np
import pytest

from tidyshard.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def plain(vectors, most):
    """Whitened coordinates, shares of the variance and deviations from a full eigendecomposition."""
    x = np.floor(np.array(vectors, float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:most], directions[:, ::-1][:, :most]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ directions / np.sqrt(values), values / np.cov(fit.T, bias=True).trace()


@pytest.mark.parametrize("length, slope", [(40, 0.0), (70, 0.0), (70, 0.2)])
def test_components_equal_those_of_the_full_matrix(spark, length, slope):
    rng = np.random.default_rng(length)
    vectors = (rng.normal(0, 2, (900, length)) * np.exp(-slope * np.arange(length)) + 3).astype(np.float32)
    vectors[600:] = vectors[0]  # a third of the rows are one vector
    rows = [(i, v, 0, "x") for i, v in enumerate(vectors.tolist())]
    bad = [None, [], [1.0] * 3, [None] + [1.0] * (length - 1), [float("nan")] * length, [float("-inf")] * length]
    table = spark.createDataFrame(rows + [(-1, v, 0, "x") for v in bad], SCHEMA).repartition(3)
    n, deviations, want, explained = plain(vectors, 12)
    found = sorted(whiten(table, 12).collect(), key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(900) for c in range(1, 13)]
    got = np.array([r.whitened for r in found]).reshape(-1, 12)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8
    assert [r.deviation for r in found[::12]] == deviations.tolist() and found[0].n == n
    assert np.allclose([r.explained for r in found[:12]], explained, rtol=1e-9)
    assert found[0].identity_error < 1e-9


def test_few_and_equal_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 0.0, 1.0], 0, "x"), (2, [0.0, 4.0, 1.0], 0, "x"), (None, [0.0, 4.0, 1.0], 0, "x")], SCHEMA)
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 9), r.n) for r in whiten(two).collect()) == [(0, 1, 1, 2), (1, 1, 1, 2), (2, 1, 1, 2)]
    for rows in ([], [(1, None, 0, "x")], [(1, [1.0, 2.0], 0, "x"), (2, [1.0, 2.0], 0, "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_huge_components_have_a_limit(spark):
    rows = [(i, [float(i), 3e38 if i == 5 else 0.0], 0, "x") for i in range(9)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 18 and all(np.isfinite(r.whitened) for r in found)
