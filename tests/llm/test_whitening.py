import math

import numpy as np
import pytest

from hotspot_analytics.llm import whitening


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", "y") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, component string")


@pytest.mark.parametrize("weights", ["one", "rows"])
def test_equals_a_plain_fit(spark, weights):
    pick = np.random.default_rng(2)
    vectors = [pick.normal(0, 0.2, 6) @ np.diag([3, 2, 1.5, 1, 0.5, 0.2]) for _ in range(300)]
    vectors += [vectors[0]] * 200 + [vectors[1] + 1e-7] * 3
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table(spark, vectors), weights).collect()}
    assert len(found) == 4 * len(vectors)
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    distinct, rows = np.unique(x, axis=0, return_counts=True)
    mass = np.ones(len(distinct), int) if weights == "one" else rows
    n, sums = int(mass.sum()), mass @ distinct
    covariance = np.cov(distinct.T, fweights=mass, bias=True)
    values, axes = np.linalg.eigh(covariance)
    for component in range(1, 5):
        value, axis = values[-component], axes[:, -component]
        want = (x - sums / n) @ axis / math.sqrt(value)
        got = np.array([found[i, component].whitened for i in range(len(x))])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-8
        assert all(math.isclose(found[i, component].explained, value / np.trace(covariance)) for i in (0, 299))
    for i in (0, 5, 502):
        row = found[i, 1]
        assert row.n == n and row.deviation == int(((n * x[i] - sums) ** 2).sum()) and row.identity_error < 1e-9


def test_odd_vectors(spark):
    """Unusable vectors go, other lengths have a fit of their own, and one vector alone has no direction."""
    vectors = [None, [], [1, None], [float("nan"), 1], [float("inf"), 1], [-0.0, 1], [0, 1], [1, 0], [0.5, 0.5], [7], [1e30, 2, 3]]
    rows = whitening.whiten(table(spark, vectors)).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [
        *((i, c) for i in (5, 6, 7, 8) for c in (1, 2)), (9, 1), (10, 1), (10, 2), (10, 3)]
    found = {(r.vec_id, r.component): r for r in rows}
    assert found[5, 1].n == 3 and found[5, 1].whitened == found[6, 1].whitened
    # The three vectors lie on a line.
    assert found[7, 1].whitened is not None and found[7, 2].whitened is None and math.isclose(found[7, 1].explained, 1)
    assert found[9, 1].whitened is None and found[9, 1].deviation == 0
    assert whitening.whiten(table(spark, [None])).count() == 0


def test_deviation_is_exact_beyond_64_bits():
    model = whitening.Fit(10**9, np.array([3, 5], object), np.eye(2), np.ones(2), np.ones(2))
    assert model.deviation(np.array([[10**6, 2]])) == [(10**15 - 3) ** 2 + (2 * 10**9 - 5) ** 2]
