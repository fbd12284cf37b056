import numpy as np
import pytest

from kestrel.llm import whitening


def check(spark, entries, rows=None, count=32):
    """Compares with numpy's eigenvalues; whitened columns may have either sign."""
    values = np.array(entries, float)
    found = whitening.whiten(rows if rows is not None else spark.createDataFrame(list(enumerate(entries)), "vec_id long, embedding array<double>"), count).collect()
    x = np.floor(64 * values)
    n, centred = len(x), x - x.mean(0)
    roots, vectors = np.linalg.eigh(centred.T @ centred / n)
    roots, vectors = roots[::-1], vectors[:, ::-1]
    k = min(count, int((roots > 1e-9 * roots[0]).sum()))
    assert len(found) == n * k
    white = np.zeros((n, k))
    for r in found:
        assert r.n == n and r.deviation == int((np.round(n * centred[r.vec_id]) ** 2).sum())
        assert r.explained == pytest.approx(roots[r.component - 1] / roots.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        white[r.vec_id, r.component - 1] = r.whitened
    return white, centred @ vectors[:, :k] / np.sqrt(roots[:k])


def test_equals_numpy(spark):
    rng = np.random.default_rng(3)
    entries = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).tolist()
    white, expected = check(spark, entries)
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
    white, expected = check(spark, entries, count=3)
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)


def test_odd_rows_are_left_out_and_columns_may_clash(spark):
    good = [[1.0, 2.0, 0.5], [0.0, -1.0, 0.25], [3.0, 3.0, 3.0], [-2.0, 0.1, 0.0]]
    odd = [None, [], [None, 1.0, 1.0], [float("nan"), 1.0, 1.0], [1.0, float("inf"), 0.0], [1.0]]
    rows = spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(good + odd)] + [(None, good[0], "x", 0)],
                                 "vec_id long, embedding array<double>, vector string, component int")
    white, expected = check(spark, good, rows)
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert whitening.whiten(rows.limit(0)).collect() == []


def test_repeated_eigenvalues_and_directions_without_variance(spark):
    corners = [[a, b, c, a + b, 7.0] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 2.0)]
    check(spark, corners)  # two directions have no variance
    check(spark, [[float(i == k) for k in range(6)] for i in range(6)])  # five equal eigenvalues
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).collect() == []


def test_characteristic_polynomial(spark):
    # (x - 1)(x - 3)(x - 10)**2
    rows = [[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 10, 0], [0, 0, 0, 10]]
    polynomial = whitening.characteristic_polynomial(spark, rows)
    assert polynomial == [300, -460, 183, -24, 1]
    assert whitening.positive_roots(polynomial, 20, 9) == [((10 << 20) - 1, 2), ((3 << 20) - 1, 1), ((1 << 20) - 1, 1)]
