import random

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import nearest


def brute_force(rows, k):
    whole = [(i, [int(256 * x // 1) for x in v]) for i, v in rows]
    for i, q in whole:
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)
            yield from ((i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k]))


def test_equals_brute_force_with_ties_and_many_blocks(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.3, 0.5]) for _ in range(6)]) for i in range(400)]
    rows += [(i, [0.5] * 6) for i in range(400, 600)] + [(i, [3e6, -3e6, 0.5, 1e6, 3.0, 0.1]) for i in (600, 601)]
    odd = [(610, None), (620, []), (630, [float("nan")] * 6), (640, [float("inf")] + [0.0] * 5), (650, [None] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cell", F.lit("x"))
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    found = nearest.top_scores(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 5))


def test_few_rows_and_none(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (10, [0.5])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest.top_scores(vectors, F.col("vec_id") == 0).collect())) == [(0, 1, 10, 256 * 128)]
    assert nearest.top_scores(vectors.limit(0), F.col("vec_id") == 0).collect() == []


def clusters(n_clusters, size, width):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(n_clusters, 16))
    return (centres[:, None, :] / np.linalg.norm(centres, axis=1)[:, None, None] + rng.normal(scale=width, size=(n_clusters, size, 16))).reshape(-1, 16)


def test_clustered_vectors_rule_out_cells():
    rows = np.floor(256 * clusters(20, 100, 0.01))
    pivots = rows[::25]
    distances = np.linalg.norm(rows[:, None] - pivots, axis=2)
    cells = distances.argmin(1)
    sizes = np.bincount(cells, minlength=len(pivots))
    radii = np.array([distances[cells == c, c].max(initial=0) for c in range(len(pivots))])
    needed = nearest.needed_cells(rows, pivots, sizes, radii, 5)
    assert needed.mean() < 0.2
    scores = rows @ rows.T
    np.fill_diagonal(scores, -np.inf)
    for query, line in enumerate(scores):
        assert needed[query, cells[line >= np.sort(line)[-5]]].all()


def test_clustered_vectors_equal_brute_force(spark, monkeypatch):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(clusters(12, 50, 0.02))]
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 60)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 8)
    found = nearest.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 5))


def test_bundles_are_bounded_and_split_heavy_cells():
    pivots = np.arange(10.0)[:, None]
    weights = np.array([1, 2, 3, 1, 1, 25, 0, 2, 2, 1])
    bundles = nearest.Bundles(pivots, weights, 10)
    assert bundles.last[5] - bundles.first[5] == 2
    for bundle in range(bundles.last.max() + 1):
        cells = [c for c in range(10) if bundles.first[c] <= bundle <= bundles.last[c]]
        assert cells == [5] or weights[cells].sum() <= 10 and 5 not in cells
