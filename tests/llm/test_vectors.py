"""Operators on embeddings, compared with plain NumPy over all pairs and the full covariance matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logbridge.llm import neighbours, whitening

COLUMNS = "vec_id long, embedding array<float>, label int, n int, found string, block int"


def frame(spark, rows):
    """Embeddings with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2, "x", 3) for i, v in rows], COLUMNS)


def clustered(count, size, seed=0):
    """Vectors of different lengths: a third are near copies of one, a few are equal."""
    r = np.random.default_rng(seed)
    x = r.standard_normal((count, size))
    x[::3] = x[0] + 0.01 * r.standard_normal((len(x[::3]), size))
    x[5:15] = x[5]
    return x.astype(np.float32)


def odd_vectors(size):
    return [None, [], [None] * size, [float("nan")] + [1.0] * (size - 1), [float("inf")] * size, [1.0] * (size + 1)]


def test_neighbours_reach_most_of_the_true_ones(spark):
    x = clustered(3000, 16)
    rows = list(enumerate(x)) + [(10_000 + 20 * i, v) for i, v in enumerate([*odd_vectors(16), [0.0] * 16])] + [(None, x[0])]
    got = neighbours.nearest_neighbours(frame(spark, rows), F.col("vec_id") % 20 == 0, k=10).collect()
    exact = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = 0
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    for q, near in found.items():
        near.sort()
        assert [n[0] for n in near] == list(range(1, 11))
        assert all(s == pytest.approx(exact[q, i], abs=1e-12) for _, i, s in near)
        assert [(-s, i) for _, i, s in near] == sorted((-s, i) for _, i, s in near)
        hits += len({i for _, i, _ in near} & set(np.lexsort((np.arange(3000), -exact[q]))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_walk_visits_cells_by_summed_distance():
    r = np.random.default_rng(1)
    one, two, counts = r.random(7), r.random(5), r.integers(0, 4, 35)
    order = [c for c in np.argsort((one[:, None] + two).ravel()).tolist() if counts[c]]
    cells, reach = neighbours.walk(one, two, counts, 20)
    assert cells == order[: len(cells)] and counts[cells].sum() >= 20 > counts[cells[:-1]].sum()
    assert reach == (one[:, None] + two).ravel()[cells[-1]]
    assert neighbours.walk(one, two, counts, 10**6)[0] == order


def test_few_or_equal_vectors_have_all_others_as_neighbours(spark):
    def search(rows):
        return sorted(tuple(r) for r in neighbours.nearest_neighbours(frame(spark, rows), F.col("vec_id") % 20 == 0).collect())

    assert search([(i, [1.0, 2.0]) for i in range(4)]) == [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (0, 3, 3, 5.0)]
    assert search([(0, [1.0])]) == search([]) == search([(1, [1.0]), (2, [1.0])]) == []
    assert search([(0, [3.0]), (1, [-2.0]), (1, [-2.0])]) == [(0, 1, 1, -6.0), (0, 2, 1, -6.0)]


def test_whitening_equals_the_full_eigenvectors(spark):
    x = clustered(400, 40, seed=2) * np.linspace(2, 1, 40, dtype=np.float32)
    rows = list(enumerate(x)) + [(1000 + i, v) for i, v in enumerate(odd_vectors(40))] + [(7, x[7])]
    got = whitening.whiten(frame(spark, rows)).collect()
    points = np.floor(256 * x.astype(float)).astype(np.int64)
    fit = np.unique(points, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 4 * 401 and {r.n for r in got} == {n}
    for k in range(1, 5):
        mine = {r.vec_id: r for r in got if r.component == k}
        expected = (points - sums / n) @ vectors[:, k - 1] / np.sqrt(values[k - 1])
        sign = np.sign(expected[0] * mine[0].whitened)
        assert np.allclose([sign * mine[i].whitened for i in range(400)], expected, atol=1e-9)
        assert mine[0].explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9)
        assert all(int(mine[i].deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(points[i], sums)) for i in range(400))
    assert all(r.identity_error < 1e-9 for r in got)


def test_whitening_of_little_or_flat_data(spark):
    assert whitening.whiten(frame(spark, [])).collect() == []
    assert whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    # Points on a line have one component with variance.
    line = whitening.whiten(frame(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0])])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in line) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
    # Large entries stay exact.
    far = whitening.whiten(frame(spark, [(1, [2.0**40]), (2, [0.0])])).collect()
    assert {int(r.deviation) for r in far} == {2**96}


def test_iteration_ends_for_any_spectrum():
    r = np.random.default_rng(3)
    turn = np.linalg.qr(r.standard_normal((80, 80)))[0]
    for spectrum in (np.ones(80), np.r_[np.ones(60), np.zeros(20)], np.linspace(1.001, 1, 80), np.r_[1e6, np.linspace(2, 1, 79)], np.zeros(80)):
        v = (turn * spectrum) @ turn.T
        values, vectors = whitening.leading_eigenvectors(lambda q: v @ q, 80, 4)
        assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=1e-9, atol=1e-12)
        assert np.allclose(v @ vectors, vectors * values, atol=1e-9 * max(1, spectrum.max()))
