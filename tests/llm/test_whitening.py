"""Exact scatter sums and whitened vectors against plain calculations."""

import random
from fractions import Fraction

import numpy as np

from tidemark.llm.whitening import scatter, whiten


def test_sums_of_products_are_exact():
    rng = random.Random(2)
    for top, n, dims in ((1, 1, 1), (50, 130, 5), (2**20, 64, 3), (2**61, 70, 2)):
        x = [[rng.randint(-top, top) for _ in range(dims)] for _ in range(n)]
        got = scatter(np.array(x, np.int64))
        assert got[0, 0] == n and got[0, 1:].tolist() == [sum(c) for c in zip(*x)]
        assert got[1:, 1:].tolist() == [[sum(a * b for a, b in zip(c, d)) for d in zip(*x)] for c in zip(*x)]


def test_whitened_vectors_match_a_plain_calculation(spark):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1 + d) for d in range(5)] for _ in range(300)]
    vectors += [vectors[0]] * 40 + [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = [(i, v, "kept apart") for i, v in enumerate(vectors)] + [(None, vectors[1], None), (7, vectors[7], None)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3), components=3).toPandas()
    used = [(i, [int(np.floor(64 * c)) + 1_000_000 for c in v]) for i, v, _ in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    assert len(got) == 3 * len(used) and set(got.component) == {1, 2, 3}
    fit = [list(v) for v in {tuple(v) for _, v in used}]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    assert set(got.n) == {n}
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(v, sums)] for v in fit])
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    deviations = {i: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for i, v in used}
    ordered = got[got.vec_id.notna()].drop_duplicates(["vec_id", "component"]).sort_values(["component", "vec_id"])
    plain = {i: np.array([float(Fraction(n * a - s, n)) for a, s in zip(v, sums)]) for i, v in used if i is not None}
    for k in (1, 2, 3):
        part = ordered[ordered.component == k]
        want = np.array([plain[i] @ axes[:, -k] for i in part.vec_id]) / np.sqrt(values[-k])
        assert min(abs(part.whitened - want).max(), abs(part.whitened + want).max()) < 1e-9
        assert np.allclose(part.explained, values[-k] / np.trace(covariance), rtol=1e-9)
        assert part.deviation.tolist() == [deviations[i] for i in part.vec_id]
    assert got.identity_error.max() < 1e-9


def test_directions_without_variance_have_no_coordinates(spark):
    rows = [(1, [1.0, 5.0]), (2, [3.0, 5.0]), (3, [1.0, 5.0]), (4, [9.0]), (5, [1e30, -1e30, 0.0])]
    got = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == 2 * 3 + 1 + 3
    assert abs(abs(got[1, 1].whitened) - 1) < 1e-12 and got[1, 1].whitened == got[3, 1].whitened == -got[2, 1].whitened
    assert got[1, 2].whitened is None and got[4, 1].whitened is None and got[4, 1].deviation == 0
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
