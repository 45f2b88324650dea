"""Hard negatives against a comparison of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.negatives import Tree, hard_negatives, packed


def _plain(rows, positives, negatives):
    good = {i: (label, [math.floor(256 * c) for c in v]) for i, v, label in rows
            if i is not None and label is not None and v and all(c is not None and math.isfinite(c) for c in v)}
    out = []
    for a in (i for i in good if i % 10 == 0):
        label, x = good[a]
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in good.items() if i != a and len(y) == len(x))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)]
    return sorted(out)


def test_negatives_match_all_pairs(spark):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(500)]
    vectors += [vectors[3]] * 60 + [[0.0] * 6, None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6] + [[0.5, 0.5], [0.25, 0.25], [0.5, 0.1], [0.2, 0.25]]
    rows = [(i, v, rng.choice([0, 1, 2, None])) for i, v in enumerate(vectors)] + [(None, vectors[0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, rows[5], rows[10]]], "vec_id long, embedding array<double>, label int, size string").repartition(3)
    want = _plain(rows, 5, 10)
    assert want
    for block in (8192, 100):
        got = hard_negatives(table, F.col("vec_id") % 10 == 0, block=block)
        assert sorted(map(tuple, got.collect())) == want


def test_leaves_hold_each_row_once_and_boxes_hold_their_rows():
    x = np.random.default_rng(1).standard_normal((5000, 12))
    for leaf, dims in ((64, 12), (64, 1), (10_000, 12)):
        leaves = packed(x[:, :dims], leaf)
        assert max(map(len, leaves)) <= leaf and sorted(np.concatenate(leaves)) == list(range(5000))
    tree = Tree(np.arange(5000), np.zeros(5000), x, leaf=64, fan=4)
    low, high = tree.bounds(x[:20])[0]
    for node, (_, _, rows) in enumerate(tree.leaves):
        scores = x[:20] @ rows.T
        assert (scores.min(1) >= low[:, node] - 1e-9).all() and (scores.max(1) <= high[:, node] + 1e-9).all()
    assert len(tree.boxes[-1][0]) <= 4


def test_entries_too_large_for_floating_point_stay_exact(spark):
    big, bit = 2.0**17, 1 / 256
    rows = [(0, [big] * 9 + [bit], 1), (1, [big] * 9 + [3 * bit], 1), (2, [big] * 5 + [0.0] * 4 + [5 * bit], 2)]
    got = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long"), F.col("vec_id") == 0).collect()
    assert [(r.positive_score, r.negative_id, r.negative_score) for r in got] == [(9 * 2**50 + 3, 2, 5 * 2**50 + 5)]


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.col("vec_id") > 0).count() == 0
