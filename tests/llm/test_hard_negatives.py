"""Mined negatives against a plain search, and the Hilbert order and score bounds on their own."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from eodlake.llm import hard_negatives
from eodlake.session import ship_package

SCHEMA = "vec_id long, embedding array<double>, label int, block string, rank int"


def plain(rows, anchors, scale=16):
    v = {i: [math.floor(scale * x) for x in x] for i, x, _ in rows}
    label = {i: c for i, _, c in rows}
    out = []
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(v[a], v[i])) for i in v if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            hard = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(hard, 1)]
    return sorted(out)


def test_negatives_equal_a_plain_search(spark):
    """Made-up clusters, one label with half of all rows, ties from rounding, and odd rows that are left out."""
    ship_package(spark)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 8))
    rows = [(i, np.round(centres[i % 6] + rng.normal(size=8) / 4, 1).tolist(), 0 if i % 2 else i % 5) for i in range(400)]
    odd = [(500, None, 1), (600, [1.0] * 8, None), (700, [float("nan")] * 8, 1), (800, [None] * 8, 1), (None, [1.0] * 8, 1)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:20]], SCHEMA)
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, scale=16, block=16, span=4, group=8)
    assert sorted(map(tuple, found.collect())) == plain(rows, range(0, 400, 10))
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(df.limit(1), F.lit(True)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hard_negatives.hilbert_keys(points, np.zeros(3, dtype=int), np.full(3, 7), bits=3)
    assert len(set(keys)) == 512
    walk = points[np.argsort(np.array([int.from_bytes(k, "big") for k in keys]))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_scores_lie_inside_their_bounds():
    rng = np.random.default_rng(2)
    rows, anchors = rng.integers(-50, 50, (40, 5)), rng.integers(-50, 50, (9, 5))
    least, most = hard_negatives.score_bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (least <= scores).all() and (scores <= most).all()
