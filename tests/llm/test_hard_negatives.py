"""Mined negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from epimart.llm.hard_negatives import best_in_windows, hard_negatives, spanning_tree


def brute_force(rows, is_anchor, positives=5, negatives=3):
    whole = [(i, [math.floor(256 * float(x)) for x in v], label) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i, v, label in filter(lambda r: is_anchor(r[0]), whole):
        scored = sorted(((-dot(v, w), j, other) for j, w, other in whole if j != i and len(w) == len(v)))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out |= {(i, j, rank, s[1], -p, -s[0]) for rank, s in enumerate(fit, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(8)
    centres = r.standard_normal((6, 12))
    near = [centres[i % 6] + 0.4 * r.standard_normal(12) for i in range(260)]
    rows = [(i, (v / np.linalg.norm(v)).tolist(), int(r.integers(3))) for i, v in enumerate(near)]
    rows += [(300 + i, rows[i * 7][1], i % 3) for i in range(20)]  # ties
    return rows + [(400, None, 1), (405, [float("nan")] * 12, 1), (410, [None] * 12, 1), (415, rows[0][1], None),
                   (420, [0.0] * 12, 1), (425, [float("inf")] * 12, 2), (430, [0.5, 0.5], 1), (435, [0.5, 0.4], 1),
                   (436, [0.4, 0.3], 2), (None, rows[0][1], 1), (440, [], 1)]


@pytest.mark.parametrize("anchors, others", [(1024, 4096), (7, 50)])
def test_negatives_are_those_of_all_pairs(spark, rows, anchors, others):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("clashes"))
    single = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, anchors_per_block=anchors, rows_per_block=others).collect()
    expected = brute_force(single, lambda i: i % 5 == 0)
    assert len(found) == len(expected) > 300 and set(map(tuple, found)) == expected


def test_bounds_spare_most_scores():
    r = np.random.default_rng(2)
    anchors = np.floor(256 * (r.standard_normal(16) + 0.01 * r.standard_normal((50, 16))))
    assert spanning_tree(anchors)[2].max() < 60 < np.linalg.norm(anchors, axis=1).min()

    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += len(self)
            return np.asarray(self) @ np.asarray(other)

    rows = np.floor(256 * r.standard_normal((2000, 16)))
    windows = [np.array([(0.9 * (a @ a), a @ a)]) for a in anchors]
    everyone = lambda at: np.ones(len(rows), bool)
    found = list(best_in_windows(anchors, windows, everyone, rows.view(Counted), np.arange(2000), 3))
    assert Counted.scored < 0.2 * len(anchors) * len(rows)
    for at, _, ids, scores in found:
        exact = rows @ anchors[at]
        fit = np.flatnonzero((exact >= windows[at][0, 0]) & (exact <= windows[at][0, 1]))
        assert ids.tolist() == fit[np.lexsort((fit, -exact[fit]))][:3].tolist() and (exact[ids] == scores).all()


def test_no_vectors_give_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(none, F.lit(True)).count() == 0
