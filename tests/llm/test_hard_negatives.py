"""Hard negatives against all pairs of small tables that the tests make up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurekiln.llm.hard_negatives import cells_by_bound, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string, positives string"


def expected(rows, is_anchor):
    usable, width = {}, max((len(r[1]) for r in rows if r[1]), default=0)
    for key, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            usable[key] = min(usable.get(key, (label, whole)), (label, whole))
    found = []
    for a, (label, vector) in usable.items():
        if not is_anchor(a):
            continue
        pad = lambda v: v + [0] * (width - len(v))
        scores = [(-sum(x * y for x, y in zip(pad(vector), pad(v))), i, other) for i, (other, v) in usable.items() if i != a]
        for negated, p, _ in sorted(s for s in scores if s[2] == label)[:5]:
            near = sorted(s for s in scores if s[2] != label and 30 * -negated <= 100 * -s[0] <= 90 * -negated)[:10]
            found += [(a, p, rank, i, -negated, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("spread", [1.0, 0.05, 3000.0])
def test_results_equal_all_pairs(spark, spread):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(6, 10))
    vectors = (centres[draw.integers(6, size=1500)] + spread * draw.normal(size=(1500, 10))).astype(np.float32)
    rows = [(i, v, int(draw.integers(4)), "x", "y") for i, v in enumerate(vectors.tolist())]
    # Copies of one vector tie in every score.
    rows += [(i, rows[3][1], i % 4, "x", "y") for i in range(2000, 2300)]
    found = sorted(map(tuple, hard_negatives(table(spark, rows), F.col("vec_id") % 40 == 0).collect()))
    assert found == expected(rows, lambda i: i % 40 == 0)
    assert len(found) > 500


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.5, 0.0], 1, None, None), (0, [1.0, 0.5, 0.0], 1, None, None), (0, [9.0, 9.0, 9.0], 2, None, None),
        (1, [1.0, 0.4, 0.0], 1, None, None), (2, [0.5, 0.4], 2, None, None), (3, [], 2, None, None), (4, None, 2, None, None),
        (5, [0.5, None, 0.1], 2, None, None), (6, [0.5, float("nan"), 0.1], 2, None, None), (7, [0.6, 0.1, 0.1], None, None, None),
        (8, [float("inf"), 0.0, 0.0], 2, None, None), (9, [0.7, 0.1, -3.0], 3, None, None), (10, [1e30, 1e30, 0.0], 4, None, None),
    ]
    rows = [r for r in rows if r[0] != 10]
    found = sorted(map(tuple, hard_negatives(table(spark, rows), F.col("vec_id") >= 0).collect()))
    assert found == expected(rows, lambda i: True) and found
    huge = rows + [(10, [1e15, 1e15, 0.0], 4, None, None), (11, [1e15, 1e15, 0.0], 4, None, None)]
    assert hard_negatives(table(spark, huge), F.col("vec_id") >= 0).count() >= len(found)


@pytest.mark.parametrize("rows", [[], [(0, None, None, None, None)], [(0, [1.0], 1, None, None)]])
def test_tables_without_partners(spark, rows):
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).count() == 0


def test_cells_come_by_falling_bound():
    draw = np.random.default_rng(2)
    a, b = draw.normal(size=7), draw.normal(size=5)
    found = list(cells_by_bound(a, b))
    assert sorted((i, j) for _, i, j in found) == [(i, j) for i in range(7) for j in range(5)]
    assert all(bound == a[i] + b[j] for bound, i, j in found)
    assert [bound for bound, *_ in found] == sorted((bound for bound, *_ in found), reverse=True)
