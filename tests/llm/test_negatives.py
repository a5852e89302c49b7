"""Hard negatives of small made-up vectors against scoring all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowgauge.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score long, rank string"


def brute(rows):
    usable = [(i, label, np.array([math.floor(256 * x) for x in v])) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, own, a in usable:
        if anchor % 10 == 0:
            scored = sorted((-int(a @ v), i, label) for i, label, v in usable if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == own][:5]:
                fits = [s for s in scored if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
                found += [(anchor, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 16])
def test_mined_rows_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROWS_A_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS_A_BLOCK", max(3, block // 1000))
    draw = random.Random(3)
    centres = [[draw.gauss(0, 0.3) for _ in range(19)] for _ in range(3)]
    rows = [(i, draw.randrange(4), [float(np.float32(c + draw.gauss(0, 0.1))) for c in centres[i % 3]]) for i in range(300)]
    rows += [(300 + i, i % 4, rows[7][2]) for i in range(40)]  # many equal scores
    rows += [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [None] * 19), (1030, 2, [math.inf] * 19), (1040, 2, [math.nan] * 19)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(5)
    found = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(found) == brute(rows) and len(found) > 100


def test_looked_up_scores_are_inner_products():
    draw = np.random.default_rng(1)
    for high in (1, 200, negatives.LARGEST):
        a, b = draw.integers(-high, high, (30, 21), endpoint=True), draw.integers(-high, high, (40, 21), endpoint=True)
        assert (negatives.look_up_scores(negatives.subset_sums(a), negatives.bit_planes(b)) == b @ a.T).all()


def test_odd_rows(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0, 5.0]), (2, 2, [0.9]), (2, 2, [0.9]), (3, 2, []), (None, 2, [1.0]), (4, 2, [1e30])]
    found = negatives.hard_negatives(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in found] == [(1, 1, 2), (1, 2, 2)]
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
