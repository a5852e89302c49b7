"""Noise profiles keep their laws; detectors learn separable data."""

import random
import statistics

import numpy as np
import pytest

from flowgauge.functions.randomness import draw_binomial
from flowgauge.operators.trees import grow_trees, votes


def _rows(spark, n=2000, seed=5):
    rnd = random.Random(seed)
    rows = [(1 + i % 2, f"f{i}", rnd.expovariate(1e-3), rnd.expovariate(1e-2), float(rnd.randint(0, 2000)),
             rnd.randint(0, 1), 9, i) for i in range(n)]
    return spark.createDataFrame(rows, "capture_id bigint, flow_id string, flow_duration double, flow_iat_mean double, "
                                       "tot_fwd_pkts double, label_class int, _file bigint, _pos bigint")


def test_binomial_draws_have_the_moments_of_the_distribution():
    size, n, p = 100_000, 5000, 0.02
    keys = np.random.default_rng(3).integers(0, 2**64, size, np.uint64)
    drawn = draw_binomial(np.full(size, n), np.full(size, p), keys)
    deviation = (n * p * (1 - p)) ** 0.5
    assert abs(drawn.mean() - n * p) < 5 * deviation / size ** 0.5
    assert abs(drawn.std() / deviation - 1) < 0.02
    assert abs((((drawn - n * p) / deviation) ** 3).mean() - (1 - 2 * p) / deviation) < 0.05


def test_binomial_draws_of_few_and_of_very_many_trials():
    n = np.array([0, 1, 7, 2**26 + 5, 2**26 + 5, 9])
    drawn = draw_binomial(n, np.array([0.5, 0.0, 1.0, 0.5, 1.0, 0.5]), np.arange(6).astype(np.uint64))
    assert drawn[:3].tolist() == [0, 0, 7] and drawn[4] == n[4] and 0 <= drawn[5] <= 9
    assert abs(drawn[3] - n[3] / 2) < 6 * (n[3] / 4) ** 0.5


def _separable(spark, n=400, seed=2):
    # Made-up flows where attacks are short, fast and small.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if i % 3 else 0
        base = 10.0 if y else 1000.0
        rows.append((1, f"f{i}", base * (1 + rnd.random()), base * (1 + rnd.random()),
                     (5.0 if y else 50.0) + rnd.random(), y, 4, i))
    return spark.createDataFrame(rows, "capture_id bigint, flow_id string, flow_duration double, flow_iat_mean double, "
                                       "tot_fwd_pkts double, label_class int, _file bigint, _pos bigint")


def test_a_tree_separates_all_cells_and_a_forest_votes():
    rng = np.random.default_rng(1)
    bins = np.unique(rng.integers(0, 12, (300, 3)), axis=0)
    attack, rows = rng.integers(0, 2, len(bins)), rng.integers(1, 5, len(bins))
    tree = votes(grow_trees(bins, attack, rows[None], 3, rng), bins)
    assert (tree == attack).all()
    forest = votes(grow_trees(bins, attack, rng.multinomial(rows.sum(), rows / rows.sum(), 60), 1, rng), bins)
    assert ((forest > 30) == attack).mean() > 0.9 and forest.min() >= 0 and forest.max() <= 60


FEATURES = ["flow_duration", "flow_iat_mean", "tot_fwd_pkts"]
