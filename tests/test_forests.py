"""Trees grown in Spark and in tasks, saved detectors, and classes that stand alone.  All rows are made up."""

import math
import random
import re
import tracemalloc

import numpy as np
import pytest

from flowgauge.operators import forests
from flowgauge.operators.trees import grow_trees, leaves

SCHEMA = "capture_id long, x double, y double, label_class int"


def rows_of(captures, count, seed=5):
    draw = random.Random(seed)
    rows = []
    for capture in captures:
        for _ in range(count):
            x, y = round(draw.gauss(0, 1), 2), float(draw.randrange(30))
            rows.append((capture, x, y, int(x * x + y / 30 > 1)))
    return rows


def fitted(spark, rows, trees=1, **more):
    table = spark.createDataFrame(rows, SCHEMA)
    settings = {"trees": trees, "tried": 2 if trees == 1 else 1, "resample": trees > 1, "seed": 3, **more}
    return table, forests.fit_forest(table, ["capture_id"], ["x", "y"], "label_class", **settings)


def test_one_cut_is_the_best_of_all():
    draw = np.random.default_rng(2)
    for _ in range(30):
        points = np.unique(draw.integers(0, 6, (12, 2)).astype(float), axis=0)
        attack, rows = draw.integers(0, 2, len(points)).astype(float), draw.integers(1, 4, len(points))

        def impurity(part):
            held, ones = rows[part].sum(), (rows * attack)[part].sum()
            return ones * (held - ones) / held if held else 0

        grown = grow_trees(points, attack, rows[None], 2, draw)
        if grown.feature[0] >= 0:
            after = [impurity(points[:, f] <= v) + impurity(points[:, f] > v) for f in (0, 1) for v in np.unique(points[:, f])[:-1]]
            assert grown.gain[0] == pytest.approx(impurity(attack >= 0) - min(after))


def test_growing_looks_only_at_the_features_it_tries():
    draw = np.random.default_rng(4)
    points, weights = draw.normal(size=(1000, 32)), draw.poisson(1, (50, 1000))
    tracemalloc.start()
    grow_trees(points, (points[:, 0] * points[:, 1] > 0).astype(float), weights, 2, draw)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < 300 * np.count_nonzero(weights)


@pytest.mark.parametrize("tried", [1, 2, 3])
def test_leaves_hold_the_share_of_the_points_that_fall_into_them(tried):
    draw = np.random.default_rng(6)
    points = draw.integers(0, [2, 4, 9], (300, 3)).astype(float)
    attack, weights = draw.integers(0, 2, 300).astype(float), draw.poisson(1, (4, 300))
    grown = grow_trees(points, attack, weights, tried, draw)
    for root, rows in enumerate(weights):
        leaf = leaves(grown, root, points)
        held, ones = (np.bincount(leaf, part, len(grown.share)) for part in (rows, rows * attack))
        assert grown.share[held > 0] == pytest.approx(ones[held > 0] / held[held > 0])


def test_trees_are_sent_to_their_queries_once(spark, capsys):
    table, forest = fitted(spark, rows_of([1, 2], 100), trees=5)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        forests.predict_forest(forest, table).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*_value", capsys.readouterr().out)) == 1


@pytest.mark.parametrize("points", [50_000, 40])
def test_an_unpruned_tree_knows_every_point(spark, monkeypatch, points):
    monkeypatch.setattr(forests, "POINTS_A_TASK", points)
    known = {(c, x, y): label for c, x, y, label in rows_of([1, 2], 400)}
    odd = {(3, math.inf, 1.0): 1, (3, -math.inf, 1.0): 0, (3, 0.0, 1.0): 1, (3, math.nextafter(0, 1), 1.0): 0, (4, 1.0, 1.0): 1}
    table, forest = fitted(spark, [(*key, label) for key, label in {**known, **odd}.items()])
    assert forest.splits.isEmpty() == (points > 400)
    assert all(r.prediction == r.label_class for r in forests.predict_forest(forest, table).collect())
    stranger = spark.createDataFrame([(9, 1.0, 1.0, 1), (4, -5.0, 7.0, 0)], SCHEMA)
    assert {r.capture_id: r.prediction for r in forests.predict_forest(forest, stranger).collect()} == {9: 0, 4: 1}


@pytest.mark.parametrize("points", [50_000, 150])
def test_forests_generalise_and_weigh_features(spark, monkeypatch, points):
    monkeypatch.setattr(forests, "POINTS_A_TASK", points)
    monkeypatch.setattr(forests, "ITEMS_A_BLOCK", 2_000)
    table, forest = fitted(spark, rows_of([1], 600), trees=21)
    new = spark.createDataFrame(rows_of([1], 300, seed=6), SCHEMA)
    predicted = forests.predict_forest(forest, new)
    assert predicted.where("prediction = label_class").count() > 270
    again = forests.predict_forest(fitted(spark, rows_of([1], 600)[::-1], trees=21)[1], new)
    assert sorted(predicted.collect()) == sorted(again.collect())
    shares = {r.feature: r.importance for r in forests.feature_importances(forest).collect()}
    assert sum(shares.values()) == pytest.approx(1) and shares["x"] > shares["y"] > 0


def test_trees_of_large_groups_share_tasks(spark, monkeypatch):
    monkeypatch.setattr(forests, "POINTS_A_TASK", 150)
    _, forest = fitted(spark, rows_of([1], 600), trees=21)
    assert forest.splits.where("_path = ''").count() == 1
    assert {r["_trees"] for r in forest.blocks.select("_trees").collect()} == {21}


def test_saved_forests_predict_the_same(spark, tmp_path):
    table, forest = fitted(spark, rows_of([1, 2], 100), trees=9)
    forest.save(f"{tmp_path}/detectors")
    loaded = forests.load_forest(spark.newSession(), f"{tmp_path}/detectors", ["capture_id"], ["x", "y"])
    own = loaded.blocks.sparkSession.createDataFrame(rows_of([1, 2], 100), SCHEMA)
    assert sorted(forests.predict_forest(loaded, own).collect()) == sorted(forests.predict_forest(forest, table).collect())


def test_empty_tables(spark):
    table, forest = fitted(spark, [])
    assert forests.predict_forest(forest, table).count() == forests.feature_importances(forest).count() == 0
