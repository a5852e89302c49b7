"""Decision forests for many groups at once, kept as tables.

Rows with equal features and class are first merged into points.  A group with few points grows many trees in one task, on
exact values.  In a group with many, the upper parts of the trees come first: each feature gets quantile bins, and the
cuts are found on the counts of its cells, whose number doesn't grow with the rows.  Such a stem carries up to
`TREES_A_STEM` trees, which share its cuts.  Below it each tree draws rows of its own and is grown on exact values, one task
for each end of a stem.  Ends with too many points get bins of their own and are cut again.  So no task holds more than
`POINTS_A_TASK` points, and points are sent once for each stem, not for each tree.

A forest is two tables, `splits` with the stems and `blocks` with the trees below them or of small groups, so it can be
saved, and predicts by joining the queries with them.
"""

from __future__ import annotations

import os
import zlib
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowgauge.functions.columns import q
from flowgauge.functions.joins import attach_small
from flowgauge.operators.trees import Trees, grow_trees, leaves, votes
from flowgauge.session import cut_lineage

POINTS_A_TASK = 50_000
# Points times trees that one task grows
ITEMS_A_BLOCK = 500_000
TREES_A_STEM = 25
# Cells that the bins of all features make in a stem, at most
CELLS = 100_000
# `_value` is a node's cut, or the attack share in a leaf; `_gain` what each feature takes off each tree's impurity, tree by tree.
NODES = "_trees int, _feature array<tinyint>, _value array<double>, _gain array<double>"
# What stands for the child of a stem's end
SETTLED, GROWN_ON, CUT_AGAIN = -1, -2, -3


class Forest(NamedTuple):
    """A fitted forest for each group."""

    splits: DataFrame
    blocks: DataFrame
    groups: list[str]
    features: list[str]

    def save(self, path: str) -> None:
        """Write the forest into the new folder `path`."""
        self.splits.write.parquet(os.path.join(path, "splits"))
        self.blocks.write.parquet(os.path.join(path, "blocks"))


def load_forest(spark: SparkSession, path: str, groups: list[str], features: list[str]) -> Forest:
    return Forest(spark.read.parquet(os.path.join(path, "splits")), spark.read.parquet(os.path.join(path, "blocks")), groups, features)


def _schema(df: DataFrame, columns: list[str]) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"{q(c)} {types[c]}" for c in columns)


def _packed(grown: Trees, features: int) -> dict[str, list]:
    """The columns of `NODES` for some trees.  Children follow from the order of the nodes: the first cut node's come after the roots, and so on."""
    cut = np.flatnonzero(grown.feature >= 0)
    root = np.arange(len(grown.feature))
    root[grown.child[cut]] = root[grown.child[cut] + 1] = cut
    while (root[root] != root).any():
        root = root[root]
    gain = np.bincount(root[cut] * features + grown.feature[cut], grown.gain[cut], grown.count * features)
    return {"_trees": [grown.count], "_feature": [grown.feature.astype(np.int8)],
            "_value": [np.where(grown.feature >= 0, grown.cut, grown.share)], "_gain": [gain]}


def _unpacked(row: pd.Series) -> Trees:
    feature, value = np.asarray(row["_feature"]), np.asarray(row["_value"])
    child = int(row["_trees"]) + 2 * (np.cumsum(feature >= 0) - 1)
    return Trees(int(row["_trees"]), feature, value, child, value, np.zeros(0))


def _grow_stems(points: DataFrame, groups: list[str], features: list[str], trees: int, tried: int, enough: int, seed: int) -> DataFrame:
    """A stem for each place (group, first tree, path) of `points`, or for every `TREES_A_STEM` trees where they have none yet."""
    place = [*groups, "_tree", "_path"]
    own = [c for c in place if c in points.columns]
    bins = [f"_b{i}" for i in range(len(features))]
    count = max(2, int(CELLS ** (1 / len(features))))
    shares = ", ".join(f"{i / count}D" for i in range(1, count))
    edges = cut_lineage(points.groupBy(*own).agg(*[
        F.expr(f"array_sort(array_distinct(concat(array(min({q(f)})), percentile_approx({q(f)}, array({shares}))))) AS _e{i}")
        for i, f in enumerate(features)]))
    binned = attach_small(points, edges, own, "inner").select(*own, "_attack", "_rows", *[
        F.expr(f"size(filter(_e{i}, e -> e < {q(f)})) AS _b{i}") for i, f in enumerate(features)])
    cells = binned.groupBy(*own, *bins, "_attack").agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_points"))
    if "_tree" not in own:
        cells = cells.select("*", F.expr(f"explode(sequence(0, {trees - 1}, {TREES_A_STEM})) AS _tree"), F.lit("").alias("_path"))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*bins, "_attack"])
        first, held, cell = pdf.iloc[0], pdf["_points"].to_numpy(), pdf[bins].to_numpy(float)
        rng = np.random.default_rng([seed, int(first["_tree"]), zlib.crc32(first["_path"].encode())])
        stem = grow_trees(cell, pdf["_attack"].to_numpy(float), pdf["_rows"].to_numpy()[None], tried, rng, held, enough)
        size = np.bincount(leaves(stem, 0, cell), held, len(stem.feature))
        end = np.where((stem.share <= 0) | (stem.share >= 1), SETTLED, np.where(size > enough, CUT_AGAIN, GROWN_ON))
        depth = np.zeros(len(stem.feature), int)
        for node in np.flatnonzero(stem.feature >= 0):
            depth[stem.child[node]:stem.child[node] + 2] = depth[node] + 1
        nodes = _packed(stem, len(features)) | {"_trees": [min(TREES_A_STEM, trees - int(first["_tree"]))]}
        return pd.DataFrame({**{c: [first[c]] for c in place}, **nodes, "_child": [np.where(stem.feature >= 0, stem.child, end)], "_depth": [depth.max()]})

    grown = cells.groupBy(*place).applyInPandas(grow, f"{_schema(cells, place)}, {NODES}, _child array<int>, _depth int")
    edge = f"get(get(array({', '.join(f'_e{i}' for i in range(len(features)))}), int(_feature[i])), int(floor(v)))"
    value = F.expr(f"transform(_value, (v, i) -> CASE WHEN _feature[i] < 0 THEN v ELSE {edge} END) AS _value")
    return cut_lineage(grown.join(edges, own).select(*[value if c == "_value" else c for c in grown.columns]))


def _climb(rows: DataFrame, stems: DataFrame, groups: list[str], features: list[str]) -> DataFrame:
    """Rows with each stem of their place, or of their group if they have no place yet, and the end they come to: its
    `_path`, `_end` (what stands for its child), `_share` and `_trees`."""
    place = [*groups, "_tree", "_path"]
    own = [c for c in place if c in rows.columns]
    value = "CASE _feature[n] " + " ".join(f"WHEN {i} THEN {q(f)}" for i, f in enumerate(features)) + " END"
    node = F.expr(f"aggregate(sequence(1, _depth), 0, (n, i) -> CASE WHEN _feature[n] < 0 THEN n WHEN {value} > _value[n] THEN _child[n] + 1 ELSE _child[n] END)")
    others = [c for c in rows.columns if c not in place]
    stems = stems.select(*place, "_trees", "_feature", "_value", "_child", F.greatest("_depth", F.lit(1)).alias("_depth"))
    found = attach_small(rows, stems, own, "inner").withColumn("_node", node)
    return found.select(*groups, "_tree", F.concat("_path", F.lit("/"), F.col("_node").cast("string")).alias("_path"),
                        *[c for c in others if c not in groups], F.expr("_child[_node] AS _end"), F.expr("_value[_node] AS _share"), "_trees")


def _divide(points: DataFrame, groups: list[str], features: list[str], trees: int, tried: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Grow stems for groups with too many points for one task.  Returns the points at the ends where trees grow on, and the stems."""
    enough = min(POINTS_A_TASK, ITEMS_A_BLOCK // min(trees, TREES_A_STEM))
    rows, ends, stems = points, [], []
    columns = [*groups, "_tree", "_path", *features, "_attack", "_rows"]
    while True:
        stems.append(_grow_stems(rows, groups, features, trees, tried, enough, seed))
        found = _climb(rows, stems[-1], groups, features)
        ends.append(found.where(F.col("_end") == GROWN_ON).select(*columns))
        if stems[-1].where(F.array_contains("_child", CUT_AGAIN)).isEmpty():
            return reduce(DataFrame.unionByName, ends), reduce(DataFrame.unionByName, stems)
        rows = cut_lineage(found.where(F.col("_end") == CUT_AGAIN).select(*columns))


def fit_forest(train: DataFrame, groups: list[str], features: list[str], label: str, trees: int, tried: int, resample: bool, seed: int) -> Forest:
    """Fit `trees` trees for each group, each on all rows or, with `resample`, on as many rows drawn with replacement.

    `tried` is the number of features that each cut chooses from.  Features hold numbers or infinities."""
    place = [*groups, "_tree", "_path"]
    points = cut_lineage(train.groupBy(*groups, *features, F.col(label).alias("_attack")).agg(F.count(F.lit(1)).alias("_rows")))
    sizes = cut_lineage(points.groupBy(*groups).agg(F.count(F.lit(1)).alias("_size")))
    several = F.greatest(F.lit(1), F.least(F.lit(trees), F.floor(ITEMS_A_BLOCK / F.col("_size"))))
    small = points.join(sizes.where(F.col("_size") <= POINTS_A_TASK).withColumn("_step", several.cast("int")), groups)
    small = small.select(*points.columns, F.expr(f"explode(sequence(0, {trees - 1}, _step)) AS _tree"), F.lit("").alias("_path"),
                         F.expr(f"least(_step, {trees} - _tree) AS _count"))
    large = sizes.where(F.col("_size") > POINTS_A_TASK)
    if large.isEmpty():
        stems = points.sparkSession.createDataFrame([], f"{_schema(small, place)}, {NODES}, _child array<int>, _depth int")
    else:
        rest, stems = _divide(points.join(large.select(*groups), groups, "left_semi"), groups, features, trees, tried, seed)
        small = small.unionByName(rest.withColumn("_count", F.expr(f"least({TREES_A_STEM}, {trees} - _tree)")))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*features, "_attack"])
        first, rows = pdf.iloc[0], pdf["_rows"].to_numpy()
        rng = np.random.default_rng([seed, int(first["_tree"]), zlib.crc32(first["_path"].encode())])
        count = int(first["_count"])
        if not resample:
            weights = np.tile(rows, (count, 1))
        elif not first["_path"]:
            weights = rng.multinomial(rows.sum(), rows / rows.sum(), count)
        else:  # how many of a group's drawn rows come to one end varies as well
            weights = rng.poisson(rows, (count, len(rows)))
            weights[weights.sum(axis=1) == 0] = rows
        grown = grow_trees(pdf[features].to_numpy(float), pdf["_attack"].to_numpy(float), weights, tried, rng)
        return pd.DataFrame({**{c: [first[c]] for c in place}, **_packed(grown, len(features))})

    # Points are few bytes but much work, so the number of tasks follows the work.
    items = trees * (sizes.agg(F.sum("_size")).first()[0] or 0)
    spread = small.repartition(1 + items // (2 * ITEMS_A_BLOCK), *place)
    blocks = spread.groupBy(*place).applyInPandas(grow, f"{_schema(small, place)}, {NODES}")
    return Forest(stems, cut_lineage(blocks), groups, features)


def predict_forest(forest: Forest, queries: DataFrame) -> DataFrame:
    """`queries` with `prediction`: 1 where the trees' mean attack share is over a half.  Groups without training rows get 0."""
    groups, features = forest.groups, forest.features
    place = [*groups, "_tree", "_path"]
    asked = cut_lineage(queries.select(*groups, *features).distinct())
    started = asked.join(forest.blocks.where("_path = ''").select(*place), groups)
    settled, walking = [], asked
    # A stem's path names the ends that led to it.
    levels = forest.splits.agg(F.max(F.size(F.split("_path", "/")))).first()[0] or 0
    for level in range(1, levels + 1):
        found = _climb(walking, forest.splits.where(F.size(F.split("_path", "/")) == level), groups, features)
        started = started.unionByName(found.where(F.col("_end") == GROWN_ON).select(*started.columns))
        settled.append(found.where(F.col("_end") == SETTLED).select(
            *groups, *features, (F.col("_share") * F.col("_trees")).alias("_votes"), F.col("_trees").cast("long").alias("_voters")))
        if level < levels:
            walking = cut_lineage(found.where(F.col("_end") == CUT_AGAIN).select(*started.columns))
    # Only blocks with many queries are sent to several tasks.
    parts = cut_lineage(started.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / POINTS_A_TASK).cast("int").alias("_parts")))
    started = attach_small(started, parts, place, "inner").withColumn("_part", F.pmod(F.xxhash64(*features), F.col("_parts")).cast("int")).drop("_parts")
    # Trees take much more room than anything else here, so they are sent only once.
    sent = attach_small(forest.blocks.drop("_gain"), parts, place, "inner").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    started, sent = started.toDF(*started.columns), sent.toDF(*sent.columns)

    def vote(known: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if known.empty or points.empty:
            return pd.DataFrame({c: [] for c in [*groups, *features, "_votes", "_voters"]})
        grown = _unpacked(known.iloc[0])
        return points[[*groups, *features]].assign(_votes=votes(grown, points[features].to_numpy(float)), _voters=grown.count)

    key = [*place, "_part"]
    found = sent.groupBy(*key).cogroup(started.groupBy(*key)).applyInPandas(
        vote, f"{_schema(started, [*groups, *features])}, _votes double, _voters long")
    found = reduce(DataFrame.unionByName, settled, found)
    found = found.groupBy(*groups, *features).agg((F.sum("_votes") * 2 > F.sum("_voters")).cast("int").alias("prediction"))
    return queries.join(found, [*groups, *features], "left").select(*queries.columns, F.coalesce("prediction", F.lit(0)).alias("prediction"))


def feature_importances(forest: Forest) -> DataFrame:
    """groups, feature, position (from 1) and importance: the share of a feature in the impurity that a tree's cuts take off, on average
    over the trees that have cuts."""
    groups, wide = forest.groups, len(forest.features)
    own = forest.blocks.select(*groups, "_tree", F.posexplode("_gain").alias("_i", "_less")).select(
        *groups, F.expr(f"_tree + _i DIV {wide} AS _tree"), F.expr(f"_i % {wide} AS _f"), "_less")
    shared = forest.splits.select(*groups, F.expr("explode(sequence(_tree, _tree + _trees - 1)) AS _tree"), "_gain").select(
        *groups, "_tree", F.posexplode("_gain").alias("_f", "_less"))
    less = own.unionByName(shared).where("_less > 0").groupBy(*groups, "_tree", "_f").agg(F.sum("_less").alias("_less"))
    own = less.withColumn("_part", F.col("_less") / F.sum("_less").over(Window.partitionBy(*groups, "_tree")))
    shares = own.groupBy(*groups, "_f").agg(F.sum("_part").alias("_sum"))
    every = less.select(*groups).distinct().withColumn("_f", F.explode(F.sequence(F.lit(0), F.lit(len(forest.features) - 1))))
    filled = every.join(shares, [*groups, "_f"], "left").fillna(0.0, ["_sum"])
    total = F.sum("_sum").over(Window.partitionBy(*groups))
    return filled.select(*groups, F.get(F.array(*[F.lit(f) for f in forest.features]), F.col("_f")).alias("feature"), (F.col("_f") + 1).alias("position"), (F.col("_sum") / total).alias("importance"))
