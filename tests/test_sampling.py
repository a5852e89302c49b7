"""Splits, folds, nearest neighbours and oversampling, against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowgauge.operators import sampling


def _bench_rows(spark, n=600, captures=(1, 2), seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cid = captures[i % len(captures)]
        flow = None if i % 97 == 0 else f"f{rnd.randint(0, 80)}"
        if i % 5 == 0:
            flow = "hot"  # one flow id holding a large share of rows
        label = 1 if rnd.random() < 0.7 else 0
        rows.append((cid, flow, rnd.expovariate(1e-3), rnd.expovariate(1e-2), float(rnd.randint(1, 40)), label, 7, i))
    return spark.createDataFrame(rows, "capture_id bigint, flow_id string, flow_duration double, flow_iat_mean double, "
                                       "tot_fwd_pkts double, label_class int, _file bigint, _pos bigint")


def test_group_split_keeps_groups_and_exact_counts(spark):
    out = sampling.group_split(_bench_rows(spark)).collect()
    per_group = {}
    for r in out:
        per_group.setdefault((r["capture_id"], r["flow_id"]), set()).add(r["split"])
    assert all(len(s) == 1 for s in per_group.values())
    for cid in (1, 2):
        groups = {k: next(iter(v)) for k, v in per_group.items() if k[0] == cid}
        g = len(groups)
        n_test = math.ceil(g / 4)
        n_val = math.ceil((g - n_test) / 3)
        counts = {s: sum(1 for v in groups.values() if v == s) for s in ("test", "validation", "train")}
        assert counts == {"test": n_test, "validation": n_val, "train": g - n_test - n_val}


def test_group_split_is_repeatable_and_seeded(spark):
    df = _bench_rows(spark)
    a = sorted((r["_pos"], r["split"]) for r in sampling.group_split(df).collect())
    b = sorted((r["_pos"], r["split"]) for r in sampling.group_split(df.repartition(5)).collect())
    c = sorted((r["_pos"], r["split"]) for r in sampling.group_split(df, seed=7).collect())
    assert a == b and a != c


def test_stratified_split_counts(spark):
    df = _bench_rows(spark).withColumnRenamed("label_class", "label_strict")
    out = sampling.stratified_split(df).collect()
    for cid in (1, 2):
        rows = [r for r in out if r["capture_id"] == cid]
        assert sum(r["split"] == "test" for r in rows) == math.ceil(0.3 * len(rows) - 1e-9)
        for cls in (0, 1):
            c = sum(r["label_strict"] == cls for r in rows)
            t = sum(r["label_strict"] == cls and r["split"] == "test" for r in rows)
            assert abs(t - 0.3 * c) < 1


def test_benchmark_split_without_flow_ids_keeps_class_shares(spark):
    out = sampling.stratified_benchmark_split(_bench_rows(spark).drop("flow_id")).collect()
    for cid in (1, 2):
        rows = [r for r in out if r["capture_id"] == cid]
        n_test = math.ceil(len(rows) / 4)
        n_val = math.ceil((len(rows) - n_test) / 3)
        counts = {s: sum(r["split"] == s for r in rows) for s in ("test", "validation")}
        assert counts == {"test": n_test, "validation": n_val}
        for cls in (0, 1):
            of = [r["split"] for r in rows if r["label_class"] == cls]
            left = len(of) - of.count("test")
            assert abs(of.count("test") - len(of) * n_test / len(rows)) < 1
            assert abs(of.count("validation") - left * n_val / (len(rows) - n_test)) < 1


def test_folds_are_balanced(spark):
    out = sampling.stratified_folds(_bench_rows(spark)).collect()
    for cid in (1, 2):
        for cls in (0, 1):
            sizes = [sum(1 for r in out if r["capture_id"] == cid and r["label_class"] == cls and r["fold"] == f)
                     for f in range(10)]
            assert max(sizes) - min(sizes) <= 1


def test_smote_balances_and_interpolates(spark):
    df = _bench_rows(spark, n=300)
    coords = ["flow_duration", "flow_iat_mean", "tot_fwd_pkts"]
    out = sampling.smote(df, coords).collect()
    for cid in (1, 2):
        rows = [r for r in out if r["capture_id"] == cid]
        ones = sum(r["label_class"] == 1 for r in rows)
        zeros = sum(r["label_class"] == 0 for r in rows)
        assert ones == zeros
        minority = [r for r in rows if r["label_class"] == 0 and not r["synthetic"]]
        synth = [r for r in rows if r["synthetic"]]
        assert synth and all(r["flow_id"] is None for r in synth)
        for c in coords:
            lo, hi = min(r[c] for r in minority), max(r[c] for r in minority)
            assert all(lo - 1e-9 <= r[c] <= hi + 1e-9 for r in synth)
    originals = sum(not r["synthetic"] for r in out)
    assert originals == df.count()


def test_standardize_train_moments(spark):
    df = sampling.group_split(_bench_rows(spark))
    z = sampling.standardize(df).where(F.col("split") == "train")
    for f in ("flow_duration", "flow_iat_mean", "tot_fwd_pkts"):
        stats = z.groupBy("capture_id").agg(F.avg("z_" + f).alias("m"), F.stddev_pop("z_" + f).alias("s")).collect()
        for r in stats:
            assert abs(r["m"]) < 1e-9 and abs(r["s"] - 1) < 1e-9


def test_smote_is_the_same_in_small_blocks(spark, monkeypatch):
    rows = [("c", f"f{i}", float(i), float(i % 7), int(i < 4), 1, i) for i in range(60)]
    df = spark.createDataFrame(rows, "capture_id string, flow_id string, x double, y double, label_class int, _file long, _pos long")

    def balanced():
        return sorted(map(tuple, sampling.smote(df, ["x", "y"]).where("synthetic").select("x", "y", "_file", "_pos").collect()))

    whole = balanced()
    monkeypatch.setattr(sampling, "QUOTA_BLOCK", 3)
    assert len(whole) == 52 and balanced() == whole


def test_stratified_split_shuffles_identities_only(spark, capsys):
    rows = [(1, i % 2, float(i), 7, i) for i in range(40)]
    df = spark.createDataFrame(rows, "capture_id long, label_strict int, payload double, _file long, _pos long")
    sampling.stratified_split(df).explain("formatted")
    exchanges = capsys.readouterr().out.split(") Exchange\n")[1:]
    assert exchanges and not any("payload" in exchange.split("\n")[0] for exchange in exchanges)
