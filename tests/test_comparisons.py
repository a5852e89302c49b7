"""Shifts from a baseline, attack episodes, merged captures and choice of features, on small made-up flows."""

import datetime
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowgauge.functions.columns import COLUMN_TYPES, FLOW_COLUMNS
from flowgauge.functions.running import coarse, running_totals
from flowgauge.operators.episodes import attack_episodes
from flowgauge.operators.features import select_features
from flowgauge.operators.merge import merge_captures
from flowgauge.operators.shifts import baseline_shift

INF, NAN = float("inf"), float("nan")


def test_running_totals_count_smaller_values(spark):
    rows = [(k, float(v), (k * v) % 7) for k in (1, 2) for v in range(-300, 300)]
    df = spark.createDataFrame(rows, "k int, v double, n int").repartition(5)
    got = {(r.k, r.v): r.n_before for r in running_totals(df, ["k"], "v", ["n"]).collect()}
    assert got == {(k, v): sum(n for j, w, n in rows if j == k and w < v) for k, v, _ in rows}


def test_coarse_values_keep_their_order(spark):
    random.seed(3)
    values = sorted([random.gauss(0, 1) * 10.0 ** random.randint(-320, 307) for _ in range(5000)]
                    + [2.0 ** e * s * (1 + d) for e in range(-9, 9) for s in (-1, 1) for d in (-1e-15, 0, 1e-15)] + [0.0, 5e-324, 1.7e308, -1.7e308])
    got = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").select("i", coarse(F.col("v")).alias("r")).orderBy("i").collect()
    assert all(a.r <= b.r for a, b in itertools.pairwise(got))


def _distance(own, base):
    points = own + base
    return max((abs(np.mean([v <= x for v in own]) - np.mean([v <= x for v in base])) for x in points))


def test_shift_equals_plain_distance(spark):
    random.seed(5)
    # Capture 1 and the land capture 9 differ only inside one narrow range of values; capture 2 shares no value with it.
    sides = {1: [1e6 + random.random() for _ in range(300)], 9: [1e6 + random.random() ** 2 for _ in range(200)] + [1e6 + 0.5] * 9, 2: [-5.0, -1e300]}
    flows = spark.createDataFrame([(k, v, None) for k, values in sides.items() for v in [*values, INF, NAN, None]], "capture_id bigint, a double, b double")
    captures = spark.createDataFrame([(1, 9, "Underwater"), (2, 9, "Real IoUT"), (3, 9, "Underwater"), (9, None, "IoT")],
                                     "capture_id bigint, baseline_capture_id bigint, dataset_type string")
    got = {r.capture_id: r for r in baseline_shift(flows, captures, ["a", "b"]).collect()}
    assert set(got) == {1, 2} and got[2].ks_distance == 1.0 and got[2].column_name == "a"
    assert (got[1].value_count, got[1].baseline_value_count) == (300, 209)
    assert got[1].ks_distance == pytest.approx(_distance(sides[1], sides[9]))


def _attacks(spark, rows):
    return spark.createDataFrame([(1, "DDoS", *r, 1, -4) for r in rows],
                                 "capture_id bigint, label string, dst_ip string, src_ip string, timestamp string, flow_duration bigint,"
                                 " tot_fwd_pkts bigint, tot_bwd_pkts bigint")


def test_a_pause_as_long_as_the_gap_does_not_end_an_episode(spark):
    flows = _attacks(spark, [("t", "a", "01/02/2026 10:00", 60_000_000), ("t", "b", "01/02/2026 11:01", None), ("t", None, "2026-02-01 12:01:00.000001", -3),
                             ("t", "a", "01/02/2026 12:01", 0), ("u", "a", "01/02/2026 10:30", 0), ("t", "a", "unknown", 0), (None, "a", "01/02/2026 10:30", 0)])
    got = {(r.dst_ip, r.started_at): tuple(r)[3:] for r in attack_episodes(flows).collect()}

    def at(*time):
        return datetime.datetime(2026, 2, 1, *time)

    assert got == {("t", at(10)): (at(12, 1, 0, 1), 4, 2, 4), ("u", at(10, 30)): (at(10, 30), 1, 1, 1)}
    assert sorted(r.flows for r in attack_episodes(flows, 59).collect()) == [1, 1, 1, 2]
    assert attack_episodes(flows, 0).count() == 5


def test_a_long_flow_bridges_later_slots(spark):
    flows = _attacks(spark, [("t", "a", "01/02/2026 10:00", 5 * 3_600_000_000), ("t", "a", "01/02/2026 11:30", 0), ("t", "a", "01/02/2026 15:59", 0)])
    assert [r.flows for r in attack_episodes(flows).collect()] == [3]


def _flows(spark, rows):
    df = spark.createDataFrame(rows, "capture_id bigint, flow_id string, label string, totlen_fwd_pkts double, flow_duration bigint")
    fill = {"string": F.lit("x"), "double": F.lit(1.0), "bigint": F.lit(1).cast("long")}
    return df.select("capture_id", *[F.col(c) if c in df.columns else fill[COLUMN_TYPES[c]].alias(c) for c in FLOW_COLUMNS])


def test_merging_keeps_each_flow_once(spark):
    captures = spark.createDataFrame([(1, "IoT"), (2, "merged iot"), (3, "Underwater")], "capture_id bigint, dataset_type string")
    flows = _flows(spark, [(2, "a", "ddos", NAN, 10), (1, "a", "ddos", None, 10), (3, "a", "ddos", None, 10), (1, "b", None, 0.0, 2_000_000),
                           (2, "b", None, -0.0, 2_000_000), (1, "c", "Benign", INF, 0), (7, "d", "ddos", 1.0, 1)])
    merged = merge_captures(flows, captures)
    got = {(r.dataset, r.flow_id): (r.capture_id, r.bytes_per_s, r.packets_per_s, r.label_class) for r in merged.collect()}
    assert merged.count() == 4 and got == {("land", "a"): (1, None, 200_000.0, 1), ("underwater", "a"): (3, None, 200_000.0, 1),
                                           ("land", "b"): (1, 0.5, 1.0, None), ("land", "c"): (1, None, None, 0)}
    again = merge_captures(merged.select("capture_id", *FLOW_COLUMNS), captures)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def _plain_selection(x, attack, limit=0.95, wanted=3):
    """auc, twin and choice per column, from all pairs of values."""
    found = []
    for i in range(x.shape[1]):
        a, b = (x[attack == c, i][np.isfinite(x[attack == c, i])] for c in (1, 0))
        if len(a) and len(b):
            found.append((i, float(np.mean((a[:, None] > b) + (a[:, None] == b) / 2))))
    kept, out = [], {}
    for i, auc in sorted(found, key=lambda f: (-round(abs(f[1] - 0.5), 10), f[0])):
        def close(j):
            both = np.isfinite(x[:, i]) & np.isfinite(x[:, j])
            return both.sum() > 1 and x[both, i].std() > 0 and x[both, j].std() > 0 and abs(np.corrcoef(x[both, i], x[both, j])[0, 1]) > limit

        twin = next((j for j in kept if close(j)), None)
        out[i] = (pytest.approx(auc), twin, twin is None and len(kept) < wanted)
        if twin is None:
            kept.append(i)
    return out


def test_features_equal_a_plain_selection(spark):
    rng = np.random.default_rng(1)
    attack = rng.integers(0, 2, 200)
    base = rng.normal(size=(200, 4)) + attack[:, None] * [2.0, 1.0, 0.5, 0.0]
    x = np.column_stack([base, base[:, 0] * -3 + 1e7, np.round(base[:, 1]), base[:, 1] * 5, np.full(200, 7.0), np.where(attack == 1, base[:, 2], np.nan)])
    x[::9, 4], x[::7, 1], x[3, 2] = np.nan, INF, -INF
    names = [f"c{i}" for i in range(x.shape[1])]
    rows = [(k, "DDoS" if a else "Benign", *map(float, r)) for k in (1, 2) for a, r in zip(attack, x)] + [(1, None, *[9e9] * len(names)), (3, "DDoS", *[1.0] * len(names))]
    flows = spark.createDataFrame(rows, "capture_id bigint, label string, " + ", ".join(f"{n} double" for n in names)).repartition(4)
    want = {names[i]: (auc, None if twin is None else names[twin], chosen) for i, (auc, twin, chosen) in _plain_selection(x, attack).items()}
    got = select_features(flows, names).collect()
    for capture in (1, 2):
        assert {r.column_name: tuple(r)[2:] for r in got if r.capture_id == capture} == want
    assert {r.capture_id for r in got} == {1, 2}
    assert want["c7"][0] == 0.5 and "c8" not in want


def test_empty_tables(spark):
    captures = spark.createDataFrame([], "capture_id bigint, baseline_capture_id bigint, dataset_type string")
    flows = _flows(spark, [])
    assert not [r for df in (baseline_shift(flows, captures), attack_episodes(flows), merge_captures(flows, captures), select_features(flows)) for r in df.collect()]
