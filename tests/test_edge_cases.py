"""Hand-written edge cases for cleaning, profiles, rules, classes and scores."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowgauge.functions.quantiles import exact_quantiles
from flowgauge.operators import classes, clean, profile, rules, score

INF = float("inf")


def _col(spark, values, name="flow_byts_s"):
    return spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], f"capture_id bigint, i int, {name} double")


def _values(df, name="flow_byts_s"):
    return [r[name] for r in df.orderBy("i").collect()]


def test_clamp_infinite(spark):
    out = clean.clamp_infinite(_col(spark, [1.0, 5.0, INF, -INF, None]), columns=["flow_byts_s"])
    assert _values(out) == [1.0, 5.0, 5.0, 1.0, None]


def test_clamp_keeps_infinities_without_finite_values(spark):
    out = clean.clamp_infinite(_col(spark, [INF, INF]), columns=["flow_byts_s"])
    assert _values(out) == [INF, INF]


def test_clamp_turns_nan_into_null(spark):
    out = clean.clamp_infinite(_col(spark, [1.0, float("nan")]), columns=["flow_byts_s"])
    assert _values(out) == [1.0, None]


def test_fill_nonfinite_max(spark):
    out = clean.fill_nonfinite_max(_col(spark, [1.0, 5.0, INF, -INF, None]), columns=["flow_byts_s"])
    assert _values(out) == [1.0, 5.0, 5.0, 5.0, 5.0]


def test_fill_nonfinite_max_leaves_columns_without_infinity(spark):
    out = clean.fill_nonfinite_max(_col(spark, [1.0, None]), columns=["flow_byts_s"])
    assert _values(out) == [1.0, None]


def test_impute_mean(spark):
    out = clean.impute_mean(_col(spark, [1.0, 5.0, INF, -INF, None]), columns=["flow_byts_s"])
    assert _values(out) == [1.0, 5.0, 3.0, 3.0, 3.0]


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, "a", None), (1, "b", 2.0)],
                               "capture_id bigint, flow_id string, flow_byts_s double")
    row = profile.duplicate_rows(df).collect()[0]
    assert (row["rows"], row["duplicate_rows"], row["duplicate_pct"]) == (4, 2, 50.0)


def test_duplicates_after_clamping(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (1, "a", INF)], "capture_id bigint, flow_id string, flow_byts_s double")
    row = profile.duplicate_rows(clean.clamp_infinite(df)).collect()[0]
    assert row["duplicate_rows"] == 1


def test_missing_profile_counts_nan_not_infinity(spark):
    df = spark.createDataFrame([(1, float("nan"), "x"), (1, INF, None), (1, 2.0, "y"), (1, None, "z")],
                               "capture_id bigint, flow_byts_s double, label string")
    got = {r["column_name"]: (r["missing_count"], r["missing_pct"]) for r in profile.missing_profile(df).collect()}
    assert got == {"flow_byts_s": (2, 50.0), "label": (1, 25.0)}


def test_flow_rate_rule_half_and_skip(spark):
    df = spark.createDataFrame([(1, 10, 5.0, 5.0, 1.0), (1, 0, 5.0, 5.0, 1.0), (2, 0, 1.0, 1.0, 1.0)],
                               "capture_id bigint, flow_duration bigint, totlen_fwd_pkts double, "
                               "totlen_bwd_pkts double, flow_byts_s double")
    got = {r["capture_id"]: (r["passing"], r["pass_rate"]) for r in
           rules.pass_rates(df, rules.flow_rate_consistency_rule()).collect()}
    assert got == {1: (1, 0.5), 2: (None, None)}


def test_nan_duration_fails(spark):
    df = spark.createDataFrame([(1, None), (1, 3)], "capture_id bigint, flow_duration bigint")
    row = rules.pass_rates(df, rules.valid_flow_duration_rule()).collect()[0]
    assert row["passing"] == 1


def test_syn_ack_without_tcp(spark):
    df = spark.createDataFrame([(1, 17, 1, 1)], "capture_id bigint, protocol bigint, syn_flag_cnt bigint, ack_flag_cnt bigint")
    row = rules.syn_ack_ratio(df).collect()[0]
    assert row["tcp_rows"] == 0 and row["syn_ack_share"] is None


def test_label_tags(spark):
    # Made-up labels covering case, accents and missing values.
    labels = ["DDoS", "ddos", "non-ddos benign", "scan", None, "Bénign"]
    df = spark.createDataFrame([(1, x) for x in labels], "capture_id bigint, label string")
    row = classes.class_balance(df).collect()[0]
    assert (row["ddos_count"], row["benign_count"]) == (3, 1)
    strict = {r["label"]: r["label_strict"] for r in profile.label_classes(df).collect()}
    assert sum(strict.values()) == 1


def test_capped_ratios(spark):
    df = spark.createDataFrame([(1, "ddos", 2.0, 1, 1), (1, "benign", 0.0, 1, 1),
                                (2, "ddos", 0.0, 1, 1), (2, "benign", 0.0, 1, 1)],
                               "capture_id bigint, label string, flow_pkts_s double, flow_duration bigint, syn_flag_cnt bigint")
    capped = {r["capture_id"]: r["pkt_rate_ratio"] for r in classes.class_ratios_capped(df).collect()}
    plain = {r["capture_id"]: r["pkt_rate_ratio"] for r in classes.class_ratios(df).collect()}
    assert capped == {1: 1000.0, 2: 1.0}
    assert plain == {1: None, 2: None}


def test_quantiles_do_not_depend_on_partitioning(spark):
    rows = [(1 + (i % 3), float((i * 7919) % 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "capture_id bigint, v double")
    a = exact_quantiles(df, ["capture_id"], "v", {"m": 0.5, "p9": 0.9}).orderBy("capture_id").collect()
    b = exact_quantiles(df.repartition(7), ["capture_id"], "v", {"m": 0.5, "p9": 0.9}).orderBy("capture_id").collect()
    assert a == b
    import numpy as np
    for r in a:
        vals = np.array([v for c, v in rows if c == r["capture_id"]])
        assert math.isclose(r["m"], float(np.percentile(vals, 50)))
        assert math.isclose(r["p9"], float(np.percentile(vals, 90)))


@pytest.mark.parametrize("missing,dups,infs,failed,expected,grade", [
    (0, 1, 0, 1, 90, "Excellent"), (0, 0, 0, 1, 95, "Excellent"), (3, 0, 0, 1, 85, "Good"),
    (19, 0, 0, 1, 85, "Good"), (5, 3, 2, 5, 45, "Poor"), (0, 0, 0, 0, 100, "Excellent"),
])
def test_score_and_grade(spark, missing, dups, infs, failed, expected, grade):
    # Per-capture counts in, score and grade out.
    rule_list = rules.consistency_rules()
    row = {"missing_values_count": missing, "duplicate_rows": dups, "infinite_values": infs, "total_rows": 100}
    for i, r in enumerate(rule_list):
        row[f"{r.name}__pass"] = 50 if i < failed else 100
        row[f"{r.name}__elig"] = 100
    df = spark.createDataFrame([row])
    pen = score._penalties(rule_list)
    out = df.select(pen["final_score"].alias("s"), *score.grade_columns(pen["final_score"])).collect()[0]
    assert (out["s"], out["grade"]) == (expected, grade)


def test_grade_distribution_includes_zero_counts(spark):
    scores = spark.createDataFrame([(1, 95, "Excellent"), (2, 85, "Good")], "capture_id bigint, final_score int, grade string")
    got = [(r["rank"], r["grade"], r["datasets"]) for r in score.grade_distribution(scores).collect()]
    assert got == [(1, "Excellent", 1), (2, "Good", 1), (3, "Fair", 0), (4, "Poor", 0)]


def test_timestamp_layouts(spark):
    texts = ["13/02/2026 10:20:39 AM", " 2026-02-13 22:20:39.000001 ", "13/02/2026 22:20", "12/02/2026 12:05:00 AM",
             "31/02/2026 10:00", "2026-02-13", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(profile.parse_flow_timestamp(F.col("t"))).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2026-02-13T10:20:39", "2026-02-13T22:20:39.000001", "2026-02-13T22:20:00", "2026-02-12T00:05:00",
        None, None, None]


def test_quantiles_of_large_groups_match_numpy(spark):
    """Groups above the size whose whole range is one bracket: smooth, mostly ties, and with values near the largest double."""
    draw = np.random.default_rng(3)
    groups = {"smooth": draw.lognormal(0, 3, 30_000), "ties": draw.integers(0, 4, 30_000).astype(float),
              "wide": np.concatenate([draw.normal(0, 1, 20_000), np.repeat([-1.7e308, 1.7e308], 3_000)])}
    rows = pd.DataFrame({"capture_id": np.repeat(list(groups), [len(v) for v in groups.values()]),
                         "v": np.concatenate(list(groups.values()))})
    probs = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    found = exact_quantiles(spark.createDataFrame(rows), ["capture_id"], "v", probs).collect()
    assert len(found) == 3
    for row in found:
        values = np.sort(groups[row["capture_id"]])
        for name, p in probs.items():
            assert row[name] == pytest.approx(np.quantile(values, p), rel=1e-12)
