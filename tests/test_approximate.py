"""Approximate jobs stay within their stated error, checked by brute force."""

import math
import os

import numpy as np
import pandas as pd

from flowgauge.functions.columns import FIRST_TEN_NUMERIC
from flowgauge.plans import quality


def _flows(data_dir, folder):
    return pd.read_parquet(os.path.join(data_dir, folder, "flow_records.parquet"))


def test_approx_distinct_flows(spark, data_dir):
    pdf = _flows(data_dir, "sf0.01")
    got = {r["capture_id"]: (r["rows"], r["distinct_flows"]) for r in
           quality.approx_distinct_flows(spark, os.path.join(data_dir, "sf0.01")).collect()}
    for cid, part in list(pdf.groupby("capture_id")) + [(None, pdf)]:
        rows, approx = got[cid]
        exact = part["flow_id"].dropna().nunique()
        assert rows == len(part) and abs(approx - exact) <= 0.05 * exact


def test_approx_outlier_profile_ranks_and_counts(spark, data_dir):
    pdf = _flows(data_dir, "sf0.01")
    rows = quality.approx_outlier_profile(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows
    for r in rows:
        part = pdf[pdf["capture_id"] == r["capture_id"]]
        vals = part[r["column_name"]].astype(float)
        vals = np.sort(vals[np.isfinite(vals)].to_numpy())
        n = len(vals)
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            assert q in set(vals)
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right") - 1
            target = (n - 1) * p
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
        iqr = r["q3"] - r["q1"]
        exact = int(((vals < r["q1"] - 1.5 * iqr) | (vals > r["q3"] + 1.5 * iqr)).sum())
        assert r["outlier_count"] == exact
        assert math.isclose(r["outlier_pct"], 100.0 * exact / len(part))
    assert {r["column_name"] for r in rows} <= set(FIRST_TEN_NUMERIC)


def test_density_curve_against_direct_sum(spark, data_dir):
    pdf = _flows(data_dir, "sf0.001")
    got = quality.density_curve(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    for feature, part in got.groupby("feature"):
        v = pdf[feature].astype(float)
        v = v[np.isfinite(v)].to_numpy()
        n, a, b, s = len(v), v.min(), v.max(), v.std(ddof=1)
        h = s * n ** (-0.2)
        w = (b - a) / 40
        x = part.sort_values("point")["x"].to_numpy()
        direct = (w / h) * np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / math.sqrt(2 * math.pi)
        got_d = part.sort_values("point")["density"].to_numpy()
        assert np.max(np.abs(got_d - direct)) <= 0.01 * direct.max()
