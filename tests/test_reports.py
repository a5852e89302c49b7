"""Reports and result tables of whole jobs over the smallest tables, held against plain sums."""

import glob
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowgauge.operators import sampling
from flowgauge.plans import detection, quality
from flowgauge.sources.sinks import write_report


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def flows(folder):
    return pq.read_table(os.path.join(folder, "flow_records.parquet")).to_pandas()


def test_validation_report_states_what_the_flows_hold(spark, folder, flows, tmp_path):
    write_report(quality.validate_captures(spark, folder), f"{tmp_path}/report")
    report = spark.read.parquet(f"{tmp_path}/report").toPandas()
    value = report.set_index(["capture_id", "metric", "feature"])["value"].sort_index()
    for capture, own in flows.groupby("capture_id"):
        assert value[capture, "rows"].item() == len(own)
        assert value[capture, "missing_count", "label"].item() == own["label"].isna().sum()
        attacks = own["label"].str.lower().str.contains("ddos", na=False)
        assert value[capture, "ddos_count"].item() == attacks.sum()
        assert value[capture, "valid_share", "syn_flag_cnt"].item() == pytest.approx((own[own["protocol"] == 6]["syn_flag_cnt"] >= 0).mean())
    assert set(report["section"]) == {"completeness", "flow_consistency", "protocol_flags", "attack_patterns", "statistics", "score"}
    assert report[report["metric"] == "final_score"]["value"].between(0, 100).all()


def test_comparison_report_lists_labels_by_frequency(spark, folder, flows):
    report = detection.comparison_report(spark, folder).toPandas()
    assert set(report["section"]) == {"shape", "labels", "statistics", "model"}
    counts = report[report["metric"] == "label_count"]
    for capture, own in counts.groupby("capture_id"):
        expected = flows[flows["capture_id"] == capture]["label"].value_counts()
        assert own["value"].tolist() == expected.tolist() and dict(zip(own["feature"], own["value"])) == expected.to_dict()


def test_split_summary_adds_up(spark, folder):
    rows = detection.benchmark_input(spark, folder).groupBy("capture_id").agg(F.count("*").alias("n"), F.sum("label_class").alias("a")).toPandas()
    summary = detection.split_summary(spark, folder).toPandas().groupby("capture_id").sum(numeric_only=True)
    expected = rows.set_index("capture_id").sort_index()
    assert (summary["rows"] == expected["n"]).all() and (summary["attack_rows"] == expected["a"]).all()
    assert np.allclose(summary["share"], 1) and (summary["attack_rows"] + summary["benign_rows"] == summary["rows"]).all()


def test_infinite_values_leave_the_other_scores_alone(spark):
    rows = [(1, x, "train") for x in (1.0, 3.0, float("inf"))] + [(1, 5.0, "test")]
    table = spark.createDataFrame(rows, "capture_id long, x double, split string")
    assert {r.x: r.z_x for r in sampling.standardize(table, ["x"]).collect()} == {1.0: -1.0, 3.0: 1.0, 5.0: 3.0, float("inf"): float("inf")}
