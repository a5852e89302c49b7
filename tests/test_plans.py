"""Plan shape: quality jobs stay in the JVM and read only the columns they need."""

import os

import pytest

from flowgauge.plans import detection, quality

QUALITY_JOBS = ["missing_profile", "duplicate_rows", "quality_scores", "iqr_outliers", "valid_flow_duration",
                "class_ratios", "flow_time_window_check", "histogram", "rejected_capture_lines", "group_split"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUALITY_JOBS)
def test_no_python_in_plan(spark, data_dir, name):
    job = getattr(quality, name, None) or getattr(detection, name)
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_rule_job_reads_only_its_columns(spark, data_dir):
    plan = _plan(quality.valid_flow_duration(spark, os.path.join(data_dir, "sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("label" not in line and "src_ip" not in line for line in read)
