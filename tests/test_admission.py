"""Delivered files are judged by their own flows and columns."""

import datetime
import os

from flowgauge.operators.admission import judge_files
from flowgauge.plans import quality


def test_flows_are_loaded_or_their_lines_kept(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    report = quality.admit_delivered_files(spark, folder, str(tmp_path / "out"), min_score=80).collect()
    loaded = {r[0]: r[1] for r in spark.read.parquet(str(tmp_path / "out" / "flows")).groupBy("file_id").count().collect()}
    kept = {r[0] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("file_id").distinct().collect()}
    assert loaded == {r.file_id: r.flows for r in report if r.admitted} and kept == {r.file_id for r in report if not r.admitted}
    assert len(report) == len(loaded) + len(kept)
