"""Cleaning captures and comparing delivered with loaded flows, on a few made-up flows."""

import datetime

from pyspark.sql import functions as F

from flowgauge.functions.columns import COLUMN_TYPES, FLOW_COLUMNS
from flowgauge.operators import deliveries


def _flows(spark, rows, extra=""):
    """Complete flows that differ in flow id, timestamp, label and byte rate only."""
    df = spark.createDataFrame(rows, "capture_id bigint, flow_id string, timestamp string, label string, flow_byts_s double" + extra)
    given = df.columns
    fill = {"string": F.lit("x"), "double": F.lit(1.0), "bigint": F.lit(1).cast("long"), "long": F.lit(1).cast("long")}
    return df.select("capture_id", *[F.col(c) if c in given else fill[COLUMN_TYPES[c]].alias(c) for c in FLOW_COLUMNS],
                     *[c for c in given if c not in FLOW_COLUMNS and c != "capture_id"])


def test_flows_are_paired_one_to_one(spark):
    delivered = _flows(spark, [(1, "a", "t", "DDoS", 1.0), (1, "a", "t", "DDoS", 1.0), (1, "a", "t", "DDoS ", 1.0),
                               (1, None, None, "Benign", float("nan")), (1, "b", "t", "Benign", 0.0), (2, "a", "t", "DDoS", 1.0)])
    loaded = _flows(spark, [(1, "a", "t", "DDoS", 1.0), (1, "a", "t", "DDoS", 2.0), (1, None, None, "Benign", None),
                            (1, "b", "t", "Benign", -0.0), (1, "b", "u", "Benign", 0.0)])
    got = {r.capture_id: tuple(r)[1:] for r in deliveries.reconciliation(deliveries.match_flows(delivered, loaded)).collect()}
    # delivered, loaded, equal, differing, missing, extra
    assert got == {1: (5, 5, 3, 1, 1, 1), 2: (1, 0, 0, 0, 1, 0)}


def test_cleaning_removes_incomplete_and_repeated_flows(spark):
    inf = float("inf")
    flows = _flows(spark, [(1, "a", "t", "DDoS", 5.0), (1, "a", "t", "DDoS", inf), (1, "b", "t", None, 1.0),
                           (1, "c", "t", "DDoS", float("nan")), (1, "d", "t", "DDoS", 2.0), (2, "a", "t", None, 1.0)])
    cleaned = deliveries.clean_flows(flows)
    got = {r.capture_id: r for r in deliveries.cleaning_report(flows, cleaned).collect()}
    assert tuple(got[1])[1:5] == (5, 2, 1, 2) and got[1].score_after > got[1].score_before
    assert tuple(got[2])[1:5] == (1, 1, 0, 0) and got[2].score_after is None
    assert deliveries.clean_flows(cleaned).count() == 2


def test_late_files_are_left_out(spark):
    def day(n):
        return datetime.datetime(2026, 1, n)

    captures = spark.createDataFrame([(1, day(10)), (2, day(1))], "capture_id bigint, collected_to timestamp")
    # File 1 came in time and once more later, file 2 late, file 3 belongs to a capture with late files only.
    lines = spark.createDataFrame([(1, 1, 1, day(9), "p"), (1, 1, 1, day(20), "p"), (2, 1, 1, day(11), "p"), (3, 2, 1, day(2), "p")],
                                  "file_id bigint, capture_id bigint, line_no bigint, received_at timestamp, file_path string")
    flows = _flows(spark, [(1, "a", "t", "DDoS", 1.0, 1, 2), (1, "b", "t", "Benign", 1.0, 2, 2), (2, "c", "t", "DDoS", 1.0, 3, 2)],
                   ", file_id bigint, line_no bigint")
    got = {r.capture_id: r for r in deliveries.late_file_impact(lines, flows, captures).collect()}
    assert (got[1].files, got[1].late_files, got[1].flows_all, got[1].flows_in_time, got[1].ddos_ratio_change) == (2, 1, 2, 1, 0.5)
    assert (got[2].flows_in_time, got[2].ddos_count_in_time, got[2].score_in_time, got[2].score_change) == (0, 0, None, None)
