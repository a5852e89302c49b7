"""Delivered CSV lines: headers, quarantine reasons, redelivery and typed rows."""

import datetime

import pytest

from flowgauge.functions.columns import EXPORTER_COLUMNS

HEADER = ",".join(h for h, _, _ in EXPORTER_COLUMNS)


def _line(overrides=None, drop=None):
    values = []
    for header, snake, kind in EXPORTER_COLUMNS:
        if drop and snake in drop:
            continue
        v = {"string": "x", "bigint": "1", "double": "1.5"}[kind]
        if snake == "label":
            v = "DDoS"
        values.append((overrides or {}).get(snake, v))
    return ",".join(values)


def test_benchmark_input_drops_texts_that_are_no_numbers(spark):
    from flowgauge.operators.sampling import benchmark_input
    flows = spark.createDataFrame([(1, "a", "12", 1.0, 2, "DDoS"), (1, "b", "twelve", 1.0, 2, "DDoS"), (1, "c", "NaN", 1.0, 2, "DDoS"),
                                   (1, "d", "1", float("inf"), 2, "x")],
                                  "capture_id long, flow_id string, flow_duration string, flow_iat_mean double, tot_fwd_pkts long, label string")
    assert {(r.flow_id, r.flow_duration, r.label_class) for r in benchmark_input(flows).collect()} == {("a", 12.0, 1), ("d", 1.0, 0)}
    with pytest.raises(ValueError, match="flow_iat_mean, label"):
        benchmark_input(flows.drop("label", "flow_iat_mean"))
