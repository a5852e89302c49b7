"""All captures as one land and one underwater dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import attack_tag, is_finite, is_underwater, q
from flowgauge.functions.joins import attach_small
from flowgauge.operators.profile import parse_flow_timestamp
from flowgauge.sources.tables import exporter_columns

KEY = "capture_id"
MERGED_COLUMNS = ["dataset", KEY, "flow_id", "started_at", "bytes_per_s", "packets_per_s", "label_class"]


def _per_second(forward: str, backward: str) -> Column:
    """Both totals per second of the flow; NULL unless the duration is positive and the totals are finite and not negative."""
    a, b, duration = (F.col(c).cast("double") for c in (forward, backward, "flow_duration"))
    return F.when((duration > 0) & is_finite(a) & is_finite(b) & (a >= 0) & (b >= 0), (a + b) * 1e6 / duration)


def merge_captures(flows: DataFrame, captures: DataFrame) -> DataFrame:
    """Each distinct flow of the land and of the underwater captures once, with a common time, rates in units per second and a class.

    Flows are the same when all exporter columns are equal, NaN counting as missing; the smallest capture_id is kept.  Rates are worked
    out from totals, as the exporters' own rates differ in unit.  Flows of captures outside the catalogue are left out.
    The result has MERGED_COLUMNS first and then the other exporter columns."""
    columns, types = exporter_columns(flows), dict(flows.dtypes)
    same = [F.expr(f"nanvl({q(c)}, NULL) AS {q(c)}") if types[c] == "double" else F.col(c) for c in columns]
    datasets = captures.select(KEY, F.when(is_underwater(), "underwater").otherwise("land").alias("dataset"))
    once = attach_small(flows.select(KEY, *same), datasets, on=[KEY], how="inner").groupBy("dataset", *columns).agg(F.min(KEY).alias(KEY))
    return once.select(
        "dataset", KEY, "flow_id", parse_flow_timestamp(F.col("timestamp")).alias("started_at"),
        _per_second("totlen_fwd_pkts", "totlen_bwd_pkts").alias("bytes_per_s"), _per_second("tot_fwd_pkts", "tot_bwd_pkts").alias("packets_per_s"),
        F.when(F.col("label").isNotNull(), attack_tag().cast("int")).alias("label_class"), *[c for c in columns if c != "flow_id"])
