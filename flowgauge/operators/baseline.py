"""Underwater captures compared with the land capture they are based on.

Three checks: latency (mean inter-arrival time) over 1.5 times the land
one, bandwidth (mean byte rate) over 20% lower, and variation of flow
duration (sample deviation over mean) over 1.5 times the land one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import finite_or_null, is_underwater

KEY = "capture_id"


def latency_value() -> Column:
    return F.avg(F.col("flow_iat_mean"))


def bandwidth_value() -> Column:
    return F.avg(finite_or_null("flow_byts_s"))


def variability_value() -> Column:
    dur = F.col("flow_duration").cast("double")
    return F.when(F.avg(dur) > 0, F.stddev_samp(dur) / F.avg(dur))


def baseline_pairs(flows: DataFrame, captures: DataFrame) -> DataFrame:
    """capture_id and baseline_capture_id of underwater captures where both captures have flows."""
    present = flows.select(KEY).distinct()
    water = captures.where(is_underwater("dataset_type")).select(KEY, "baseline_capture_id")
    return (water.join(present, on=KEY, how="left_semi")
            .join(present.withColumnRenamed(KEY, "baseline_capture_id"), on="baseline_capture_id", how="left_semi")
            .select(KEY, "baseline_capture_id"))


def baseline_check(clamped: DataFrame, captures: DataFrame, value: Column,
                   threshold: Callable[[Column], Column], passes: Callable[[Column, Column], Column]) -> DataFrame:
    """capture_id, baseline_capture_id, value, baseline_value, threshold,
    passed for underwater captures whose capture and baseline both have flows."""
    per_capture = clamped.groupBy(KEY).agg(value.alias("value"))
    water = captures.where(is_underwater("dataset_type") & F.col("baseline_capture_id").isNotNull()).select(
        KEY, "baseline_capture_id")
    base = per_capture.select(F.col(KEY).alias("baseline_capture_id"), F.col("value").alias("baseline_value"))
    out = per_capture.join(water, on=KEY, how="inner").join(base, on="baseline_capture_id", how="inner")
    t = threshold(F.col("baseline_value"))
    return out.select(KEY, "baseline_capture_id", "value", "baseline_value", t.alias("threshold"),
                      F.coalesce(passes(F.col("value"), t), F.lit(False)).alias("passed"))


def latency_increase(clamped: DataFrame, captures: DataFrame, factor: float = 1.5) -> DataFrame:
    return baseline_check(clamped, captures, latency_value(), lambda b: b * F.lit(factor), lambda v, t: v > t)


def bandwidth_reduction(clamped: DataFrame, captures: DataFrame, drop: float = 0.2) -> DataFrame:
    return baseline_check(clamped, captures, bandwidth_value(), lambda b: b * F.lit(1.0 - drop), lambda v, t: v < t)


def variability_increase(clamped: DataFrame, captures: DataFrame, factor: float = 1.5) -> DataFrame:
    return baseline_check(clamped, captures, variability_value(), lambda b: b * F.lit(factor), lambda v, t: v > t)


def capture_baseline_report(latency: DataFrame, bandwidth: DataFrame, variability: DataFrame) -> DataFrame:
    """The three checks side by side, one row per capture with a latency row."""
    def part(df: DataFrame, name: str) -> DataFrame:
        ratio = F.when((F.col("baseline_value") != 0), F.col("value") / F.col("baseline_value"))
        return df.select(KEY, ratio.alias(f"{name}_ratio"), F.col("passed").alias(f"{name}_passed"))

    out = (latency.select(KEY, "baseline_capture_id").join(part(latency, "latency"), on=KEY)
           .join(part(bandwidth, "bandwidth"), on=KEY, how="left")
           .join(part(variability, "variability"), on=KEY, how="left"))
    all_passed = F.coalesce(F.col("latency_passed") & F.col("bandwidth_passed") & F.col("variability_passed"),
                            F.lit(False))
    return out.select(KEY, "baseline_capture_id", "latency_ratio", "bandwidth_ratio", "variability_ratio",
                      "latency_passed", "bandwidth_passed", "variability_passed", all_passed.alias("all_passed"))
