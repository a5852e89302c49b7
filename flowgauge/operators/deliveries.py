"""Cleaned captures, and delivered files compared with the flows that were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import q
from flowgauge.operators import classes, clean, profile, score
from flowgauge.session import cut_lineage
from flowgauge.sources.capture_files import file_deliveries
from flowgauge.sources.tables import exporter_columns

KEY = "capture_id"


def _scores(flows: DataFrame) -> DataFrame:
    return score.quality_scores(clean.clamp_infinite(flows)).select(KEY, F.col("final_score").alias("score"))


def clean_flows(flows: DataFrame) -> DataFrame:
    """Flows with infinities replaced, without incomplete flows and with one of each set of equal flows."""
    columns = exporter_columns(flows)
    complete = " AND ".join(f"{q(c)} IS NOT NULL" for c in columns)
    return clean.clamp_infinite(flows).where(complete).select(KEY, *columns).dropDuplicates()


def cleaning_report(flows: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per capture the rows that cleaning removed, and the quality score before and after."""
    complete = " AND ".join(f"{q(c)} IS NOT NULL" for c in exporter_columns(flows))
    counts = clean.clamp_infinite(flows).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.expr(complete)).alias("_complete"))
    left = cleaned.groupBy(KEY).agg(F.count(F.lit(1)).alias("clean_rows"))
    out = (counts.join(left, on=KEY, how="left").fillna(0, ["clean_rows"])
           .join(_scores(flows).withColumnRenamed("score", "score_before"), on=KEY, how="left")
           .join(_scores(cleaned).withColumnRenamed("score", "score_after"), on=KEY, how="left"))
    return out.select(KEY, "rows", (F.col("rows") - F.col("_complete")).alias("incomplete_removed"),
                      (F.col("_complete") - F.col("clean_rows")).alias("repeats_removed"), "clean_rows",
                      "score_before", "score_after")


def late_files(lines: DataFrame, captures: DataFrame) -> DataFrame:
    """file_id, capture_id and whether the file's first delivery came after its capture's collection window."""
    ends = captures.select(KEY, F.col("collected_to").cast("timestamp_ntz").alias("_to"))
    late = F.coalesce(F.col("first_received").cast("timestamp_ntz") > F.col("_to"), F.lit(False))
    return file_deliveries(lines).where("deliveries > 0").join(ends, on=KEY, how="left").select("file_id", KEY, late.alias("late"))


def late_file_impact(lines: DataFrame, flows: DataFrame, captures: DataFrame) -> DataFrame:
    """Score and class balance per capture over all delivered flows, and over those of files that were not late."""
    files = cut_lineage(late_files(lines, captures))
    flows = cut_lineage(flows.join(files.select("file_id", "late"), on="file_id"))
    out = files.groupBy(KEY).agg(F.count(F.lit(1)).alias("files"), F.count_if("late").alias("late_files"))
    for name, part in (("all", flows), ("in_time", flows.where(~F.col("late")))):
        part = part.drop("file_id", "line_no", "late")
        measures = (part.groupBy(KEY).agg(F.count(F.lit(1)).alias("flows"))
                    .join(classes.class_balance(part).drop("ddos_ratio_pct"), on=KEY).join(_scores(part), on=KEY))
        measures = measures.withColumnsRenamed({c: f"{c}_{name}" for c in measures.columns if c != KEY})
        out = out.join(measures, on=KEY, how="inner" if name == "all" else "left")
    counts = ["flows_in_time", "ddos_count_in_time", "benign_count_in_time"]
    return out.fillna(0, counts).select(
        KEY, "files", "late_files", "flows_all", "flows_in_time", "score_all", "score_in_time",
        (F.col("score_in_time") - F.col("score_all")).alias("score_change"), "ddos_count_all", "ddos_count_in_time",
        "benign_count_all", "benign_count_in_time", "ddos_ratio_all", "ddos_ratio_in_time",
        (F.col("ddos_ratio_in_time") - F.col("ddos_ratio_all")).alias("ddos_ratio_change"))


def match_flows(delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """Pair delivered with loaded flows one to one: counts per capture_id, flow_id and timestamp.

    Flows equal in all columns (`equal`) are paired first, then others of the same flow id and
    timestamp (`differing`); the rest is `missing` (only delivered) or `extra` (only loaded).  Only counts
    per digest are shuffled, so one frequent flow id is no burden."""
    def digests(flows: DataFrame, side: int) -> DataFrame:
        columns = exporter_columns(flows)
        types = dict(flows.dtypes)
        flows = flows.select(KEY, *[F.expr(f"nanvl({q(c)}, NULL) AS {q(c)}") if types[c] == "double" else F.col(c) for c in columns])
        return flows.select(KEY, "flow_id", "timestamp", *profile.row_digest(flows), F.lit(1 - side).alias("_d"), F.lit(side).alias("_l"))

    place = [KEY, "flow_id", "timestamp"]
    counts = digests(delivered, 0).unionByName(digests(loaded, 1)).groupBy(*place, "_h1", "_h2").agg(
        F.sum("_d").alias("_d"), F.sum("_l").alias("_l"))
    equal = F.least("_d", "_l")
    per_place = counts.groupBy(*place).agg(F.sum(equal).alias("equal"), F.sum(F.col("_d") - equal).alias("_d"),
                                           F.sum(F.col("_l") - equal).alias("_l"))
    differing = F.least("_d", "_l")
    return per_place.select(*place, "equal", differing.alias("differing"), (F.col("_d") - differing).alias("missing"),
                            (F.col("_l") - differing).alias("extra"))


def reconciliation(matched: DataFrame) -> DataFrame:
    """Delivered and loaded flows per capture and how they pair up."""
    sums = matched.groupBy(KEY).agg(*[F.sum(c).alias(f"{c}_flows") for c in ("equal", "differing", "missing", "extra")])
    both = F.col("equal_flows") + F.col("differing_flows")
    return sums.select(KEY, (both + F.col("missing_flows")).alias("delivered_flows"), (both + F.col("extra_flows")).alias("loaded_flows"),
                       "equal_flows", "differing_flows", "missing_flows", "extra_flows")
