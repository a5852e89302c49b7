"""Attacks as unbroken spells of attack traffic on one target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.columns import attack_tag
from flowgauge.operators.profile import parse_flow_timestamp

TARGET = ["capture_id", "dst_ip"]
MINUTE = 60_000_000


def _microseconds(time: Column) -> Column:
    """A timestamp without time zone as microseconds since 1970, whatever the session's time zone."""
    minutes = (F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * MINUTE + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def _timestamp(microseconds: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, CAST({microseconds} / 1000000BD AS DECIMAL(18, 6)))")


def attack_episodes(flows: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Episodes of attack flows per capture and target, ended by pauses of more than `gap_minutes` without such a flow.

    Flows that start within the same slot, as long as the gap, always belong together.  So flows are summed up by slot and source
    before anything is sorted, and the rows to sort for a target grow with the time it was attacked, not with its flows.

    Flows without target or readable timestamp are left out; missing or negative durations and packet counts are 0."""
    def count(name: str) -> Column:
        return F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0))

    gap = gap_minutes * MINUTE
    # As an array's only element the parsed time is worked out once, not once for each of its parts.
    start = F.get(F.transform(F.array(parse_flow_timestamp(F.col("timestamp"))), _microseconds), F.lit(0))
    attacks = (flows.where(attack_tag() & F.col("dst_ip").isNotNull())
               .select(*TARGET, "src_ip", start.alias("start"), count("flow_duration").alias("_duration"),
                       (count("tot_fwd_pkts") + count("tot_bwd_pkts")).alias("packets"))
               .where("start IS NOT NULL"))
    slots = attacks.groupBy(*TARGET, F.floor(F.col("start") / max(gap, 1)).alias("slot"), "src_ip").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("_duration")).alias("end"),
        F.count(F.lit(1)).alias("flows"), F.sum("packets").alias("packets"))

    in_order = Window.partitionBy(*TARGET).orderBy("slot")
    busy_until = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    episodes = (slots.groupBy(*TARGET, "slot").agg(F.min("start").alias("start"), F.max("end").alias("end"))
                .withColumn("_first", F.when(F.coalesce(F.col("start") - busy_until > gap, F.lit(True)), F.col("start")))
                .select(*TARGET, "slot", F.last("_first", ignorenulls=True).over(in_order).alias("episode")))
    return (slots.join(episodes, on=[*TARGET, "slot"]).groupBy(*TARGET, "episode", "src_ip")
            .agg(F.max("end").alias("end"), F.sum("flows").alias("flows"), F.sum("packets").alias("packets"))
            .groupBy(*TARGET, "episode").agg(F.max("end").alias("end"), F.sum("flows").alias("flows"),
                                             F.count("src_ip").alias("sources"), F.sum("packets").alias("packets"))
            .select(*TARGET, _timestamp("episode").alias("started_at"), _timestamp("end").alias("ended_at"), "flows", "sources", "packets"))
