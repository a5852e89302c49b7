"""Hourly attack and benign flow counts that follow the lines of delivered files as they arrive.

Lines come in any order: a header may follow its data, and an earlier copy of a line may follow a later one.  So each micro-batch
counts the files it touched anew, from all of their lines so far, and the latest counts of a file replace its earlier ones.
How the lines were cut into batches thus makes no difference, and a batch run again after a failure only replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowgauge.operators.classes import class_balance_aggregates
from flowgauge.operators.profile import parse_flow_timestamp
from flowgauge.sources import capture_files
from flowgauge.streaming.capture_stream import landed_lines, start_line_stream

COUNTS = ["flows", "ddos_count", "benign_count"]
COUNT_SCHEMA = "file_id bigint, capture_id bigint, hour timestamp_ntz, flows bigint, ddos_count bigint, benign_count bigint, batch_id bigint"


def _hour(time: Column) -> Column:
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.extract(F.lit("SECOND"), time))


def count_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Land one micro-batch of capture lines and count the flows of the files it touched."""
    # As an array's only element the parsed time is worked out once.
    hour = F.get(F.transform(F.array(parse_flow_timestamp(F.col("timestamp"))), _hour), F.lit(0))
    with landed_lines(batch, batch_id, state_dir) as lines:
        flows = capture_files.parsed_flows(capture_files.classify_lines(lines)).select("file_id", "capture_id", hour.alias("hour"), "label")
        counts = flows.groupBy("file_id", "capture_id", "hour").agg(*class_balance_aggregates()).withColumnRenamed("_rows", "flows")
        # A file without flows keeps a row without counts, which replaces any counts that it had.
        (lines.select("file_id").distinct().join(counts, on="file_id", how="left").select("file_id", "capture_id", "hour", *COUNTS)
         .write.mode("overwrite").parquet(os.path.join(state_dir, "counts", f"batch_id={batch_id}")))


def start_count_stream(spark: SparkSession, source_dir: str, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Count the lines that arrived since the stream last ran with this `state_dir`, which holds its progress, lines and counts."""
    return start_line_stream(spark, source_dir, os.path.join(state_dir, "progress"),
                             lambda batch, batch_id: count_batch(batch, batch_id, state_dir), available_now)


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """capture_id, hour, flows, ddos_count, benign_count over all lines so far; flows without a readable timestamp have no hour."""
    counts = spark.read.schema(COUNT_SCHEMA).parquet(os.path.join(state_dir, "counts"))
    latest = counts.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    return (counts.join(latest, on=["file_id", "batch_id"]).where("flows > 0")
            .groupBy("capture_id", "hour").agg(*[F.sum(c).alias(c) for c in COUNTS]))
