"""Incremental quarantine of capture lines as delivered files arrive.

Delivered CSV lines land as Parquet files (the `capture_lines` layout) in a
folder over days or weeks; a file may be delivered again later.  This
Structured Streaming job picks up new line files, appends them to a landed
table, and re-classifies only the files touched by the micro-batch (using
all of their landed lines, so a header that arrived earlier is found).
Rejected lines of those files are stored under the batch id; the latest
batch holding a file_id is that file's current quarantine.

Each micro-batch writes its own folders with overwrite, so a batch replayed
after a failure replaces its earlier output instead of adding to it.  Landed
lines are partitioned by a bucket of their file id, and a batch reads back
only the buckets it touched, so the work per batch follows the batch, not
the whole history.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowgauge.sources import capture_files

LINE_SCHEMA = ("line_id bigint, file_id bigint, capture_id bigint, file_path string, line_no bigint, "
               "line string, received_at timestamp")
# Landed lines are spread over this many file-id buckets.
LANDED_BUCKETS = 64
REJECTED_SCHEMA = ("file_id bigint, line_no bigint, capture_id bigint, file_path string, line string, "
                   "reason string, bad_column string, batch_id bigint")


def _bucket(file_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(file_id), F.lit(LANDED_BUCKETS)).cast("int")


@contextmanager
def landed_lines(batch: DataFrame, batch_id: int, output_dir: str) -> Iterator[DataFrame]:
    """Store one micro-batch of capture lines and give all landed lines of the files it touched, those of earlier batches too.

    On leaving, the batch is released, and with it every table cached from these lines: a batch run again writes new files, which
    tables cached before would not know."""
    landed_dir = os.path.join(output_dir, "landed")
    batch = batch.withColumn("file_bucket", _bucket(F.col("file_id"))).persist()
    try:
        batch.write.mode("overwrite").partitionBy("file_bucket").parquet(os.path.join(landed_dir, f"batch_id={batch_id}"))
        # At most LANDED_BUCKETS values: the partitions to read back.
        buckets = [r[0] for r in batch.select("file_bucket").distinct().collect()]
        yield (batch.sparkSession.read.schema(batch.schema).parquet(landed_dir).where(F.col("file_bucket").isin(buckets))
               .join(batch.select("file_id").distinct(), on="file_id", how="left_semi")
               .select(*[c.split(" ")[0] for c in LINE_SCHEMA.split(", ")]))
    finally:
        batch.unpersist()


def quarantine_batch(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Land one micro-batch of capture lines and re-quarantine the files it
    touched.  Safe to run again for the same batch id."""
    with landed_lines(batch, batch_id, output_dir) as lines:
        rejected = capture_files.rejected_lines(capture_files.classify_lines(lines))
        rejected.write.mode("overwrite").parquet(os.path.join(output_dir, "rejected", f"batch_id={batch_id}"))


def start_line_stream(spark: SparkSession, source_dir: str, checkpoint: str, each_batch: Callable[[DataFrame, int], None],
                      available_now: bool = True) -> StreamingQuery:
    """Pass each micro-batch of new line files to `each_batch`.
    With `available_now` the stream processes what is there and stops."""
    stream = spark.readStream.schema(LINE_SCHEMA).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_quarantine_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream; `output_dir` gets `landed/` and `rejected/` tables."""
    return start_line_stream(spark, source_dir, checkpoint, lambda batch, batch_id: quarantine_batch(batch, batch_id, output_dir), available_now)


def current_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest quarantine of every file seen so far."""
    path = os.path.join(output_dir, "rejected")
    if not os.path.isdir(path) and "://" not in path:
        return spark.createDataFrame([], REJECTED_SCHEMA).drop("batch_id")
    rejected = spark.read.schema(REJECTED_SCHEMA).parquet(path)
    latest = rejected.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    return rejected.join(latest, on=["file_id", "batch_id"], how="inner").drop("batch_id")
