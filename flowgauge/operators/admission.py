"""Which delivered files are good enough to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import FLOW_COLUMNS
from flowgauge.operators import clean, score
from flowgauge.sources.capture_files import earliest_lines, file_deliveries, file_headers


def judge_files(lines: DataFrame, flows: DataFrame, min_score: int = 90) -> DataFrame:
    """file_id, capture_id, file_path, flows, score, admitted: each file of `lines` scored by its own `flows`, as if it were a whole capture.

    Columns that a file's header lacks cost no score.  A file without flows has no score and isn't admitted."""
    # Scores are worked out per capture_id, whose place the file takes.
    by_file = flows.select(F.col("file_id").alias("capture_id"), *FLOW_COLUMNS)
    absent = F.array_except(F.array(*map(F.lit, FLOW_COLUMNS)), "header_columns").alias("absent")
    absent = file_headers(earliest_lines(lines)).select(F.col("file_id").alias("capture_id"), absent)
    scores = score.quality_scores(clean.clamp_infinite(by_file), absent).select(F.col("capture_id").alias("file_id"), F.col("final_score").alias("score"))
    counts = flows.groupBy("file_id").agg(F.count(F.lit(1)).alias("flows"))
    return (file_deliveries(lines).join(counts, on="file_id", how="left").join(scores, on="file_id", how="left")
            .select("file_id", "capture_id", "file_path", F.coalesce("flows", F.lit(0)).alias("flows"), "score",
                    F.coalesce(F.col("score") >= min_score, F.lit(False)).alias("admitted")))
