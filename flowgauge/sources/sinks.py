"""Writers for job results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import is_underwater


def write_scorecard(scorecard: DataFrame, path: str) -> None:
    """Write the scorecard as one headed CSV file.  A value that could not be
    computed is written `N/A`; the underwater columns stay empty for other
    captures.  The scorecard has one row per capture, so one file is fine."""
    underwater = {"flow_duration_cv", "mean_iat_underwater"}
    cols = []
    for name, kind in scorecard.dtypes:
        c = F.col(name).cast("string")
        if kind.startswith("array"):
            c = F.concat_ws(";", F.col(name))
        applies = is_underwater("dataset_type") if name in underwater else F.lit(True)
        cols.append(F.coalesce(c, F.when(applies, F.lit("N/A"))).alias(name))
    (scorecard.select(*cols).orderBy("capture_id").coalesce(1)
     .write.mode("overwrite").option("header", True).csv(path))


def write_model_results(out_dir: str, cross_validation: DataFrame, robustness: DataFrame) -> None:
    """Write cross-validation, validation and test results as three tables
    keyed by model, partitioned by capture so captures never overwrite each
    other."""
    cross_validation = cross_validation.orderBy("capture_id", "model")
    robustness = robustness.orderBy("capture_id", "split", "model")
    cross_validation.write.mode("overwrite").partitionBy("capture_id").option("header", True).csv(
        os.path.join(out_dir, "cross_validation"))
    for split in ("validation", "test"):
        (robustness.where(F.col("split") == split).drop("split")
         .write.mode("overwrite").partitionBy("capture_id").option("header", True)
         .csv(os.path.join(out_dir, split)))


def write_report(report: DataFrame, path: str) -> None:
    """Save a long validation or comparison report as Parquet, one folder per capture."""
    report.write.mode("overwrite").partitionBy("capture_id").parquet(path)
