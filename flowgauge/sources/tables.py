"""Readers for the capture tables stored as Parquet in one folder.

- `flow_records`: one row per exported flow (`capture_id` plus the 84
  exporter columns); it grows with the data.
- `captures`: the capture catalog, one row per capture.
- `noise_profiles`: named perturbation profiles for robustness tests.
- `capture_lines`: raw text lines of delivered CSV files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.functions.columns import FLOW_COLUMNS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_flows(spark: SparkSession, folder: str, with_row_id: bool = False) -> DataFrame:
    """The flow table.  With `with_row_id`, two columns identify each row
    stably across recomputation (`_file` hash and `_pos` within the file),
    so repeated rows can still be told apart by seeded draws."""
    df = read_table(spark, folder, "flow_records")
    if with_row_id:
        df = df.select("*", F.xxhash64(F.col("_metadata.file_path")).alias("_file"),
                       F.col("_metadata.row_index").alias("_pos"))
    return df


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")


def read_noise_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "noise_profiles")


def read_capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capture_lines")


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail with the names of any `columns` that `df` lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def exporter_columns(df: DataFrame) -> list[str]:
    """The exporter columns `df` has, in exporter order."""
    present = set(df.columns)
    return [c for c in FLOW_COLUMNS if c in present]
