"""Reading the corpus tables, storing intermediate tables, joining small ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.functions.joins import measure
from flowgauge.session import checkpoint_dir
from flowgauge.sources.tables import read_table

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 8 * 1024 * 1024


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name nobody uses yet, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and read it back.

    What follows reads the stored rows, so several uses cost one computation
    and a lost executor never replays the steps before.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, name: str) -> DataFrame:
    """Store a table that is usually small; mark it for broadcasting only if it is."""
    df = stored(df, name)
    rows, size = measure(df)
    return F.broadcast(df) if rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES else df
