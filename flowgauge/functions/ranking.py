"""Exact random ranks within groups, without sorting a whole group in one task.

A window partitioned by capture and class alone would send a hot capture to
a single task.  Rows are instead ordered by a seeded hash; the top bits of
the hash pick one of BUCKETS buckets, bucket sizes give each bucket's offset,
and only rows of one (group, bucket) are sorted together.  The result is the
exact 0-based rank of each row in the hash order of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.joins import attach_small

BUCKET_BITS = 10


def hash_order(seed: int, purpose: str, ids: list[Column]) -> Column:
    """The 64-bit order key of a row: a seeded hash of its identity."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *ids)


def hashed_rank(df: DataFrame, groups: list[str], ids: list[str], seed: int, purpose: str,
                rank_col: str = "_rank", size_col: str = "_size") -> DataFrame:
    """Add the row's 0-based rank within `groups` in seeded random order, and
    the group's size.  `ids` must identify rows uniquely within a group; they
    break hash ties, so the order is total."""
    h = hash_order(seed, purpose, [F.col(c) for c in groups + ids])
    df = df.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", 64 - BUCKET_BITS))
    counts = df.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bc"))
    wg = Window.partitionBy(*groups)
    cum = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(
        *groups, "_bucket",
        (F.sum("_bc").over(cum) - F.col("_bc")).alias("_offset"),
        F.sum("_bc").over(wg).alias(size_col),
    )
    df = attach_small(df, offsets, on=[*groups, "_bucket"], how="inner")
    within = Window.partitionBy(*groups, "_bucket").orderBy("_h", *ids)
    df = df.withColumn(rank_col, F.col("_offset") + F.row_number().over(within) - 1)
    return df.drop("_h", "_bucket", "_offset")
