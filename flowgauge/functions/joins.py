"""Joining per-group statistics back onto row-level data."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A statistics table is broadcast only when it is within both bounds; a
# larger one is joined with a shuffle (adaptive execution still splits skewed
# partitions).  Bytes are counted as JSON text, which overstates the binary
# size, so the byte bound is conservative.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows and JSON-encoded bytes of `df`, in one job."""
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(row)).alias("bytes")).first()
    return int(out["rows"]), int(out["bytes"] or 0)


def attach_small(df: DataFrame, stats: DataFrame, on: list[str], how: str = "left",
                 max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a per-group statistics table onto `df`.

    The statistics are persisted and measured first (rows and bytes).  Only
    a table known to be within `max_rows` and `max_bytes` is broadcast;
    otherwise the join falls back to a shuffle join, so a catalog that grows,
    or rows that carry long arrays, never overflow the executors.
    Persisting also means the statistics are computed once even though they
    are measured and then joined.
    """
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    rows, nbytes = measure(stats)
    side = F.broadcast(stats) if rows <= max_rows and nbytes <= max_bytes else stats
    return df.join(side, on=on, how=how)
