"""Equal-width histograms per group, empty bins included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.joins import attach_small


def bin_edges(stats: DataFrame, bins: int) -> DataFrame:
    """From per-group `_min`/`_max`, the range [_lo, _hi] and bin `_width`.

    A constant group is widened by 0.5 on each side.
    """
    same = F.col("_min") == F.col("_max")
    return (stats.withColumn("_lo", F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")))
            .withColumn("_hi", F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")))
            .withColumn("_width", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))


def bin_index(value: str, bins: int) -> F.Column:
    """Bin of `value` given `_lo`, `_width`: a value on an inner edge goes to
    the upper bin, the maximum to the last bin.  The first guess from the
    division is corrected against the reported edges lo + i * width."""
    v = F.col(value)
    guess = F.least(F.greatest(F.floor((v - F.col("_lo")) / F.col("_width")), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    lower_edge = F.col("_lo") + guess.cast("double") * F.col("_width")
    upper_edge = F.col("_lo") + (guess + 1).cast("double") * F.col("_width")
    return (F.when((guess > 0) & (v < lower_edge), guess - 1)
            .when((guess < bins - 1) & (v >= upper_edge), guess + 1)
            .otherwise(guess))


def equal_width_histogram(df: DataFrame, keys: list[str], value: str, bins: int) -> DataFrame:
    """keys, bin (0 .. bins-1), bin_lo, bin_hi, count for every group with a
    value in `value` (which must be non-null and finite).  Counts sum to the
    group's number of values."""
    v = F.col(value).cast("double")
    stats = bin_edges(df.groupBy(*keys).agg(F.min(v).alias("_min"), F.max(v).alias("_max")), bins)
    stats = stats.select(*keys, "_lo", "_hi", "_width")
    rows = attach_small(df.select(*keys, v.alias("_v")), stats, on=keys, how="inner")
    counts = rows.groupBy(*keys, bin_index("_v", bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*keys, "_lo", "_hi", "_width",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, on=[*keys, "bin"], how="left")
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin").cast("double") * F.col("_width")).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1).cast("double") * F.col("_width")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
