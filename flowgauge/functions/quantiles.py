"""Exact quantiles by linear interpolation, computed without holding a whole
group in one task.

Spark's exact `percentile` keeps every distinct value of a group in one
buffer, which breaks on a capture holding a third of all rows.  Instead:

1. `percentile_approx` per group brackets each wanted rank (its rank error is
   at most n / accuracy);
2. one pass counts the values below each bracket and the distinct values
   inside it (map-side combined);
3. each bracket is cut into SLICES slices of equal width, whose counts tell
   which one or two hold the wanted ranks;
4. a window over the values of those slices alone finds the exact order
   statistics, which are interpolated at position (n - 1) p.

Small groups (under SMALL_GROUP rows) use their whole [min, max] range as the
bracket, which is exact by construction.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.joins import attach_small

ACCURACY = 10_000
_WIDEN = 4.0 / ACCURACY
SMALL_GROUP = 10_000
SLICES = 1_024


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Per group of `keys`: n and one column per entry of `probs`.

    `df` must hold only usable values (non-null, finite) in `value`.  The
    quantile at p is v[k] + (r - k) (v[k+1] - v[k]) with r = (n - 1) p and k
    = floor(r), over the sorted values v (0-based).
    """
    names = list(probs)
    ps = [float(probs[n]) for n in names]
    approx_ps: list[float] = []
    for p in ps:
        approx_ps += [max(0.0, p - _WIDEN), min(1.0, p + _WIDEN)]
    v = F.col(value).cast("double")
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.percentile_approx(v, approx_ps, ACCURACY).alias("_ap"),
    )
    small = F.col("_n") < SMALL_GROUP
    bounds = []
    for i, p in enumerate(ps):
        lo = F.when(small | F.lit(p - _WIDEN <= 0.0), F.col("_min")).otherwise(F.col("_ap")[2 * i])
        hi = F.when(small | F.lit(p + _WIDEN >= 1.0), F.col("_max")).otherwise(F.col("_ap")[2 * i + 1])
        bounds += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}")]
    stats = stats.select(*keys, "_n", *bounds)

    rows = attach_small(df.select(*keys, v.alias("_v")), stats, on=keys, how="inner")
    # One pass: for each wanted quantile a row is either below its bracket
    # (counted under a NULL value) or inside it (counted per distinct value).
    marks = F.filter(F.array(*[
        F.when(F.col("_v") < F.col(f"_lo{i}"), F.struct(F.lit(i).alias("pi"), F.lit(None).cast("double").alias("v")))
        .when(F.col("_v") <= F.col(f"_hi{i}"), F.struct(F.lit(i).alias("pi"), F.col("_v").alias("v")))
        for i in range(len(ps))]), lambda x: x.isNotNull())
    counted = (rows.select(*keys, F.explode(marks).alias("_m"))
               .groupBy(*keys, F.col("_m.pi").alias("_pi"), F.col("_m.v").alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    below = counted.where(F.col("_v").isNull()).select(*keys, "_pi", F.col("_c").alias("_below"))
    cand = counted.where(F.col("_v").isNotNull())

    # Per group and wanted quantile: the target ranks and the count below.
    wanted = [F.struct(F.lit(i).alias("_pi"), F.lit(p).alias("_p"), F.col(f"_lo{i}").alias("_lo"), F.col(f"_hi{i}").alias("_hi"))
              for i, p in enumerate(ps)]
    targets = stats.select(*keys, "_n", F.explode(F.array(*wanted)).alias("_t")).select(*keys, "_n", "_t.*")
    targets = targets.join(below, on=[*keys, "_pi"], how="left").fillna({"_below": 0})
    targets = targets.withColumn("_r", (F.col("_n") - 1).cast("double") * F.col("_p"))
    targets = targets.withColumn("_k", F.floor("_r").cast("long"))
    targets = targets.withColumn("_k2", F.least(F.col("_k") + 1, F.col("_n") - 1))

    # Halved bounds keep the width of any bracket finite.  Rounding never swaps two values, so slices are in order.
    width = F.col("_hi") / 2 - F.col("_lo") / 2
    place = F.when(width > 0, F.floor((F.col("_v") / 2 - F.col("_lo") / 2) / width * SLICES)).otherwise(0)
    cand = attach_small(cand, targets, on=[*keys, "_pi"], how="inner").withColumn("_slice", place)
    slice_keys = [*keys, "_pi", "_slice"]
    in_order = Window.partitionBy(*keys, "_pi").orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = (cand.groupBy(*slice_keys, "_below", "_k", "_k2").agg(F.sum("_c").alias("_size"))
              .withColumn("_next", F.col("_below") + F.sum("_size").over(in_order))
              .withColumn("_first", F.col("_next") - F.col("_size"))
              .where((F.col("_first") <= F.col("_k2")) & (F.col("_k") < F.col("_next")))
              .select(*slice_keys, "_first"))
    w = Window.partitionBy(*slice_keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = cand.join(slices, on=slice_keys)
    ranked = ranked.withColumn("_end", F.col("_first") + F.sum("_c").over(w) - 1)
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_c") + 1)
    picked = ranked.groupBy(*keys, "_pi", "_n", "_r", "_k").agg(
        F.max(F.when((F.col("_start") <= F.col("_k")) & (F.col("_k") <= F.col("_end")), F.col("_v"))).alias("_a"),
        F.max(F.when((F.col("_start") <= F.col("_k2")) & (F.col("_k2") <= F.col("_end")), F.col("_v"))).alias("_b"),
    )
    frac = F.col("_r") - F.col("_k").cast("double")
    q = F.when(F.col("_a").isNull() | F.col("_b").isNull(),
               F.raise_error(F.lit("quantile bracket missed its rank"))).when(
        F.col("_a") == F.col("_b"), F.col("_a")).otherwise(F.col("_a") + frac * (F.col("_b") - F.col("_a")))
    picked = picked.select(*keys, "_n", "_pi", q.cast("double").alias("_q"))
    return picked.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_pi") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)],
    )


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     accuracy: int = ACCURACY) -> DataFrame:
    """Per group: n and approximate quantiles, each an actual value of the
    group whose rank is within n / accuracy of the wanted one."""
    names = list(probs)
    v = F.col(value).cast("double")
    out = df.groupBy(*keys).agg(F.count(v).alias("n"),
                                F.percentile_approx(v, [float(probs[n]) for n in names], accuracy).alias("_ap"))
    return out.select(*keys, "n", *[F.col("_ap")[i].alias(name) for i, name in enumerate(names)])
