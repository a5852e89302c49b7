"""How far the columns of underwater captures have moved from those of their land baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.columns import NUMERIC_COLUMNS, is_underwater
from flowgauge.functions.joins import attach_small
from flowgauge.functions.running import coarse, finite_values, running_totals
from flowgauge.session import cut_lineage

KEY = "capture_id"
PAIR = [KEY, "baseline_capture_id", "i"]


def _both_sides(counts: DataFrame, captures: DataFrame, by: list[str]) -> DataFrame:
    """Counts `n` per capture as counts `own` and `base` per pair of an underwater capture and its baseline."""
    pairs = captures.where(is_underwater("dataset_type") & F.col("baseline_capture_id").isNotNull()).select(KEY, "baseline_capture_id")
    sides = pairs.select("*", F.explode(F.array(F.struct(F.col(KEY).alias("_of"), F.lit(1).alias("_own")),
                                                F.struct(F.col("baseline_capture_id").alias("_of"), F.lit(0).alias("_own")))).alias("_s"))
    sides = sides.select(*pairs.columns, "_s.*")
    return (attach_small(counts.withColumnRenamed(KEY, "_of"), sides, on=["_of"], how="inner")
            .groupBy(*PAIR, *by).agg(F.sum(F.col("n") * F.col("_own")).alias("own"), F.sum(F.col("n") * (1 - F.col("_own"))).alias("base")))


def _gap(own: Column, base: Column) -> Column:
    return F.abs(own / F.col("value_count") - base / F.col("baseline_value_count"))


def baseline_shift(flows: DataFrame, captures: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """The two-sample Kolmogorov-Smirnov distance of each numeric column between an underwater capture and its baseline.

    Values are first counted in narrow ranges.  These counts give the distance at the end of every range and a bound for the
    places inside it.  Only the values of ranges that could hold a greater distance are then looked at one by one.

    Only finite values count, whole numbers as doubles; a column without any on one of the sides has no row."""
    values = finite_values(flows, [KEY], columns)
    ranges = values.groupBy(KEY, "i", coarse(F.col("v")).alias("r")).agg(F.count(F.lit(1)).alias("n"))
    # At most a few hundred ranges per power of two, however many rows there are.
    whole, upto = Window.partitionBy(*PAIR), Window.partitionBy(*PAIR).orderBy("r").rowsBetween(Window.unboundedPreceding, 0)
    ranges = _both_sides(ranges, captures, ["r"]).select(
        "*", F.sum("own").over(upto).alias("own_upto"), F.sum("base").over(upto).alias("base_upto"),
        F.sum("own").over(whole).alias("value_count"), F.sum("base").over(whole).alias("baseline_value_count"))
    ranges = ranges.where("value_count > 0 AND baseline_value_count > 0")
    own, base = F.col("own_upto"), F.col("base_upto")
    inside = F.greatest(own / F.col("value_count") - (base - F.col("base")) / F.col("baseline_value_count"),
                        base / F.col("baseline_value_count") - (own - F.col("own")) / F.col("value_count"))
    ranges = cut_lineage(ranges.select("*", F.max(_gap(own, base)).over(whole).alias("at_ends"), inside.alias("inside")))

    # A range with values of one side only holds no greater distance than its ends do.
    open_ranges = ranges.where("own > 0 AND base > 0 AND inside > at_ends").select(
        *PAIR, "r", (own - F.col("own")).alias("own_start"), (base - F.col("base")).alias("base_start"), "value_count", "baseline_value_count")
    wanted = open_ranges.select(F.explode(F.array(KEY, "baseline_capture_id")).alias(KEY), "i", "r").distinct()
    counts = (attach_small(values.withColumn("r", coarse(F.col("v"))), wanted, on=[KEY, "i", "r"], how="inner")
              .groupBy(KEY, "i", "r", "v").agg(F.count(F.lit(1)).alias("n")))
    single = _both_sides(counts, captures, ["r", "v"]).join(open_ranges, on=[*PAIR, "r"])
    single = running_totals(single, [*PAIR, "r"], "v", ["own", "base"])
    between = single.groupBy(*PAIR).agg(F.max(_gap(F.col("own_start") + F.col("own_before") + F.col("own"),
                                                   F.col("base_start") + F.col("base_before") + F.col("base"))).alias("between"))
    names = F.array(*[F.lit(c) for c in columns])
    return (ranges.groupBy(*PAIR).agg(*[F.first(c).alias(c) for c in ("value_count", "baseline_value_count", "at_ends")])
            .join(between, on=PAIR, how="left")
            .select(KEY, "baseline_capture_id", names[F.col("i")].alias("column_name"), "value_count", "baseline_value_count",
                    F.greatest("at_ends", "between").alias("ks_distance")))
