"""Values of many columns as rows, and running totals over them without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.columns import q
from flowgauge.functions.joins import attach_small
from flowgauge.session import new_folder


def finite_values(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per finite value of `columns`: the keys, `i` (the column's place in `columns`) and `v`, a double."""
    stacked = ", ".join(f"named_struct('i', {i}, 'v', CAST({q(c)} AS DOUBLE))" for i, c in enumerate(columns))
    return df.select(*keys, F.expr(f"inline(array({stacked}))")).where("abs(v) < double('inf')")


def coarse(value: Column) -> Column:
    """A double rounded to 8 binary digits, by adding and taking away a multiple of itself.

    A greater value never gets a smaller result, so values with equal results are neighbours in order.  Numbers beyond 1e290 in
    size, which can't be multiplied so, form one range on either side."""
    multiple = value * F.lit(float(2 ** 45 + 1))
    return F.when(F.abs(value) <= 1e290, multiple - (multiple - value)).otherwise(F.signum(value) * F.lit(1e291))


def running_totals(df: DataFrame, keys: list[str], value: str, counts: list[str]) -> DataFrame:
    """Add `<count>_before` for each of `counts`: its total over the rows with the same keys and a smaller `value`.

    Keys and value together must identify a row.  The rows are dealt in order to partitions of like size and stored, so
    each task sorts its own part only; the totals of whole parts come from one row per part."""
    path = new_folder(df.sparkSession, "running-totals")
    df.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, "_part").agg(*[F.sum(c).alias(c) for c in counts]).select(
        *keys, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in counts])
    smaller = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return attach_small(rows, parts, on=[*keys, "_part"], how="inner").select(
        *df.columns, *[(F.col(f"_{c}") + F.coalesce(F.sum(c).over(smaller), F.lit(0))).alias(f"{c}_before") for c in counts])
