"""Choice of the flow columns that tell attacks from benign traffic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import NUMERIC_COLUMNS, attack_tag
from flowgauge.functions.joins import attach_small
from flowgauge.functions.running import finite_values, running_totals

KEY = "capture_id"
# A task sends its sums on when it holds those of this many captures.
CAPTURES_HELD = 64
SUMS = ["n", "a", "b", "aa", "bb", "ab"]


def class_separation(flows: DataFrame, columns: list[str]) -> DataFrame:
    """Per capture and column `i`, `auc`: the chance that a random attack value exceeds a random benign one, ties counting half."""
    values = finite_values(flows.select(KEY, attack_tag().cast("int").alias("_attack"), *columns), [KEY, "_attack"], columns)
    counts = values.groupBy(KEY, "i", "v").agg(F.sum("_attack").alias("attack"), F.sum(1 - F.col("_attack")).alias("benign"))
    above = F.col("attack") * (F.col("benign_before") + F.col("benign") / 2)
    out = running_totals(counts, [KEY, "i"], "v", ["benign"]).groupBy(KEY, "i").agg(
        F.sum(above).alias("_above"), F.sum("attack").cast("double").alias("_attack"), F.sum("benign").alias("_benign"))
    return out.where("_attack > 0 AND _benign > 0").select(KEY, "i", (F.col("_above") / (F.col("_attack") * F.col("_benign"))).alias("auc"))


def _pair_sums(width: int):
    """A function that sums up batches of rows (capture_id and an array of `width` numbers) by capture and pair of columns."""
    first, second = np.triu_indices(width, 1)

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for capture, (n, s, ss, products) in held.items():
            columns = [np.full(len(first), capture), first.astype("int32"), second.astype("int32"), n[first, second], s[first, second],
                       s[second, first], ss[first, second], ss[second, first], products[first, second]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[KEY, "i", "j", *SUMS])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            captures = batch.column(0).to_numpy(zero_copy_only=False)
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for capture in np.unique(captures):
                x = values[captures == capture]
                known = np.isfinite(x).astype(float)
                x = np.where(known > 0, x, 0.0)
                held[capture] = held.get(capture, 0) + np.stack([known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x])
            if len(held) > CAPTURES_HELD:
                yield from rows(held)
                held = {}
        yield from rows(held)

    return sums


def correlations(flows: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation `r` per capture and pair of columns `i` < `j`, over the rows where both are finite; none where undefined.

    Values are standardized per capture first, so that the sums keep their precision."""
    moments = finite_values(flows, [KEY], columns).groupBy(KEY, "i").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
    moments = moments.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("i", F.struct("m", "s")))).alias("_of")).select(
        KEY, F.expr(f"transform(sequence(0, {len(columns) - 1}), i -> _of[i])").alias("_moments"))
    values = F.array(*[F.col(c).cast("double") for c in columns]).alias("_values")
    scaled = F.expr("zip_with(_values, _moments, (v, t) -> coalesce(try_divide(v - t.m, t.s), double('nan')))").alias("_values")
    sums = attach_small(flows.select(KEY, values), moments, on=[KEY], how="inner").select(KEY, scaled).mapInArrow(
        _pair_sums(len(columns)), f"{KEY} bigint, i int, j int, " + ", ".join(f"{c} double" for c in SUMS))
    sums = sums.groupBy(KEY, "i", "j").agg(*[F.sum(c).alias(c) for c in SUMS]).where("n > 0").select(
        KEY, "i", "j", "aa", "bb", F.expr("aa - a * a / n AS va"), F.expr("bb - b * b / n AS vb"), F.expr("ab - a * b / n AS vab"))
    # What is left of a constant column's variance is rounding.
    return sums.where("va > 1e-12 * aa AND vb > 1e-12 * bb").select(KEY, "i", "j", F.expr("vab / sqrt(va * vb) AS r"))


def select_features(flows: DataFrame, columns: list[str] = NUMERIC_COLUMNS, max_correlation: float = 0.95, wanted: int = 3) -> DataFrame:
    """The `wanted` columns of each capture that separate attacks from benign flows best and don't repeat a better one.

    A column repeats a better one if their absolute correlation exceeds `max_correlation`; `redundant_with` names the best such column.
    Flows without label take no part, nor do columns without finite values in both classes."""
    flows = flows.where("label IS NOT NULL")
    close = correlations(flows, columns).where(F.abs("r") > max_correlation)
    close = close.select(KEY, "i", "j").union(close.select(KEY, "j", "i")).groupBy(KEY, "i").agg(F.collect_list("j").alias("close"))
    ranked = class_separation(flows, columns).join(close, on=[KEY, "i"], how="left").select(
        KEY, F.struct((-F.round(F.abs(F.col("auc") - 0.5), 10)).alias("rank"), "i", "auc",
                      F.coalesce("close", F.array().cast("array<int>")).alias("close")).alias("c"))
    # A capture has one entry per column here.  `twin` is the place of the first kept column that a column repeats, or -1.
    judged = ranked.groupBy(KEY).agg(F.sort_array(F.collect_list("c")).alias("all")).select(KEY, F.expr("""
        inline(aggregate(all, CAST(array() AS ARRAY<STRUCT<i: INT, auc: DOUBLE, twin: INT, kept: INT>>), (done, c) ->
            concat(done, transform(array(filter(done, d -> d.twin < 0 AND array_contains(c.close, d.i))), twins ->
                named_struct('i', c.i, 'auc', c.auc, 'twin', IF(size(twins) > 0, twins[0].i, -1), 'kept', size(filter(done, d -> d.twin < 0)))))))"""))
    names = F.array(*[F.lit(c) for c in columns])
    return judged.select(KEY, names[F.col("i")].alias("column_name"), "auc", F.get(names, "twin").alias("redundant_with"),
                         ((F.col("twin") < 0) & (F.col("kept") < wanted)).alias("selected"))
