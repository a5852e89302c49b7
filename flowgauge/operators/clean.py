"""Cleaning of non-finite values, per capture.

Every statistic is taken per group of `keys` (the capture by default) in one
aggregation, joined back as a small table (only for the columns that need
it), and applied with `when`; the flow rows themselves are never shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import DOUBLE_COLUMNS, finite_sql, q
from flowgauge.functions.joins import attach_small

KEYS = ["capture_id"]


def _double_columns(df: DataFrame, columns: list[str] | None) -> list[str]:
    if columns is not None:
        return list(columns)
    types = dict(df.dtypes)
    return [c for c in DOUBLE_COLUMNS if types.get(c) in ("double", "float")]


def _replace(df: DataFrame, columns: list[str], new: dict) -> DataFrame:
    """Keep `columns` in order, swapping in the expressions of `new` (one projection)."""
    return df.select(*[new[c].alias(c) if c in new else c for c in columns])


def _stats(df: DataFrame, keys: list[str], cols: list[str], parts: dict[str, str]) -> tuple[DataFrame, dict]:
    """Per-group statistics `parts` (name -> SQL aggregate over `v`) of every
    column, plus which columns hold an infinity, a NaN or any non-finite
    value anywhere.

    Columns are stacked into (group, column index, value) rows inside the
    scan, so the aggregation has a handful of functions whatever the number
    of columns.  The statistics come back as one map column per group
    (column index -> struct of statistics), restricted by the caller to the
    columns that need it; the flags are one small row per column.
    """
    stacked = ", ".join(f"named_struct('i', {i}, 'v', CAST({q(c)} AS DOUBLE))" for i, c in enumerate(cols))
    long = df.select(*keys, F.expr(f"inline(array({stacked}))"))
    finite = "(v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('inf'))"
    aggs = [F.expr("max(CAST(coalesce(abs(v) = double('inf'), false) AS INT)) AS _inf"),
            F.expr("max(CAST(coalesce(isnan(v), false) AS INT)) AS _nan"),
            F.expr(f"max(CAST(NOT coalesce({finite}, false) AS INT)) AS _bad")]
    aggs += [F.expr(t.format(finite=finite) + f" AS {name}") for name, t in parts.items()]
    stats = long.groupBy(*keys, "i").agg(*aggs).persist(StorageLevel.MEMORY_AND_DISK)
    rows = stats.groupBy("i").agg(F.max("_inf").alias("inf"), F.max("_nan").alias("nan"),
                                  F.max("_bad").alias("bad")).collect()
    flags = {k: {cols[r["i"]] for r in rows if r[k] == 1} for k in ("inf", "nan", "bad")}
    return stats, flags


def _attach(df: DataFrame, stats: DataFrame, keys: list[str], cols: list[str], wanted: set[str],
            fields: list[str]) -> DataFrame:
    """Join, per group, a map column `_st` from column index to the struct of
    `fields` for the `wanted` columns only."""
    idx = [i for i, c in enumerate(cols) if c in wanted]
    if not idx:
        return df
    value = F.struct(*[F.col(f).alias(f) for f in fields])
    maps = (stats.where(F.col("i").isin(idx))
            .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("i", value))).alias("_st")))
    return attach_small(df, maps, on=keys, how="left")


_MIN_MAX = {"_hi": "max(CASE WHEN {finite} THEN v END)", "_lo": "min(CASE WHEN {finite} THEN v END)"}


def clamp_infinite(df: DataFrame, keys: list[str] = KEYS, columns: list[str] | None = None) -> DataFrame:
    """+inf becomes the column's largest finite value in the group and -inf the
    smallest; a column with no finite value in the group keeps its
    infinities.  NaN becomes NULL (missing stays missing)."""
    cols = _double_columns(df, columns)
    if not cols:
        return df
    stats, flags = _stats(df, keys, cols, _MIN_MAX)
    out = _attach(df, stats, keys, cols, flags["inf"], ["_hi", "_lo"])
    new = {}
    for i, c in enumerate(cols):
        v = q(c)
        nan = f"WHEN isnan({v}) THEN CAST(NULL AS DOUBLE) " if c in flags["nan"] else ""
        if c in flags["inf"]:
            hi, lo = f"element_at(_st, {i})._hi", f"element_at(_st, {i})._lo"
            new[c] = F.expr(f"CASE {nan}WHEN {v} = double('inf') AND {hi} IS NOT NULL THEN {hi} "
                            f"WHEN {v} = -double('inf') AND {lo} IS NOT NULL THEN {lo} ELSE {v} END")
        elif nan:
            new[c] = F.expr(f"CASE {nan}ELSE {v} END")
    return _replace(out, df.columns, new) if new else df


def fill_nonfinite_max(df: DataFrame, keys: list[str] = KEYS, columns: list[str] | None = None) -> DataFrame:
    """Only in columns holding an infinity in the group: infinities and
    missing values alike become the largest finite value (missing if there is
    none).  Elsewhere NaN becomes NULL and values stay."""
    cols = _double_columns(df, columns)
    if not cols:
        return df
    stats, flags = _stats(df, keys, cols, {"_hi": _MIN_MAX["_hi"]})
    out = _attach(df, stats, keys, cols, flags["inf"], ["_inf", "_hi"])
    new = {}
    for i, c in enumerate(cols):
        v = q(c)
        if c in flags["inf"]:
            st = f"element_at(_st, {i})"
            new[c] = F.expr(f"CASE WHEN {st}._inf = 1 THEN (CASE WHEN {finite_sql(c)} THEN {v} ELSE {st}._hi END) "
                            f"WHEN NOT isnan({v}) THEN {v} END")
        elif c in flags["nan"]:
            new[c] = F.expr(f"CASE WHEN NOT isnan({v}) THEN {v} END")
    return _replace(out, df.columns, new) if new else df


def impute_mean(df: DataFrame, keys: list[str] = KEYS, columns: list[str] | None = None) -> DataFrame:
    """Missing, NaN and infinite values become the mean of the column's finite
    values in the group (NULL if there are none)."""
    cols = _double_columns(df, columns)
    if not cols:
        return df
    stats, flags = _stats(df, keys, cols, {"_mean": "avg(CASE WHEN {finite} THEN v END)"})
    out = _attach(df, stats, keys, cols, flags["bad"], ["_mean"])
    new = {c: F.expr(f"CASE WHEN {finite_sql(c)} THEN {q(c)} ELSE element_at(_st, {i})._mean END")
           for i, c in enumerate(cols) if c in flags["bad"]}
    return _replace(out, df.columns, new) if new else df
