"""Completeness and shape profiles of flow tables, per capture.

All profiles are map-side combined aggregations keyed by capture; none of them
shuffles whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.columns import (
    COLUMN_TYPES, DOUBLE_COLUMNS, EXPECTED_TYPES, attack_tag, benign_tag, finite_sql, infinite_sql,
    missing_sql, q, round_half_even, strict_attack_tag,
)
from flowgauge.functions.joins import attach_small
from flowgauge.sources.tables import exporter_columns

KEY = "capture_id"


def missing_profile(flows: DataFrame) -> DataFrame:
    """capture_id, column_name, missing_count, missing_pct for every exporter
    column, zero counts included.  Missing is NULL, or NaN in a double
    column; infinities are not missing."""
    cols = exporter_columns(flows)
    agg = flows.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"),
                                 *[F.expr(f"CAST(count_if({missing_sql(c)}) AS BIGINT) AS {q(c)}") for c in cols])
    long = agg.unpivot([KEY, "_rows"], cols, "column_name", "missing_count")
    return long.select(
        KEY, "column_name", F.col("missing_count").cast("long").alias("missing_count"),
        round_half_even(F.lit(100.0) * F.col("missing_count") / F.col("_rows"), 2).alias("missing_pct"),
    )


def _hash_input(name: str, kind: str) -> str:
    # x + 0.0 folds -0.0 into 0.0, which grouping already treats as equal.
    return f"{q(name)} + 0.0" if kind == "double" else q(name)


def row_digest(flows: DataFrame) -> list[Column]:
    """`_h1` and `_h2`: two hashes of all exporter columns from different seeds, together a 128-bit digest of a row.

    Which columns are NULL is part of the digest, as the hash function passes over NULLs."""
    cols = exporter_columns(flows)
    types = dict(flows.dtypes)
    values = [_hash_input(c, types[c]) for c in cols]
    empty = [" | ".join(f"IF({q(c)} IS NULL, shiftleft(1L, {i}), 0L)" for i, c in enumerate(cols[at:at + 60]))
             for at in range(0, len(cols), 60)]
    return [F.expr(f"xxhash64({seed}, {', '.join(empty + values)}) AS _h{seed}") for seed in (1, 2)]


def duplicate_rows(flows: DataFrame) -> DataFrame:
    """capture_id, rows, duplicate_rows, duplicate_pct: rows equal to an
    earlier row on all exporter columns (NULL equals NULL).

    Rows are counted by capture and digest.  Only digests and counts are
    shuffled, and copies are combined before that.
    """
    per_row = flows.select(KEY, *row_digest(flows)).groupBy(KEY, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_c"))
    out = per_row.groupBy(KEY).agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
    dup = F.col("rows") - F.col("_distinct")
    return out.select(
        KEY, F.col("rows").cast("long").alias("rows"), dup.cast("long").alias("duplicate_rows"),
        round_half_even(F.lit(100.0) * dup / F.col("rows"), 2).alias("duplicate_pct"),
    )


def infinite_profile(flows: DataFrame) -> DataFrame:
    """capture_id, column_name, infinite_raw, infinite_after_clamp for double
    columns holding an infinity in the capture.  Clamping leaves infinities
    only in a column without a finite value."""
    types = dict(flows.dtypes)
    cols = [c for c in DOUBLE_COLUMNS if types.get(c) == "double"]
    aggs = []
    for c in cols:
        aggs += [F.expr(f"CAST(count_if({infinite_sql(c)}) AS BIGINT) AS {c}__inf"),
                 F.expr(f"CAST(count_if({finite_sql(c)}) AS BIGINT) AS {c}__fin")]
    agg = flows.groupBy(KEY).agg(*aggs)
    structs = ", ".join(f"named_struct('column_name', '{c}', 'raw', {c}__inf, 'fin', {c}__fin)" for c in cols)
    long = agg.select(KEY, F.expr(f"explode(array({structs})) AS s"))
    return long.where(F.col("s.raw") > 0).select(
        KEY, F.col("s.column_name").alias("column_name"), F.col("s.raw").alias("infinite_raw"),
        F.when(F.col("s.fin") == 0, F.col("s.raw")).otherwise(F.lit(0)).cast("long").alias("infinite_after_clamp"),
    )


def type_conformance(flows: DataFrame) -> DataFrame:
    """capture_id, column_name, actual_type, expected_type for checked columns
    that would load with another type: an integer column holding a NULL
    loads as double, and so does any column whose values are all NULL."""
    present = set(flows.columns)
    checked = [(c, t) for c, t in EXPECTED_TYPES if c in present]
    aggs = []
    for c, _ in checked:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"), F.count(F.col(c)).alias(f"{c}__set")]
    agg = flows.groupBy(KEY).agg(*aggs)
    structs = []
    for c, expected in checked:
        all_null = F.col(f"{c}__set") == 0
        if expected == "bigint":
            actual = F.when(all_null | (F.col(f"{c}__null") > 0), F.lit("double")).otherwise(F.lit(expected))
        else:
            actual = F.when(all_null, F.lit("double")).otherwise(F.lit(expected))
        structs.append(F.struct(F.lit(c).alias("column_name"), actual.alias("actual_type"),
                                F.lit(expected).alias("expected_type")))
    long = agg.select(KEY, F.explode(F.array(*structs)).alias("s")).select(KEY, "s.*")
    return long.where(F.col("actual_type") != F.col("expected_type"))


def dataset_shape(flows: DataFrame, captures: DataFrame) -> DataFrame:
    """capture_id, dataset_name, total_rows, total_columns for captures with
    flows; the column count is the number of exporter columns."""
    ncols = len(exporter_columns(flows))
    counts = flows.groupBy(KEY).agg(F.count(F.lit(1)).alias("total_rows"))
    out = counts.join(captures.select(KEY, "dataset_name"), on=KEY, how="left")
    return out.select(KEY, "dataset_name", F.col("total_rows").cast("long"),
                      F.lit(ncols).cast("long").alias("total_columns"))


def label_classes(flows: DataFrame) -> DataFrame:
    """One row per distinct raw label (NULL included) with its row count, the
    attack and benign tags and both 0/1 encodings."""
    counts = flows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "label", F.col("rows").cast("long"),
        attack_tag("label").alias("ddos_tag"), benign_tag("label").alias("benign_tag"),
        attack_tag("label").cast("int").alias("label_class"),
        strict_attack_tag("label").cast("int").alias("label_strict"),
    )


def label_distribution(flows: DataFrame) -> DataFrame:
    """capture_id, label, label_count, share_of_rows, share_of_labelled for
    each non-null raw label text."""
    counts = flows.groupBy(KEY, "label").agg(F.count(F.lit(1)).alias("label_count"))
    w = Window.partitionBy(KEY)
    counts = (counts.withColumn("_rows", F.sum("label_count").over(w))
              .withColumn("_labelled", F.sum(F.when(F.col("label").isNotNull(), F.col("label_count"))).over(w)))
    return counts.where(F.col("label").isNotNull()).select(
        KEY, "label", F.col("label_count").cast("long"),
        (F.col("label_count") / F.col("_rows")).alias("share_of_rows"),
        (F.col("label_count") / F.col("_labelled")).alias("share_of_labelled"),
    )


def pooled_label_distribution(flows: DataFrame) -> DataFrame:
    """label, label_count, share over all captures together."""
    counts = flows.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("label_count"))
    # The pooled total is one number: fetch it rather than window over all labels.
    total = flows.where(F.col("label").isNotNull()).agg(F.count(F.lit(1))).first()[0]
    return counts.select("label", F.col("label_count").cast("long"),
                         (F.col("label_count") / F.lit(float(total or 1))).alias("share"))


def capture_load_status(captures: DataFrame, flows: DataFrame) -> DataFrame:
    """Every catalogued capture with its flow row count and whether it loaded."""
    counts = flows.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    out = captures.select(KEY, "dataset_name", "dataset_type").join(counts, on=KEY, how="left")
    rows = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select(KEY, "dataset_name", "dataset_type", rows.alias("row_count"), (rows > 0).alias("loaded"))


def approx_distinct_flows(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """capture_id (NULL for all captures together), exact rows and the
    approximate number of distinct non-null flow ids (HyperLogLog++,
    relative standard deviation `rsd`)."""
    out = flows.rollup(KEY).agg(F.count(F.lit(1)).alias("rows"),
                                F.approx_count_distinct("flow_id", rsd).alias("distinct_flows"),
                                F.grouping(KEY).alias("_g"))
    return out.select(F.when(F.col("_g") == 0, F.col(KEY)).alias(KEY),
                      F.col("rows").cast("long"), F.col("distinct_flows").cast("long"))


# Timestamp layouts written by flow exporters.
_TS_12H = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)$"
_TS_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{6})$"
_TS_24H = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def parse_flow_timestamp(text: Column) -> Column:
    """Parse exporter timestamp text into TIMESTAMP_NTZ, or NULL.

    Layouts: `dd/mm/yyyy hh:mm:ss AM|PM`, `yyyy-mm-dd hh:mm:ss.ffffff` and
    `dd/mm/yyyy hh:mm`; white space around the text is ignored.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i).try_cast("int")

    hour12 = part(_TS_12H, 4)
    pm = F.regexp_extract(t, _TS_12H, 7) == "PM"
    hour24 = F.when(hour12 == 12, F.when(pm, 12).otherwise(0)).otherwise(F.when(pm, hour12 + 12).otherwise(hour12))
    twelve = F.when(
        t.rlike(_TS_12H) & (hour12 >= 1) & (hour12 <= 12),
        F.try_make_timestamp_ntz(part(_TS_12H, 3), part(_TS_12H, 2), part(_TS_12H, 1),
                                 hour24, part(_TS_12H, 5), part(_TS_12H, 6).try_cast("decimal(8,6)")))
    iso_sec = F.concat(F.regexp_extract(t, _TS_ISO, 6), F.lit("."), F.regexp_extract(t, _TS_ISO, 7)).try_cast("decimal(8,6)")
    iso = F.when(t.rlike(_TS_ISO),
                 F.try_make_timestamp_ntz(part(_TS_ISO, 1), part(_TS_ISO, 2), part(_TS_ISO, 3),
                                          part(_TS_ISO, 4), part(_TS_ISO, 5), iso_sec))
    short = F.when(t.rlike(_TS_24H),
                   F.try_make_timestamp_ntz(part(_TS_24H, 3), part(_TS_24H, 2), part(_TS_24H, 1),
                                            part(_TS_24H, 4), part(_TS_24H, 5), F.lit(0).cast("decimal(8,6)")))
    return F.coalesce(twelve, iso, short)


def flow_time_window_check(flows: DataFrame, captures: DataFrame) -> DataFrame:
    """capture_id, rows, unparsed, before_window, after_window, first_seen,
    last_seen: flows whose timestamp cannot be read or falls outside the
    capture's collection window."""
    windows = captures.select(KEY, F.col("collected_from").cast("timestamp_ntz").alias("_from"),
                              F.col("collected_to").cast("timestamp_ntz").alias("_to"))
    rows = attach_small(flows.select(KEY, parse_flow_timestamp(F.col("timestamp")).alias("_ts")),
                        windows, on=KEY, how="left")
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("_ts").isNull()).cast("long").alias("unparsed"),
        F.count_if(F.col("_ts") < F.col("_from")).cast("long").alias("before_window"),
        F.count_if(F.col("_ts") > F.col("_to")).cast("long").alias("after_window"),
        F.min("_ts").alias("first_seen"), F.max("_ts").alias("last_seen"),
    )


__all__ = [
    "missing_profile", "duplicate_rows", "infinite_profile", "type_conformance", "dataset_shape",
    "label_classes", "label_distribution", "pooled_label_distribution", "capture_load_status",
    "approx_distinct_flows", "parse_flow_timestamp", "flow_time_window_check", "COLUMN_TYPES",
]
