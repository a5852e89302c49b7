"""Model inputs, splits, folds, scaling and minority oversampling.

Every random choice is a seeded hash of the row's identity, so results do
not depend on partitioning and survive task retries.  Exact split sizes
come from bucketed hash ranks (`functions.ranking`), never from a window
over a whole capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.columns import attack_tag, is_finite, strict_attack_tag
from flowgauge.functions.joins import attach_small
from flowgauge.functions.randomness import uniform
from flowgauge.functions.ranking import hash_order, hashed_rank
from flowgauge.operators import clean
from flowgauge.operators.neighbours import nearest
from flowgauge.sources.tables import require_columns

KEY = "capture_id"
ROW_ID = ["_file", "_pos"]
BENCHMARK_FEATURES = ["flow_duration", "flow_iat_mean", "tot_fwd_pkts"]
CONSISTENCY_FEATURES = ["tot_fwd_pkts", "tot_bwd_pkts", "flow_duration", "flow_byts_s", "flow_pkts_s",
                        "flow_iat_mean"]
SEED = 42
QUOTA_BLOCK = 65_536


def benchmark_input(flows: DataFrame, features: list[str] = BENCHMARK_FEATURES) -> DataFrame:
    """capture_id, flow_id, the features as double and label_class (label
    contains the attack token, any case), for rows whose features and label
    are all present, numbers (texts are read) and not NaN; infinities are kept.  Row identity columns
    pass through when present."""
    require_columns(flows, [*features, "label"], "flow table")
    keep = F.col("label").isNotNull()
    for f in features:
        keep = keep & F.col(f).try_cast("double").isNotNull() & ~F.isnan(F.col(f).try_cast("double"))
    extra = [c for c in ROW_ID if c in flows.columns]
    return flows.where(keep).select(KEY, "flow_id", *[F.col(f).try_cast("double").alias(f) for f in features],
                                    attack_tag("label").cast("int").alias("label_class"), *extra)


def consistency_model_input(flows: DataFrame, features: list[str] = CONSISTENCY_FEATURES) -> DataFrame:
    """capture_id, the six features as double and label_strict: infinities
    and missing values of columns holding an infinity become the largest
    finite value, anything still non-finite the column mean, per capture."""
    extra = [c for c in ROW_ID if c in flows.columns]
    df = flows.select(KEY, *[F.col(f).cast("double").alias(f) for f in features],
                      strict_attack_tag("label").cast("int").alias("label_strict"), *extra)
    df = clean.fill_nonfinite_max(df, columns=features)
    return clean.impute_mean(df, columns=features)


def _group_key(df: DataFrame, col: str = "flow_id") -> DataFrame:
    return df.withColumn("_gnull", F.col(col).isNull()).withColumn("_gkey", F.coalesce(F.col(col), F.lit("")))


def group_split(bench: DataFrame, seed: int = SEED, groups: list[str] = [KEY]) -> DataFrame:
    """Add `split`: per capture, ceil(G/4) of the G flow-id groups go to
    test, ceil(G'/3) of the remaining G' to validation, the rest to train.
    NULL flow ids form one group.

    Groups are ranked in seeded hash order; the rows themselves only compare
    their group's hash with two cut keys per capture, so the flow rows are
    never joined with the (large) table of groups.
    """
    purpose = "group_split"
    df = _group_key(bench)
    keys = df.groupBy(*groups, "_gnull", "_gkey").agg(F.lit(1).alias("_one")).drop("_one")
    ranked = hashed_rank(keys, groups, ["_gnull", "_gkey"], seed, purpose)
    order_key = F.struct(hash_order(seed, purpose, [F.col(c) for c in groups + ["_gnull", "_gkey"]]).alias("h"),
                         F.col("_gnull").alias("n"), F.col("_gkey").alias("k"))
    n_test = F.expr("CAST((_size + 3) DIV 4 AS BIGINT)")
    n_val = F.expr("CAST((_size - (_size + 3) DIV 4 + 2) DIV 3 AS BIGINT)")
    ranked = ranked.withColumn("_key", order_key).withColumn("_t", n_test).withColumn("_v", n_val)
    cuts = ranked.groupBy(*groups).agg(
        F.max(F.when(F.col("_rank") == F.col("_t"), F.col("_key"))).alias("_cut1"),
        F.max(F.when(F.col("_rank") == F.col("_t") + F.col("_v"), F.col("_key"))).alias("_cut2"))
    df = attach_small(df.withColumn("_key", order_key), cuts, on=groups, how="left")
    split = (F.when(F.col("_cut1").isNull() | (F.col("_key") < F.col("_cut1")), F.lit("test"))
             .when(F.col("_cut2").isNull() | (F.col("_key") < F.col("_cut2")), F.lit("validation"))
             .otherwise(F.lit("train")))
    return df.withColumn("split", split).drop("_gnull", "_gkey", "_key", "_cut1", "_cut2")


def stratified_split(df: DataFrame, test_tenths: int = 3, label: str = "label_strict", seed: int = SEED,
                     groups: list[str] = [KEY]) -> DataFrame:
    """Add `split`: per capture ceil(N * t / 10) rows go to 'test', each class
    getting floor or ceil of its share (largest remainders first), the
    rest to 'train'.  Rows are drawn in seeded hash order of their identity.

    Only identities are ranked; the rows themselves are compared with the last one drawn, so they are never shuffled."""
    purpose = "stratified_split"
    ranked = hashed_rank(df.select(*groups, label, *ROW_ID), [*groups, label], ROW_ID, seed, purpose)
    counts = df.groupBy(*groups, label).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups)
    counts = (counts.withColumn("_floor", F.expr(f"(_c * {test_tenths}) DIV 10"))
              .withColumn("_rem", F.expr(f"(_c * {test_tenths}) % 10"))
              .withColumn("_n", F.sum("_c").over(w))
              .withColumn("_target", F.expr(f"(_n * {test_tenths} + 9) DIV 10"))
              .withColumn("_extra", F.col("_target") - F.sum("_floor").over(w))
              .withColumn("_order", F.row_number().over(w.orderBy(F.desc("_rem"), label))))
    counts = counts.select(*groups, label, (F.col("_floor") + F.when(
        (F.col("_order") <= F.col("_extra")) & (F.col("_rem") > 0), 1).otherwise(0)).alias("_ntest"))
    order_key = F.struct(hash_order(seed, purpose, [F.col(c) for c in [*groups, label, *ROW_ID]]).alias("h"), *ROW_ID)
    drawn = attach_small(ranked, counts, on=[*groups, label], how="inner").groupBy(*groups, label).agg(
        F.max(F.when(F.col("_rank") < F.col("_ntest"), order_key)).alias("_last"))
    out = attach_small(df, drawn, on=[*groups, label], how="inner")
    return out.withColumn("split", F.when(order_key <= F.col("_last"), "test").otherwise("train")).drop("_last")


def _class_quota(counts: DataFrame, groups: list[str], label: str, held: str, parts: int, name: str) -> DataFrame:
    """Add `name`: how many of a class's `held` rows go to a draw of ceil(all / parts) rows of the group.

    Each class gets its exact share rounded down or up, up for the largest remainders."""
    group = Window.partitionBy(*groups)
    total = F.sum(held).over(group)
    counts = counts.withColumn("_all", F.greatest(total, F.lit(1))).withColumn("_draw", F.ceil(total / parts).cast("long"))
    exact = f"CAST({held} AS DECIMAL(19, 0)) * CAST(_draw AS DECIMAL(19, 0))"
    counts = counts.withColumn("_down", F.expr(f"CAST(({exact}) DIV _all AS BIGINT)")).withColumn("_rest", F.expr(f"({exact}) % _all"))
    order = F.row_number().over(group.orderBy(F.desc("_rest"), label))
    up = order <= F.col("_draw") - F.sum("_down").over(group)
    return counts.withColumn(name, F.col("_down") + up.cast("long")).drop("_all", "_draw", "_down", "_rest")


def stratified_benchmark_split(df: DataFrame, label: str = "label_class", seed: int = SEED,
                               groups: list[str] = [KEY]) -> DataFrame:
    """Add `split` for rows without flow ids: a quarter of each capture's rows (rounded up) is 'test', a third of
    the others (rounded up) 'validation', the rest 'train'.  Each split keeps the capture's class shares."""
    ranked = hashed_rank(df, [*groups, label], ROW_ID, seed, "stratified_benchmark_split")
    counts = _class_quota(df.groupBy(*groups, label).agg(F.count(F.lit(1)).alias("_c")), groups, label, "_c", 4, "_test")
    counts = _class_quota(counts.withColumn("_c", F.col("_c") - F.col("_test")), groups, label, "_c", 3, "_validation")
    out = attach_small(ranked, counts.drop("_c"), on=[*groups, label], how="inner")
    split = (F.when(F.col("_rank") < F.col("_test"), "test")
             .when(F.col("_rank") < F.col("_test") + F.col("_validation"), "validation").otherwise("train"))
    return out.withColumn("split", split).drop("_rank", "_size", "_test", "_validation")


def stratified_folds(df: DataFrame, folds: int = 10, label: str = "label_class", seed: int = SEED,
                     groups: list[str] = [KEY]) -> DataFrame:
    """Add `fold` 0..folds-1: within each capture and class, rows in seeded
    hash order are dealt round-robin, so fold sizes differ by at most one."""
    ranked = hashed_rank(df, [*groups, label], ROW_ID, seed, "stratified_folds")
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(folds)).cast("int")).drop("_rank", "_size")


def split_summary(split_df: DataFrame, groups: list[str] = [KEY]) -> DataFrame:
    """capture_id, split, rows, share, attack_rows, benign_rows."""
    agg = split_df.groupBy(*groups, "split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("label_class") == 1).cast("long").alias("attack_rows"),
        F.count_if(F.col("label_class") == 0).cast("long").alias("benign_rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy(*groups))
    return agg.select(*groups, "split", "rows", share.alias("share"), "attack_rows", "benign_rows")


def standardize(df: DataFrame, features: list[str] = BENCHMARK_FEATURES, groups: list[str] = [KEY],
                fit_on: F.Column | None = None, prefix: str = "z_") -> DataFrame:
    """Add z-scores using the mean and population deviation of the finite values in the rows
    selected by `fit_on` (the 'train' split by default); a zero deviation
    counts as one.  Infinities stay infinite."""
    fit_on = fit_on if fit_on is not None else (F.col("split") == "train")
    aggs = []
    for i, f in enumerate(features):
        known = F.when(fit_on & is_finite(f), F.col(f))
        aggs += [F.avg(known).alias(f"_m{i}"), F.stddev_pop(known).alias(f"_s{i}")]
    stats = df.groupBy(*groups).agg(*aggs)
    out = attach_small(df, stats, on=groups, how="left")
    for i, f in enumerate(features):
        sd = F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}"))
        out = out.withColumn(prefix + f, (F.col(f) - F.col(f"_m{i}")) / sd)
    return out.drop(*[f"_m{i}" for i in range(len(features))], *[f"_s{i}" for i in range(len(features))])


def smote(train: DataFrame, coords: list[str], label: str = "label_class", k: int = 3, seed: int = SEED,
          groups: list[str] = [KEY]) -> DataFrame:
    """Add synthetic minority rows until both classes are equally large.

    Each minority row x gets an equal share of the M - m new rows (the
    remainder to the first rows in hash order); each new row is
    x + u (y - x) with y drawn from x's min(k, m - 1) nearest other minority
    rows and u uniform in [0, 1).  Output: the input rows with `synthetic`
    false, plus the new rows (flow_id NULL, `synthetic` true).
    """
    counts = train.groupBy(*groups).agg(F.count_if(F.col(label) == 1).alias("_n1"),
                                        F.count_if(F.col(label) == 0).alias("_n0"))
    counts = counts.select(*groups, F.when(F.col("_n1") < F.col("_n0"), 1).otherwise(0).alias("_minority"),
                           F.least("_n1", "_n0").alias("_mn"), F.greatest("_n1", "_n0").alias("_mx"))
    counts = counts.where((F.col("_mn") > 0) & (F.col("_mn") < F.col("_mx")))
    minority = attach_small(train, counts, on=groups, how="inner").where(F.col(label) == F.col("_minority"))
    minority = hashed_rank(minority, groups, ROW_ID, seed, "smote_quota")
    quota = F.expr("CAST((_mx - _mn) DIV _mn AS BIGINT) + CASE WHEN _rank < (_mx - _mn) % _mn THEN 1 ELSE 0 END")
    minority = minority.withColumn("_quota", quota).withColumn("_kk", F.least(F.lit(k), F.col("_mn") - 1))
    point_id = F.xxhash64(*[F.col(g) for g in groups], *[F.col(c) for c in coords])
    minority = minority.withColumn("_pid", point_id)

    points = minority.groupBy(*groups, "_pid", *coords).agg(F.count(F.lit(1)).alias("_w"),
                                                          F.first("_kk").alias("_kk"))
    queries = points.where(F.col("_kk") > 0).select(*groups, "_pid", *coords, "_kk")
    refs = points.select(*groups, *coords, "_w", F.col("_pid").alias("_rpid"))
    nb = nearest(queries, refs, groups, coords, F.col("_kk"), "_pid", ["_rpid"], exclude_self_weight=True)
    nb_lists = nb.groupBy("_pid").agg(F.array_sort(F.collect_list(
        F.struct("_cum", "_w", *[F.col("n_" + c) for c in coords]))).alias("_nbrs"))

    # New rows are made in blocks spread over the tasks, so a row with a huge quota is not one task's work.
    last_block = F.floor((F.col("_quota") - 1) / QUOTA_BLOCK)
    blocks = minority.where(F.col("_quota") > 0).join(nb_lists, on="_pid", how="left").select(
        *groups, *coords, *ROW_ID, "_kk", "_minority", "_quota", "_nbrs",
        F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("_block")).repartition(*ROW_ID, "_block")
    first = F.col("_block") * QUOTA_BLOCK + 1
    synth = blocks.withColumn("_s", F.explode(F.sequence(first, F.least("_quota", first + (QUOTA_BLOCK - 1)))))
    draw_ids = [F.col(c) for c in ROW_ID] + [F.col("_s")]
    j = F.floor(uniform(seed, "smote_pick", *draw_ids) * F.col("_kk")).cast("long")
    u = uniform(seed, "smote_gap", *draw_ids)
    synth = synth.withColumn("_j", j).withColumn("_u", u)
    pick = F.filter(F.col("_nbrs"), lambda e: (e["_cum"] - e["_w"] <= F.col("_j")) & (F.col("_j") < e["_cum"]))
    synth = synth.withColumn("_y", F.when(F.col("_kk") > 0, pick[0]))
    new_cols = [F.when(F.col("_y").isNull(), F.col(c)).otherwise(
        F.col(c) + F.col("_u") * (F.col("_y")["n_" + c] - F.col(c))).alias(c) for c in coords]
    synth = synth.select(*groups, F.lit(None).cast("string").alias("flow_id"), *new_cols,
                         F.col("_minority").cast("int").alias(label), F.lit(True).alias("synthetic"),
                         F.xxhash64("_file", "_pos", F.lit("synthetic")).alias("_file"), F.col("_s").alias("_pos"))
    base = train.select(*groups, "flow_id", *coords, F.col(label).cast("int").alias(label),
                        F.lit(False).alias("synthetic"), *ROW_ID)
    return base.unionByName(synth)
