"""Quality score and grade per capture, the full scorecard, and summaries.

The score starts at 100 and loses 10 for any missing value, 5 for any
duplicate row, 15 for any infinity left after clamping and 5 for each
consistency rule passed by under 95% of rows (skipped rules cost nothing).

Everything is computed from one fused aggregation per capture over the
clamped flows, plus the duplicate pass and (for the scorecard) the outlier
and skewness passes, joined on the capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import infinite_sql, is_underwater, missing_sql, round_half_even
from flowgauge.operators import classes, distributions, profile, rules
from flowgauge.session import cut_lineage
from flowgauge.sources.tables import exporter_columns

KEY = "capture_id"
BASE_SCORE = 100
MISSING_PENALTY = 10
DUPLICATE_PENALTY = 5
INFINITE_PENALTY = 15
RULE_PENALTY = 5
RULE_PASS_LIMIT = 0.95

# Grade bands, best first: (lowest score, grade, data quality, recommendation).
GRADES: list[tuple[int, str, str, str]] = [
    (90, "Excellent", "High quality", "Ready for use"),
    (70, "Good", "Minor issues", "Minimal preprocessing needed"),
    (50, "Fair", "Moderate issues", "Significant preprocessing required"),
    (0, "Poor", "Major issues", "Consider recollecting data"),
]


def grade_columns(score: Column) -> list[Column]:
    """grade, data_quality, recommendation for a score."""
    out = []
    for idx, name in ((1, "grade"), (2, "data_quality"), (3, "recommendation")):
        expr = None
        for band in GRADES[:-1]:
            expr = (F.when(score >= band[0], F.lit(band[idx])) if expr is None
                    else expr.when(score >= band[0], F.lit(band[idx])))
        out.append(expr.otherwise(F.lit(GRADES[-1][idx])).alias(name))
    return out


def quality_aggregates(df: DataFrame, rule_list: list[rules.Rule]) -> list[Column]:
    cols = exporter_columns(df)
    types = dict(df.dtypes)
    missing = " + ".join(f"count_if({missing_sql(c)})" for c in cols) or "0"
    infinite = " + ".join(f"count_if({infinite_sql(c)})" for c in cols if types[c] == "double") or "0"
    out = [F.count(F.lit(1)).cast("long").alias("total_rows"),
           F.expr(f"CAST({missing} AS BIGINT) AS missing_values_count"),
           F.expr(f"CAST({infinite} AS BIGINT) AS infinite_values")]
    for r in rule_list:
        out += rules.rule_aggregates(r)
    return out


def _penalties(rule_list: list[rules.Rule]) -> dict[str, Column]:
    missing_pen = F.when(F.col("missing_values_count") > 0, -MISSING_PENALTY).otherwise(0)
    dup_pen = F.when(F.col("duplicate_rows") > 0, -DUPLICATE_PENALTY).otherwise(0)
    inf_pen = F.when(F.col("infinite_values") > 0, -INFINITE_PENALTY).otherwise(0)
    failures = F.lit(0)
    for r in rule_list:
        rate = rules.pass_rate_columns(r, F.col("total_rows"))["pass_rate"]
        failures = failures + F.coalesce((rate < RULE_PASS_LIMIT).cast("int"), F.lit(0))
    cons_pen = failures * (-RULE_PENALTY)
    total = missing_pen + dup_pen + inf_pen + cons_pen
    final = F.greatest(F.lit(BASE_SCORE) + total, F.lit(0))
    return {"missing_penalty": missing_pen.cast("int"), "duplicate_penalty": dup_pen.cast("int"),
            "infinite_penalty": inf_pen.cast("int"), "consistency_failures": failures.cast("int"),
            "consistency_penalty": cons_pen.cast("int"), "total_deductions": (-total).cast("int"),
            "final_score": final.cast("int")}


def _without_absent(agg: DataFrame, absent: DataFrame, rule_list: list[rules.Rule]) -> DataFrame:
    """`agg` with no missing values counted in columns that a capture doesn't have, and without the rules that need one."""
    skipped = {f"{r.name}__elig": F.when(F.arrays_overlap("absent", F.array(*map(F.lit, r.columns))), 0).otherwise(F.col(f"{r.name}__elig"))
               for r in rule_list}
    # Such a column is NULL in every row.
    missing = F.col("missing_values_count") - F.size("absent") * F.col("total_rows")
    return agg.join(absent, on=KEY).withColumns({"missing_values_count": missing, **skipped}).drop("absent")


def quality_scores(clamped: DataFrame, absent: DataFrame | None = None) -> DataFrame:
    """capture_id, final_score, grade, data_quality, recommendation from
    clamped flows.  `absent` may list, as an array per capture, columns that its files never had."""
    rule_list = rules.applicable(clamped, rules.consistency_rules())
    agg = clamped.groupBy(KEY).agg(*quality_aggregates(clamped, rule_list))
    if absent is not None:
        agg = _without_absent(agg, absent, rule_list)
    dups = profile.duplicate_rows(clamped).select(KEY, "duplicate_rows")
    scored = agg.join(dups, on=KEY, how="left").fillna({"duplicate_rows": 0})
    pen = _penalties(rule_list)
    return scored.select(KEY, pen["final_score"].alias("final_score"), *grade_columns(pen["final_score"]))


def scorecard(clamped: DataFrame, captures: DataFrame) -> DataFrame:
    """The 38-column scorecard, one row per capture with flows."""
    rule_list = rules.applicable(clamped, rules.consistency_rules())
    ncols = len(exporter_columns(clamped))
    agg = clamped.groupBy(KEY).agg(
        *quality_aggregates(clamped, rule_list),
        rules.tcp_flag_issue_aggregate().cast("int").alias("tcp_flag_issues"),
        *rules.syn_ack_aggregates(),
        *classes.class_balance_aggregates(),
        *classes.class_mean_aggregates(),
        *distributions.underwater_aggregates(),
    )
    # One row per capture, used three times below.
    agg = cut_lineage(agg)
    per_capture = agg.select(KEY, F.col("total_rows").alias("_rows"))
    dups = profile.duplicate_rows(clamped).select(KEY, "duplicate_rows", "duplicate_pct")
    outliers = distributions.iqr_outliers(clamped, rows=per_capture)
    skew = distributions.skewness_profile(clamped)
    flagged = distributions.flagged_features(per_capture, outliers, skew).select(KEY, "outlier_features", "skewed_features")
    cat = captures.select(KEY, "dataset_name", "dataset_type")
    df = (agg.join(dups, on=KEY, how="left").join(flagged, on=KEY, how="left").join(cat, on=KEY, how="left")
          .fillna({"duplicate_rows": 0, "duplicate_pct": 0.0}))
    pen = _penalties(rule_list)
    rows = F.col("total_rows")
    pct = {r.name: rules.pass_rate_columns(r, rows)["pass_pct"] for r in rule_list}
    both = (F.col("_n_atk") > 0) & (F.col("_n_ben") > 0)
    water = is_underwater("dataset_type")
    syn_share = F.when(F.col("tcp_rows") > 0, F.col("syn_ack_rows") / F.col("tcp_rows"))

    def rule_pct(name: str) -> Column:
        return pct.get(name, F.lit(None).cast("double")).alias(f"{name}_pct")

    return df.select(
        KEY, "dataset_name", "dataset_type", rows.alias("total_rows"), F.lit(ncols).cast("long").alias("total_columns"),
        "missing_values_count",
        round_half_even(F.lit(100.0) * F.col("missing_values_count") / (rows * F.lit(ncols)), 2).alias("missing_values_pct"),
        pen["missing_penalty"].alias("missing_penalty"),
        F.col("duplicate_rows").cast("long"), "duplicate_pct", pen["duplicate_penalty"].alias("duplicate_penalty"),
        "infinite_values", pen["infinite_penalty"].alias("infinite_penalty"),
        rule_pct("flow_rate_consistency"), rule_pct("packet_length_consistency"), rule_pct("iat_consistency"),
        rule_pct("valid_packet_counts"), rule_pct("valid_flow_duration"),
        pen["consistency_failures"].alias("consistency_failures"), pen["consistency_penalty"].alias("consistency_penalty"),
        "tcp_flag_issues", round_half_even(F.lit(100.0) * syn_share, 2).alias("syn_ack_ratio_pct"),
        "ddos_count", "benign_count",
        round_half_even(F.lit(100.0) * F.col("ddos_count") / rows, 2).alias("ddos_ratio_pct"),
        *[F.when(both, classes.plain_ratio(F.col(f"_atk_{n}"), F.col(f"_ben_{n}"))).alias(f"ddos_benign_{n}")
          for _, n in classes.RATIO_FEATURES],
        F.col("outlier_features").cast("int"), F.col("skewed_features").cast("int"),
        F.lit(BASE_SCORE).cast("int").alias("base_score"), pen["total_deductions"].alias("total_deductions"),
        pen["final_score"].alias("final_score"), *grade_columns(pen["final_score"]),
        F.when(water, F.col("flow_duration_cv")).alias("flow_duration_cv"),
        F.when(water, F.col("mean_iat")).alias("mean_iat_underwater"),
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """datasets, mean_score, max_score, min_score over scored captures."""
    return scores.agg(F.count(F.lit(1)).cast("long").alias("datasets"),
                      F.avg("final_score").alias("mean_score"),
                      F.max("final_score").cast("int").alias("max_score"),
                      F.min("final_score").cast("int").alias("min_score"))


def grade_distribution(scores: DataFrame) -> DataFrame:
    """rank, grade, datasets: all four grades best first, zero counts included."""
    spark = scores.sparkSession
    grades = spark.createDataFrame([(i + 1, g[1]) for i, g in enumerate(GRADES)], "rank int, grade string")
    counts = scores.groupBy("grade").agg(F.count(F.lit(1)).alias("datasets"))
    return (grades.join(counts, on="grade", how="left")
            .select("rank", "grade", F.coalesce(F.col("datasets"), F.lit(0)).cast("long").alias("datasets"))
            .orderBy("rank"))


def advisory_thresholds(missing: DataFrame, capped_ratios: DataFrame, max_missing_pct: float = 5.0,
                        min_ratio: float = 10.0) -> DataFrame:
    """capture_id, worst_missing_pct, missing_ok, pkt_rate_ratio, ratio_ok:
    advisory checks that do not affect the score."""
    worst = missing.groupBy(KEY).agg(F.max("missing_pct").alias("worst_missing_pct"))
    out = worst.join(capped_ratios.select(KEY, "pkt_rate_ratio"), on=KEY, how="left")
    return out.select(KEY, "worst_missing_pct", (F.col("worst_missing_pct") < max_missing_pct).alias("missing_ok"),
                      "pkt_rate_ratio",
                      F.coalesce(F.col("pkt_rate_ratio") > min_ratio, F.lit(False)).alias("ratio_ok"))
