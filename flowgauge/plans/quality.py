"""Quality jobs over a folder of capture tables.

Each function takes a session and the folder holding the Parquet tables
and returns the job's DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.functions.columns import DOUBLE_COLUMNS
from flowgauge.operators import admission, baseline, classes, clean, deliveries, distributions, episodes, merge, profile, rules, score, shifts
from flowgauge.session import cut_lineage, new_folder
from flowgauge.sources.tables import read_captures, read_flows, read_table


def _flows(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    df = read_flows(spark, folder)
    return df.select("capture_id", *columns) if columns else df


def _clamped(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    df = _flows(spark, folder, columns)
    return clean.clamp_infinite(df, columns=[c for c in (columns or DOUBLE_COLUMNS) if c in DOUBLE_COLUMNS])


def label_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw label with its tags and both 0/1 encodings."""
    return profile.label_classes(_flows(spark, folder, ["label"]))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per capture and exporter column."""
    return profile.missing_profile(_flows(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier row per capture, after clamping infinities."""
    return profile.duplicate_rows(_clamped(spark, folder))


def infinite_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Infinite values per capture and double column, before and after clamping."""
    return profile.infinite_profile(_flows(spark, folder, DOUBLE_COLUMNS))


def type_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Checked columns that would load with an unexpected type."""
    return profile.type_conformance(_flows(spark, folder))


def dataset_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts per capture."""
    return profile.dataset_shape(_flows(spark, folder), read_captures(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.label_distribution(_flows(spark, folder, ["label"]))


def pooled_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.pooled_label_distribution(_flows(spark, folder, ["label"]))


def capture_load_status(spark: SparkSession, folder: str) -> DataFrame:
    return profile.capture_load_status(read_captures(spark, folder), _flows(spark, folder, ["label"]))


def approx_distinct_flows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_distinct_flows(_flows(spark, folder, ["flow_id"]))


def flow_time_window_check(spark: SparkSession, folder: str) -> DataFrame:
    return profile.flow_time_window_check(_flows(spark, folder, ["timestamp"]), read_captures(spark, folder))


def _rule_job(spark: SparkSession, folder: str, rule: rules.Rule) -> DataFrame:
    return rules.pass_rates(_clamped(spark, folder, list(rule.columns)), rule)


def valid_packet_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, rules.valid_packet_counts_rule())


def valid_flow_duration(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, rules.valid_flow_duration_rule())


def flow_rate_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, rules.flow_rate_consistency_rule())


def packet_length_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, rules.packet_length_consistency_rule())


def iat_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, rules.iat_consistency_rule())


def tcp_flag_validity(spark: SparkSession, folder: str) -> DataFrame:
    from flowgauge.functions.columns import TCP_FLAG_COLUMNS
    return rules.tcp_flag_validity(_flows(spark, folder, ["protocol", *TCP_FLAG_COLUMNS]))


def tcp_flag_issues(spark: SparkSession, folder: str) -> DataFrame:
    from flowgauge.functions.columns import TCP_FLAG_COLUMNS
    return rules.tcp_flag_issues(_flows(spark, folder, ["protocol", *TCP_FLAG_COLUMNS]))


def syn_ack_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return rules.syn_ack_ratio(_flows(spark, folder, ["protocol", "syn_flag_cnt", "ack_flag_cnt"]))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return classes.class_balance(_flows(spark, folder, ["label"]))


_RATIO_COLUMNS = ["label", "flow_pkts_s", "flow_duration", "syn_flag_cnt"]


def class_ratios_capped(spark: SparkSession, folder: str) -> DataFrame:
    return classes.class_ratios_capped(_clamped(spark, folder, _RATIO_COLUMNS))


def class_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return classes.class_ratios(_clamped(spark, folder, _RATIO_COLUMNS))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    from flowgauge.functions.columns import FIRST_TEN_NUMERIC
    return distributions.iqr_outliers(_clamped(spark, folder, FIRST_TEN_NUMERIC))


def approx_outlier_profile(spark: SparkSession, folder: str) -> DataFrame:
    from flowgauge.functions.columns import FIRST_TEN_NUMERIC
    return distributions.approx_outlier_profile(_clamped(spark, folder, FIRST_TEN_NUMERIC))


def skewness_profile(spark: SparkSession, folder: str) -> DataFrame:
    from flowgauge.functions.columns import FIRST_TEN_NUMERIC
    return distributions.skewness_profile(_clamped(spark, folder, FIRST_TEN_NUMERIC))


def flagged_features(spark: SparkSession, folder: str) -> DataFrame:
    from flowgauge.functions.columns import FIRST_TEN_NUMERIC
    clamped = _clamped(spark, folder, FIRST_TEN_NUMERIC)
    return distributions.flagged_features(clamped, distributions.iqr_outliers(clamped),
                                          distributions.skewness_profile(clamped))


def underwater_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.underwater_metrics(_clamped(spark, folder, ["flow_duration", "flow_iat_mean"]),
                                            read_captures(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.histogram(_flows(spark, folder, distributions.HISTOGRAM_FEATURES))


def log_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.log_duration_histogram(_flows(spark, folder, ["flow_duration"]))


def class_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.class_box_stats(_clamped(spark, folder, ["label", "flow_pkts_s"]))


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.density_curve(_flows(spark, folder, distributions.HISTOGRAM_FEATURES))


def compare_distributions(spark: SparkSession, folder: str, feature: str = "flow_duration") -> DataFrame:
    flows = _flows(spark, folder, [feature])
    return distributions.compare_distributions(clean.fill_nonfinite_max(flows), feature)


def compare_statistics(spark: SparkSession, folder: str) -> DataFrame:
    from flowgauge.functions.columns import FIRST_TEN_NUMERIC
    flows = _flows(spark, folder, FIRST_TEN_NUMERIC)
    return distributions.compare_statistics(clean.fill_nonfinite_max(flows))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score 0-100 and grade per capture."""
    return score.quality_scores(_clamped(spark, folder))


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    return score.score_summary(quality_scores(spark, folder))


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return score.grade_distribution(quality_scores(spark, folder))


def score_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The full scorecard: score, grade and the figures behind them."""
    return score.scorecard(_clamped(spark, folder), read_captures(spark, folder))


def advisory_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    flows = _flows(spark, folder)
    capped = classes.class_ratios_capped(clean.clamp_infinite(flows.select("capture_id", *_RATIO_COLUMNS)))
    return score.advisory_thresholds(profile.missing_profile(flows), capped)


_BASELINE_COLUMNS = ["flow_iat_mean", "flow_byts_s", "flow_duration"]


def latency_increase(spark: SparkSession, folder: str) -> DataFrame:
    return baseline.latency_increase(_clamped(spark, folder, _BASELINE_COLUMNS), read_captures(spark, folder))


def bandwidth_reduction(spark: SparkSession, folder: str) -> DataFrame:
    return baseline.bandwidth_reduction(_clamped(spark, folder, _BASELINE_COLUMNS), read_captures(spark, folder))


def variability_increase(spark: SparkSession, folder: str) -> DataFrame:
    return baseline.variability_increase(_clamped(spark, folder, _BASELINE_COLUMNS), read_captures(spark, folder))


def capture_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    clamped = _clamped(spark, folder, _BASELINE_COLUMNS)
    captures = read_captures(spark, folder)
    return baseline.capture_baseline_report(baseline.latency_increase(clamped, captures),
                                            baseline.bandwidth_reduction(clamped, captures),
                                            baseline.variability_increase(clamped, captures))


def baseline_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each numeric column of an underwater capture lies from its land baseline."""
    return shifts.baseline_shift(_flows(spark, folder), read_captures(spark, folder))


def attack_episodes(spark: SparkSession, folder: str, gap_minutes: int = 60) -> DataFrame:
    """The attacks on each target, with duration, sources and packets."""
    return episodes.attack_episodes(_flows(spark, folder), gap_minutes)


def merge_captures(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One land and one underwater dataset with each flow once, written with all exporter columns to `out_dir`
    (default: a new folder beside the checkpoints)."""
    out_dir = out_dir or new_folder(spark, "merged-captures")
    merged = merge.merge_captures(_flows(spark, folder), read_captures(spark, folder))
    merged.write.partitionBy("dataset").parquet(out_dir)
    return spark.read.schema(merged.schema).parquet(out_dir).select(*merge.MERGED_COLUMNS)


def rejected_capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of delivered capture files that cannot be parsed, with the reason."""
    from flowgauge.sources import capture_files
    from flowgauge.sources.tables import read_capture_lines
    return capture_files.rejected_lines(capture_files.classify_lines(read_capture_lines(spark, folder)))


def capture_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered capture file: deliveries, header completeness, line counts."""
    from flowgauge.sources import capture_files
    from flowgauge.sources.tables import read_capture_lines
    lines = read_capture_lines(spark, folder)
    return capture_files.file_inventory(lines, capture_files.classify_lines(lines), read_captures(spark, folder))


def delivery_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogued capture: files delivered, redeliveries, late files and
    hours from the collection window's end to the files' arrival."""
    from flowgauge.sources import capture_files
    from flowgauge.sources.tables import read_capture_lines
    return capture_files.delivery_latency(read_capture_lines(spark, folder), read_captures(spark, folder))


def capture_flows(spark: SparkSession, folder: str) -> DataFrame:
    """The valid lines of delivered capture files as typed flow rows."""
    from flowgauge.sources import capture_files
    from flowgauge.sources.tables import read_capture_lines
    return capture_files.parsed_flows(capture_files.classify_lines(read_capture_lines(spark, folder)))


def admit_delivered_files(spark: SparkSession, folder: str, out_dir: str | None = None, min_score: int = 90) -> DataFrame:
    """Judge each delivered file by the quality of its flows.  Below `out_dir` (default: a new folder beside the checkpoints),
    `flows` gets those of admitted files and `quarantine` the lines of all others."""
    from flowgauge.sources import capture_files
    from flowgauge.sources.tables import read_capture_lines
    lines = read_capture_lines(spark, folder)
    flows = cut_lineage(capture_files.parsed_flows(capture_files.classify_lines(lines)))
    report = cut_lineage(admission.judge_files(lines, flows, min_score))
    admitted = report.where("admitted").select("file_id")
    out_dir = out_dir or new_folder(spark, "delivered-files")
    flows.join(admitted, on="file_id", how="left_semi").write.parquet(f"{out_dir}/flows")
    lines.join(admitted, on="file_id", how="left_anti").write.parquet(f"{out_dir}/quarantine")
    return report


def live_attack_counts(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Hourly attack and benign flows per capture, brought up to date with the lines that arrived since the last call with the same
    `state_dir` (default: a new folder beside the checkpoints)."""
    from flowgauge.sources.tables import table_path
    from flowgauge.streaming import live_counts
    state_dir = state_dir or new_folder(spark, "live-counts")
    # As a pattern the path may name a single file as well as a folder.
    live_counts.start_count_stream(spark, table_path(folder, "capture_lines") + "*", state_dir).awaitTermination()
    return live_counts.current_counts(spark, state_dir)


def clean_captures(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean every capture, write the flows left to `out_dir` (default: a new folder beside the checkpoints) and
    report what was removed and how the score changed."""
    flows = _flows(spark, folder)
    out_dir = out_dir or new_folder(spark, "clean-flows")
    deliveries.clean_flows(flows).write.parquet(out_dir)
    return deliveries.cleaning_report(flows, spark.read.parquet(out_dir))


def _source_flows(spark: SparkSession, folder: str) -> DataFrame:
    from flowgauge.sources import capture_files
    return capture_files.parsed_flows(capture_files.classify_lines(read_table(spark, folder, "source_lines")))


def late_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How score and class balance change when files that came after the collection window are left out."""
    return deliveries.late_file_impact(read_table(spark, folder, "source_lines"), _source_flows(spark, folder),
                                       read_captures(spark, folder))


def capture_flow_reconciliation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whether the flows in the delivered files are those that were loaded.  Flow ids and timestamps with missing, extra or
    differing flows are written to `out_dir` (default: a new folder beside the checkpoints)."""
    matched = cut_lineage(deliveries.match_flows(_source_flows(spark, folder).drop("file_id", "line_no"), _flows(spark, folder)))
    matched.where("differing + missing + extra > 0").write.parquet(out_dir or new_folder(spark, "unmatched-flows"))
    return deliveries.reconciliation(matched)


def validate_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The full validation of each capture as one long table (capture_id,
    section, metric, feature, value, detail): completeness, flow
    consistency, protocol flags, attack patterns, statistics and the score."""
    from pyspark.sql import functions as F
    from flowgauge.functions.columns import FIRST_TEN_NUMERIC
    flows = _flows(spark, folder)
    clamped = clean.clamp_infinite(flows)

    def long(df: DataFrame, section: str, feature: str | None, metrics: list[str],
             detail: str | None = None) -> DataFrame:
        feat = F.col(feature).cast("string") if feature else F.lit(None).cast("string")
        det = F.col(detail).cast("string") if detail else F.lit(None).cast("string")
        structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select("capture_id", F.lit(section).alias("section"), feat.alias("feature"), det.alias("detail"),
                         F.explode(F.array(*structs)).alias("_m")).select(
            "capture_id", "section", "_m.metric", "feature", "_m.value", "detail")

    parts = [
        long(profile.missing_profile(flows), "completeness", "column_name", ["missing_count", "missing_pct"]),
        long(profile.duplicate_rows(clamped), "completeness", None, ["rows", "duplicate_rows", "duplicate_pct"]),
        long(profile.infinite_profile(clamped), "completeness", "column_name", ["infinite_raw"]),
        profile.type_conformance(flows).select(
            "capture_id", F.lit("completeness").alias("section"), F.lit("type_mismatch").alias("metric"),
            "column_name", F.lit(None).cast("double").alias("value"),
            F.concat_ws(" != ", "actual_type", "expected_type").alias("detail")).withColumnRenamed("column_name", "feature"),
    ]
    for rule in rules.consistency_rules():
        parts.append(long(rules.pass_rates(clamped, rule), "flow_consistency", None, ["pass_rate"])
                     .withColumn("metric", F.lit(rule.name)))
    parts.append(long(rules.tcp_flag_validity(clamped), "protocol_flags", "flag_column", ["valid_share"]))
    syn = rules.syn_ack_ratio(clamped).withColumn("syn_ack_share", F.coalesce("syn_ack_share", F.lit(0.0)))
    parts.append(long(syn, "protocol_flags", None, ["syn_ack_share"]))
    parts.append(long(classes.class_balance(clamped), "attack_patterns", None,
                      ["ddos_count", "benign_count", "ddos_ratio"]))
    parts.append(long(classes.class_ratios_capped(clamped), "attack_patterns", None,
                      ["pkt_rate_ratio", "duration_ratio", "syn_ratio"]))
    first_ten = clamped.select("capture_id", *FIRST_TEN_NUMERIC)
    parts.append(long(distributions.iqr_outliers(first_ten), "statistics", "column_name", ["outlier_pct"]))
    parts.append(long(distributions.skewness_profile(first_ten), "statistics", "column_name", ["skewness"]))
    parts.append(long(score.quality_scores(clamped), "score", None, ["final_score"], "grade"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
