"""Detection benchmark jobs over a folder of capture tables.

Flow rows become benchmark rows (three features, flow id, 0/1 label), are
split by flow id into train / validation / test per capture, and five
detectors are fitted on the training split and scored on the other two,
also under every noise profile.  A separate per-capture forest checks how
consistently six flow features predict the (case-sensitive) attack label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.operators import baseline, evaluate, features, models, perturb, sampling
from flowgauge.operators.forests import load_forest, predict_forest
from flowgauge.operators.sampling import BENCHMARK_FEATURES, CONSISTENCY_FEATURES, SEED
from flowgauge.session import cut_lineage, new_folder
from flowgauge.sources.capture_files import classify_lines, delivered_features, read_benchmark_files
from flowgauge.sources.tables import read_capture_lines, read_captures, read_flows, read_noise_profiles

KEY = "capture_id"
BENCH_COLUMNS = [KEY, "flow_id", *BENCHMARK_FEATURES, "label_class"]
NEW_FEATURES = ["new_flow_duration", "new_flow_iat_mean", "new_tot_fwd_pkts"]


def _bench(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.benchmark_input(read_flows(spark, folder, with_row_id=True))


def _split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    return cut_lineage(sampling.group_split(_bench(spark, folder), seed=seed))


def benchmark_input(spark: SparkSession, folder: str) -> DataFrame:
    """The detection benchmark's rows: three features, flow id and 0/1 label."""
    return _bench(spark, folder).select(*BENCH_COLUMNS)


def load_benchmark_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The benchmark's rows from delivered files.  Refused files are listed with the columns they lack in a table below `out_dir`."""
    loaded = read_benchmark_files(read_capture_lines(spark, folder), BENCHMARK_FEATURES)
    loaded.refused.write.parquet(f"{out_dir.rstrip('/')}/refused_files" if out_dir else new_folder(spark, "refused-files"))
    return loaded.rows


def group_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Benchmark rows with a train / validation / test split by flow id."""
    return sampling.group_split(_bench(spark, folder), seed=seed).select(*BENCH_COLUMNS, "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share and class counts of each split."""
    return sampling.split_summary(sampling.group_split(_bench(spark, folder)))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    z = sampling.standardize(_split(spark, folder))
    return z.select(*BENCH_COLUMNS, "split", *["z_" + f for f in BENCHMARK_FEATURES])


def smote(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """The oversampled training rows on z-scored features."""
    z = sampling.standardize(_split(spark, folder)).where(F.col("split") == "train")
    coords = ["z_" + f for f in BENCHMARK_FEATURES]
    out = sampling.smote(z.select(KEY, "flow_id", *coords, "label_class", *sampling.ROW_ID), coords, seed=seed)
    return out.select(KEY, "flow_id", *coords, "label_class", "synthetic")


def stratified_folds(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    train = _split(spark, folder).where(F.col("split") == "train")
    return sampling.stratified_folds(train, seed=seed).select(*BENCH_COLUMNS, "fold")


def _consistency_input(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.consistency_model_input(read_flows(spark, folder, with_row_id=True))


def consistency_model_input(spark: SparkSession, folder: str) -> DataFrame:
    return _consistency_input(spark, folder).select(KEY, *CONSISTENCY_FEATURES, "label_strict")


def stratified_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    out = sampling.stratified_split(_consistency_input(spark, folder), seed=seed)
    return out.select(KEY, *CONSISTENCY_FEATURES, "label_strict", "split")


def stratified_benchmark_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Benchmark rows split for tables without flow ids, keeping class shares."""
    out = sampling.stratified_benchmark_split(_bench(spark, folder), seed=seed)
    return out.select(KEY, *BENCHMARK_FEATURES, "label_class", "split")


def _predictions(spark: SparkSession, folder: str, model: str) -> DataFrame:
    split = _split(spark, folder)
    train = split.where(F.col("split") == "train")
    queries = split.where(F.col("split") != "train")
    out = models.fit_predict(model, train, queries, BENCHMARK_FEATURES)
    return out.select(*BENCH_COLUMNS, "split", "prediction")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions(spark, folder, "RF")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions(spark, folder, "DT")


def adaboost(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions(spark, folder, "ADA")


def rbf_svm(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions(spark, folder, "SVM")


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions(spark, folder, "KNN")


def save_detectors(spark: SparkSession, folder: str, path: str, seed: int = SEED) -> None:
    """Fit a random forest on all benchmark rows of each capture, classes balanced first, and save them in the new folder `path`."""
    train, _, _ = models.prepare(_bench(spark, folder), None, BENCHMARK_FEATURES, False, seed=seed)
    models.fit_trees("RF", train, [KEY], BENCHMARK_FEATURES, seed).save(path)


def flag_attacks(spark: SparkSession, flows: DataFrame, path: str) -> DataFrame:
    """`flows` (capture_id and the benchmark's features) with a `prediction` of the detectors saved in `path`."""
    return predict_forest(load_forest(spark, path, [KEY], BENCHMARK_FEATURES), flows)


def detect_delivered_attacks(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Flag attacks in the flows of delivered files with detectors learned from the loaded captures and saved in `path`."""
    path = path or new_folder(spark, "detectors")
    save_detectors(spark, folder, path)
    return flag_attacks(spark, delivered_features(classify_lines(read_capture_lines(spark, folder)), BENCHMARK_FEATURES), path)


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per capture, model and split."""
    split = _split(spark, folder)
    preds = evaluate.predict_all(split.where(F.col("split") == "train"), split.where(F.col("split") != "train"),
                                 BENCHMARK_FEATURES)
    return evaluate.binary_metrics(preds, [KEY, "model", "split"])


def fit_detector(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Fit every detector on each capture's training rows: what it was fitted on, and how well it does on the validation rows."""
    return evaluate.fitted_detectors(_split(spark, folder, seed), BENCHMARK_FEATURES, seed=seed)


def cross_validate(spark: SparkSession, folder: str, folds: int = 10) -> DataFrame:
    """Ten-fold cross-validation of the five detectors on each training split."""
    train = _split(spark, folder).where(F.col("split") == "train")
    return evaluate.cross_validate(train, BENCHMARK_FEATURES, folds=folds)


def _noise_input(bench: DataFrame) -> DataFrame:
    return bench.select(*BENCH_COLUMNS, *sampling.ROW_ID)


def _one_profile(spark: SparkSession, folder: str, step: str, profile_name: str) -> DataFrame:
    profiles = [p for p in perturb.load_profiles(read_noise_profiles(spark, folder)) if p.name == profile_name]
    out = perturb.perturb(_noise_input(_bench(spark, folder)), profiles, steps=(step,))
    return out.select(*BENCH_COLUMNS, "profile_name", *NEW_FEATURES)


def clip_percentile(spark: SparkSession, folder: str, profile_name: str = "heavy") -> DataFrame:
    return _one_profile(spark, folder, "clip", profile_name)


def packet_loss(spark: SparkSession, folder: str, profile_name: str = "heavy") -> DataFrame:
    return _one_profile(spark, folder, "loss", profile_name)


def iat_jitter(spark: SparkSession, folder: str, profile_name: str = "heavy") -> DataFrame:
    return _one_profile(spark, folder, "jitter", profile_name)


def duration_drift(spark: SparkSession, folder: str, profile_name: str = "heavy") -> DataFrame:
    return _one_profile(spark, folder, "drift", profile_name)


def quantize(spark: SparkSession, folder: str, profile_name: str = "heavy") -> DataFrame:
    return _one_profile(spark, folder, "quantize", profile_name)


def apply_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark rows under every noise profile, all steps in order."""
    profiles = perturb.load_profiles(read_noise_profiles(spark, folder))
    out = perturb.perturb(_noise_input(_bench(spark, folder)), profiles)
    return out.select(*BENCH_COLUMNS, "profile_name", *NEW_FEATURES)


def _robustness_long(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    split = _split(spark, folder)
    profiles = perturb.load_profiles(read_noise_profiles(spark, folder))
    train = split.where(F.col("split") == "train")
    held_out = split.where(F.col("split") != "train")
    noisy = perturb.perturb(held_out.select(*BENCH_COLUMNS, "split", *sampling.ROW_ID), profiles,
                            groups=[KEY, "split"])
    noisy = noisy.select(KEY, "flow_id", "label_class", "split", "profile_name", *sampling.ROW_ID,
                         *[F.col(n).alias(f) for n, f in zip(NEW_FEATURES, BENCHMARK_FEATURES)])
    noisy = cut_lineage(noisy)
    preds = evaluate.predict_all(train, noisy, BENCHMARK_FEATURES)
    metrics = evaluate.binary_metrics(preds, [KEY, "model", "split", "profile_name"])
    return metrics, [p.name for p in profiles]


def detection_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per capture, model, split and noise profile."""
    metrics, _ = _robustness_long(spark, folder)
    return metrics.select(KEY, "model", "split", "profile_name", *evaluate.METRICS)


def robustness_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark widened to <metric>_<profile> columns per capture, split and model."""
    metrics, profiles = _robustness_long(spark, folder)
    return evaluate.widen_metrics(metrics, [KEY, "split", "model"], profiles)


def transfer_detection(spark: SparkSession, folder: str) -> DataFrame:
    """How well detectors trained on a land capture work on the underwater captures compared with it."""
    pairs = baseline.baseline_pairs(read_flows(spark, folder).select(KEY), read_captures(spark, folder))
    return evaluate.transfer_detection(_split(spark, folder), pairs, BENCHMARK_FEATURES)


def run_detection_benchmark(spark: SparkSession, folder: str, out_dir: str, folds: int = 10) -> None:
    """Write the cross-validation, validation and test result tables, keyed
    by model and partitioned by capture."""
    from flowgauge.sources.sinks import write_model_results
    metrics, profiles = _robustness_long(spark, folder)
    wide = evaluate.widen_metrics(metrics, [KEY, "split", "model"], profiles)
    write_model_results(out_dir, cross_validate(spark, folder, folds), cut_lineage(wide))


def _consistency(spark: SparkSession, folder: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    split = sampling.stratified_split(_consistency_input(spark, folder), seed=seed)
    z = sampling.standardize(split, CONSISTENCY_FEATURES)
    coords = ["z_" + f for f in CONSISTENCY_FEATURES]
    z = cut_lineage(z.select(KEY, *coords, "label_strict", "split"))
    scores, importances = evaluate.consistency_forests(z, coords, seed=seed)
    importances = importances.withColumn("feature", F.regexp_replace("feature", "^z_", ""))
    return scores, importances


def model_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """How well a per-capture 100-tree forest on six features detects attacks."""
    return _consistency(spark, folder)[0]


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return _consistency(spark, folder)[1]


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.top_features(_consistency(spark, folder)[1])


def comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Captures side by side in one long table (capture_id, section, metric,
    feature, value): shape, label shares, shared-feature statistics and the
    consistency model's results."""
    from flowgauge.operators import distributions, profile
    from flowgauge.operators import clean
    flows = read_flows(spark, folder)
    captures = read_captures(spark, folder)

    def long(df: DataFrame, section: str, feature: str | None, metrics: list[str]) -> DataFrame:
        feat = F.col(feature).cast("string") if feature else F.lit(None).cast("string")
        structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(KEY, F.lit(section).alias("section"), feat.alias("feature"),
                         F.explode(F.array(*structs)).alias("_m")).select(
            KEY, "section", "_m.metric", "feature", "_m.value")

    shape = long(profile.dataset_shape(flows, captures), "shape", None, ["total_rows", "total_columns"])
    labels = long(profile.label_distribution(flows.select(KEY, "label")), "labels", "label",
                  ["label_count", "share_of_rows"])
    stats = long(distributions.compare_statistics(clean.fill_nonfinite_max(flows)), "statistics", "column_name",
                 ["mean", "std", "median", "min", "max", "infinite_count"])
    model = long(model_consistency(spark, folder), "model", None, ["accuracy", "precision", "recall"])
    report = shape.unionByName(labels).unionByName(stats).unionByName(model)
    # Labels come by falling frequency.
    return report.orderBy(KEY, "section", "metric", F.when(F.col("section") == "labels", -F.col("value")), "feature")


def select_features(spark: SparkSession, folder: str, max_correlation: float = 0.95, wanted: int = 3) -> DataFrame:
    """The columns of each capture that best tell attacks from benign flows, passing over those that repeat a better one."""
    return features.select_features(read_flows(spark, folder), max_correlation=max_correlation, wanted=wanted)
