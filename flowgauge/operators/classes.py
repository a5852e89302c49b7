"""Attack versus benign comparisons per capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import attack_tag, benign_tag, nan_to_null, round_half_even

KEY = "capture_id"
# Features whose class means are compared: (feature, output name).
RATIO_FEATURES: list[tuple[str, str]] = [
    ("flow_pkts_s", "pkt_rate_ratio"),
    ("flow_duration", "duration_ratio"),
    ("syn_flag_cnt", "syn_ratio"),
]
RATIO_CAP = 1000.0


def class_balance_aggregates() -> list[Column]:
    return [F.count_if(attack_tag()).cast("long").alias("ddos_count"),
            F.count_if(benign_tag()).cast("long").alias("benign_count"),
            F.count(F.lit(1)).cast("long").alias("_rows")]


def class_balance(flows: DataFrame) -> DataFrame:
    """capture_id, ddos_count, benign_count, ddos_ratio, ddos_ratio_pct.  A
    row may count as both or neither."""
    agg = flows.groupBy(KEY).agg(*class_balance_aggregates())
    ratio = F.col("ddos_count") / F.col("_rows")
    return agg.select(KEY, "ddos_count", "benign_count", ratio.alias("ddos_ratio"),
                      round_half_even(F.lit(100.0) * ratio, 2).alias("ddos_ratio_pct"))


def class_mean_aggregates() -> list[Column]:
    """Per class and feature the mean of non-null, non-NaN values, plus the
    number of rows of each class."""
    out = [F.count_if(attack_tag()).alias("_n_atk"), F.count_if(benign_tag()).alias("_n_ben")]
    for feature, name in RATIO_FEATURES:
        v = nan_to_null(F.col(feature).cast("double"))
        out += [F.avg(F.when(attack_tag(), v)).alias(f"_atk_{name}"),
                F.avg(F.when(benign_tag(), v)).alias(f"_ben_{name}")]
    return out


def capped_ratio(attack: Column, benign: Column, cap: float = RATIO_CAP) -> Column:
    """attack / benign capped at `cap`; with a benign mean that is NULL or
    not positive: `cap` if the attack mean is positive, else 1."""
    return (F.when(benign.isNull() | (benign <= 0), F.when(attack > 0, F.lit(cap)).otherwise(F.lit(1.0)))
            .when(attack.isNull(), F.lit(None).cast("double"))
            .otherwise(F.least(attack / benign, F.lit(cap))))


def plain_ratio(attack: Column, benign: Column) -> Column:
    """attack / benign rounded to 2 decimals; NULL unless the benign mean is positive."""
    return F.when((benign > 0) & attack.isNotNull(), round_half_even(attack / benign, 2))


def class_ratios_capped(flows: DataFrame) -> DataFrame:
    """capture_id and the capped attack/benign ratios of mean packet rate,
    duration and SYN count, for captures with both classes."""
    agg = flows.groupBy(KEY).agg(*class_mean_aggregates())
    agg = agg.where((F.col("_n_atk") > 0) & (F.col("_n_ben") > 0))
    return agg.select(KEY, *[capped_ratio(F.col(f"_atk_{n}"), F.col(f"_ben_{n}")).alias(n)
                             for _, n in RATIO_FEATURES])


def class_ratios(flows: DataFrame) -> DataFrame:
    """capture_id and the uncapped ratios (2 decimals), NULL where a class is
    absent or the benign mean is not positive."""
    agg = flows.groupBy(KEY).agg(*class_mean_aggregates())
    both = (F.col("_n_atk") > 0) & (F.col("_n_ben") > 0)
    return agg.select(KEY, *[F.when(both, plain_ratio(F.col(f"_atk_{n}"), F.col(f"_ben_{n}"))).alias(n)
                             for _, n in RATIO_FEATURES])
