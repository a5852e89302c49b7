"""Consistency and protocol rules: the share of each capture's flows that pass.

A rule is a boolean Column; a NULL operand fails the row (NaN was turned
into NULL by clamping).  `pass_rates` evaluates any number of rules in one
aggregation, so the scorecard scans the flows once for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.columns import TCP, TCP_FLAG_COLUMNS, round_half_even, safe_share

KEY = "capture_id"


@dataclass(frozen=True)
class Rule:
    """A named row rule.  `eligible`, when given, is the condition that must
    hold for at least one row of a capture, else the rule is skipped there
    (its counts become NULL and it costs no score)."""

    name: str
    columns: tuple[str, ...]
    predicate: Column
    eligible: Column | None = None


def _c(name: str) -> Column:
    return F.col(name)


def valid_packet_counts_rule() -> Rule:
    return Rule("valid_packet_counts", ("tot_fwd_pkts", "tot_bwd_pkts"),
                (_c("tot_fwd_pkts") >= 0) & (_c("tot_bwd_pkts") >= 0))


def valid_flow_duration_rule() -> Rule:
    return Rule("valid_flow_duration", ("flow_duration",), _c("flow_duration") >= 0)


def flow_rate_consistency_rule(tolerance: float = 0.001, duration_scale: float = 1.0) -> Rule:
    """The byte rate agrees with the byte totals over the duration, taken as
    stored (`duration_scale` 1e6 would read durations as microseconds)."""
    dur = _c("flow_duration").cast("double") / F.lit(duration_scale)
    rate = (_c("totlen_fwd_pkts") + _c("totlen_bwd_pkts")) / dur
    return Rule("flow_rate_consistency",
                ("flow_duration", "totlen_fwd_pkts", "totlen_bwd_pkts", "flow_byts_s"),
                (_c("flow_duration") > 0) & (F.abs(rate - _c("flow_byts_s")) < F.lit(tolerance)),
                eligible=_c("flow_duration") > 0)


def packet_length_consistency_rule() -> Rule:
    return Rule("packet_length_consistency", ("pkt_len_min", "pkt_len_mean", "pkt_len_max"),
                (_c("pkt_len_min") <= _c("pkt_len_mean")) & (_c("pkt_len_mean") <= _c("pkt_len_max")))


def iat_consistency_rule() -> Rule:
    return Rule("iat_consistency", ("flow_iat_min", "flow_iat_mean", "flow_iat_max"),
                (_c("flow_iat_min") <= _c("flow_iat_mean")) & (_c("flow_iat_mean") <= _c("flow_iat_max")))


def consistency_rules() -> list[Rule]:
    """The five rules that affect the quality score, in scorecard order."""
    return [flow_rate_consistency_rule(), packet_length_consistency_rule(), iat_consistency_rule(),
            valid_packet_counts_rule(), valid_flow_duration_rule()]


def applicable(df: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules whose columns all exist; the others are skipped without penalty."""
    present = set(df.columns)
    return [r for r in rules if all(c in present for c in r.columns)]


def rule_aggregates(rule: Rule) -> list[Column]:
    """Aggregate expressions giving `<name>__pass` and `<name>__elig`."""
    passing = F.count_if(F.coalesce(rule.predicate, F.lit(False))).cast("long").alias(f"{rule.name}__pass")
    elig = (F.count_if(F.coalesce(rule.eligible, F.lit(False))) if rule.eligible is not None
            else F.count(F.lit(1))).cast("long").alias(f"{rule.name}__elig")
    return [passing, elig]


def pass_rate_columns(rule: Rule, rows: Column) -> dict[str, Column]:
    """passing, pass_rate and pass_pct of an aggregated rule; NULL when skipped."""
    skipped = F.col(f"{rule.name}__elig") == 0
    passing = F.when(~skipped, F.col(f"{rule.name}__pass"))
    rate = F.when(~skipped, F.col(f"{rule.name}__pass") / rows)
    return {"passing": passing, "pass_rate": rate, "pass_pct": round_half_even(F.lit(100.0) * rate, 2)}


def pass_rates(flows: DataFrame, rule: Rule) -> DataFrame:
    """capture_id, rows, passing, pass_rate, pass_pct for one rule."""
    agg = flows.groupBy(KEY).agg(F.count(F.lit(1)).cast("long").alias("rows"), *rule_aggregates(rule))
    cols = pass_rate_columns(rule, F.col("rows"))
    return agg.select(KEY, "rows", cols["passing"].cast("long").alias("passing"),
                      cols["pass_rate"].alias("pass_rate"), cols["pass_pct"].alias("pass_pct"))


def _is_tcp() -> Column:
    return F.coalesce(_c("protocol") == TCP, F.lit(False))


def tcp_flag_validity(flows: DataFrame, flags: list[str] = TCP_FLAG_COLUMNS) -> DataFrame:
    """capture_id, flag_column, tcp_rows, valid_rows, valid_share: TCP flows
    whose flag count is non-negative (NULL fails)."""
    tcp = _is_tcp()
    agg = flows.groupBy(KEY).agg(F.count_if(tcp).cast("long").alias("tcp_rows"),
                                 *[F.count_if(tcp & F.coalesce(_c(f) >= 0, F.lit(False))).cast("long").alias(f)
                                   for f in flags])
    long = agg.unpivot([KEY, "tcp_rows"], flags, "flag_column", "valid_rows")
    return long.select(KEY, "flag_column", "tcp_rows", F.col("valid_rows").cast("long"),
                       safe_share(F.col("valid_rows"), F.col("tcp_rows")).alias("valid_share"))


def tcp_flag_issue_aggregate(flags: list[str] = TCP_FLAG_COLUMNS) -> Column:
    """Number of flag columns with a negative value in a TCP row (0 to 6)."""
    tcp = _is_tcp()
    terms = [(F.count_if(tcp & F.coalesce(_c(f) < 0, F.lit(False))) > 0).cast("int") for f in flags]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def tcp_flag_issues(flows: DataFrame) -> DataFrame:
    return flows.groupBy(KEY).agg(tcp_flag_issue_aggregate().cast("int").alias("tcp_flag_issues"))


def syn_ack_aggregates() -> list[Column]:
    tcp = _is_tcp()
    both = tcp & F.coalesce((_c("syn_flag_cnt") > 0) & (_c("ack_flag_cnt") > 0), F.lit(False))
    return [F.count_if(tcp).cast("long").alias("tcp_rows"), F.count_if(both).cast("long").alias("syn_ack_rows")]


def syn_ack_ratio(flows: DataFrame) -> DataFrame:
    """capture_id, tcp_rows, syn_ack_rows, syn_ack_share, syn_ack_pct."""
    agg = flows.groupBy(KEY).agg(*syn_ack_aggregates())
    share = safe_share(F.col("syn_ack_rows"), F.col("tcp_rows"))
    return agg.select(KEY, "tcp_rows", "syn_ack_rows", share.alias("syn_ack_share"),
                      round_half_even(F.lit(100.0) * share, 2).alias("syn_ack_pct"))
