"""Column vocabulary of flow tables and the small column expressions shared by
every operator (finite / missing tests, label tags, rounding)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 84 columns a flow exporter writes, in its own order: (header name as
# written in delivered CSV files, snake_case column name in flow tables, type).
EXPORTER_COLUMNS: list[tuple[str, str, str]] = [
    ("Flow ID", "flow_id", "string"),
    ("Src IP", "src_ip", "string"),
    ("Src Port", "src_port", "bigint"),
    ("Dst IP", "dst_ip", "string"),
    ("Dst Port", "dst_port", "bigint"),
    ("Protocol", "protocol", "bigint"),
    ("Timestamp", "timestamp", "string"),
    ("Flow Duration", "flow_duration", "bigint"),
    ("Tot Fwd Pkts", "tot_fwd_pkts", "bigint"),
    ("Tot Bwd Pkts", "tot_bwd_pkts", "bigint"),
    ("TotLen Fwd Pkts", "totlen_fwd_pkts", "double"),
    ("TotLen Bwd Pkts", "totlen_bwd_pkts", "double"),
    ("Fwd Pkt Len Max", "fwd_pkt_len_max", "double"),
    ("Fwd Pkt Len Min", "fwd_pkt_len_min", "double"),
    ("Fwd Pkt Len Mean", "fwd_pkt_len_mean", "double"),
    ("Fwd Pkt Len Std", "fwd_pkt_len_std", "double"),
    ("Bwd Pkt Len Max", "bwd_pkt_len_max", "double"),
    ("Bwd Pkt Len Min", "bwd_pkt_len_min", "double"),
    ("Bwd Pkt Len Mean", "bwd_pkt_len_mean", "double"),
    ("Bwd Pkt Len Std", "bwd_pkt_len_std", "double"),
    ("Flow Byts/s", "flow_byts_s", "double"),
    ("Flow Pkts/s", "flow_pkts_s", "double"),
    ("Flow IAT Mean", "flow_iat_mean", "double"),
    ("Flow IAT Std", "flow_iat_std", "double"),
    ("Flow IAT Max", "flow_iat_max", "double"),
    ("Flow IAT Min", "flow_iat_min", "double"),
    ("Fwd IAT Tot", "fwd_iat_tot", "double"),
    ("Fwd IAT Mean", "fwd_iat_mean", "double"),
    ("Fwd IAT Std", "fwd_iat_std", "double"),
    ("Fwd IAT Max", "fwd_iat_max", "double"),
    ("Fwd IAT Min", "fwd_iat_min", "double"),
    ("Bwd IAT Tot", "bwd_iat_tot", "double"),
    ("Bwd IAT Mean", "bwd_iat_mean", "double"),
    ("Bwd IAT Std", "bwd_iat_std", "double"),
    ("Bwd IAT Max", "bwd_iat_max", "double"),
    ("Bwd IAT Min", "bwd_iat_min", "double"),
    ("Fwd PSH Flags", "fwd_psh_flags", "bigint"),
    ("Bwd PSH Flags", "bwd_psh_flags", "bigint"),
    ("Fwd URG Flags", "fwd_urg_flags", "bigint"),
    ("Bwd URG Flags", "bwd_urg_flags", "bigint"),
    ("Fwd Header Len", "fwd_header_len", "bigint"),
    ("Bwd Header Len", "bwd_header_len", "bigint"),
    ("Fwd Pkts/s", "fwd_pkts_s", "double"),
    ("Bwd Pkts/s", "bwd_pkts_s", "double"),
    ("Pkt Len Min", "pkt_len_min", "double"),
    ("Pkt Len Max", "pkt_len_max", "double"),
    ("Pkt Len Mean", "pkt_len_mean", "double"),
    ("Pkt Len Std", "pkt_len_std", "double"),
    ("Pkt Len Var", "pkt_len_var", "double"),
    ("FIN Flag Cnt", "fin_flag_cnt", "bigint"),
    ("SYN Flag Cnt", "syn_flag_cnt", "bigint"),
    ("RST Flag Cnt", "rst_flag_cnt", "bigint"),
    ("PSH Flag Cnt", "psh_flag_cnt", "bigint"),
    ("ACK Flag Cnt", "ack_flag_cnt", "bigint"),
    ("URG Flag Cnt", "urg_flag_cnt", "bigint"),
    ("CWE Flag Count", "cwe_flag_count", "bigint"),
    ("ECE Flag Cnt", "ece_flag_cnt", "bigint"),
    ("Down/Up Ratio", "down_up_ratio", "double"),
    ("Pkt Size Avg", "pkt_size_avg", "double"),
    ("Fwd Seg Size Avg", "fwd_seg_size_avg", "double"),
    ("Bwd Seg Size Avg", "bwd_seg_size_avg", "double"),
    ("Fwd Byts/b Avg", "fwd_byts_b_avg", "double"),
    ("Fwd Pkts/b Avg", "fwd_pkts_b_avg", "double"),
    ("Fwd Blk Rate Avg", "fwd_blk_rate_avg", "double"),
    ("Bwd Byts/b Avg", "bwd_byts_b_avg", "double"),
    ("Bwd Pkts/b Avg", "bwd_pkts_b_avg", "double"),
    ("Bwd Blk Rate Avg", "bwd_blk_rate_avg", "double"),
    ("Subflow Fwd Pkts", "subflow_fwd_pkts", "bigint"),
    ("Subflow Fwd Byts", "subflow_fwd_byts", "bigint"),
    ("Subflow Bwd Pkts", "subflow_bwd_pkts", "bigint"),
    ("Subflow Bwd Byts", "subflow_bwd_byts", "bigint"),
    ("Init Fwd Win Byts", "init_fwd_win_byts", "bigint"),
    ("Init Bwd Win Byts", "init_bwd_win_byts", "bigint"),
    ("Fwd Act Data Pkts", "fwd_act_data_pkts", "bigint"),
    ("Fwd Seg Size Min", "fwd_seg_size_min", "bigint"),
    ("Active Mean", "active_mean", "double"),
    ("Active Std", "active_std", "double"),
    ("Active Max", "active_max", "double"),
    ("Active Min", "active_min", "double"),
    ("Idle Mean", "idle_mean", "double"),
    ("Idle Std", "idle_std", "double"),
    ("Idle Max", "idle_max", "double"),
    ("Idle Min", "idle_min", "double"),
    ("Label", "label", "string"),
]

FLOW_COLUMNS: list[str] = [snake for _, snake, _ in EXPORTER_COLUMNS]
COLUMN_TYPES: dict[str, str] = {snake: kind for _, snake, kind in EXPORTER_COLUMNS}
HEADER_TO_COLUMN: dict[str, str] = {header.lower(): snake for header, snake, _ in EXPORTER_COLUMNS}
DOUBLE_COLUMNS: list[str] = [c for c in FLOW_COLUMNS if COLUMN_TYPES[c] == "double"]
NUMERIC_COLUMNS: list[str] = [c for c in FLOW_COLUMNS if COLUMN_TYPES[c] != "string"]

# Outlier and skew checks look at the first ten numeric columns in table order.
FIRST_TEN_NUMERIC: list[str] = NUMERIC_COLUMNS[:10]

# Columns whose loaded type is checked, with the type each one should load as.
EXPECTED_TYPES: list[tuple[str, str]] = [
    ("flow_id", "string"),
    ("src_ip", "string"),
    ("dst_ip", "string"),
    ("label", "string"),
    ("protocol", "bigint"),
    ("flow_duration", "bigint"),
    ("tot_fwd_pkts", "bigint"),
    ("tot_bwd_pkts", "bigint"),
]

# The six TCP flag counters checked for validity, in table order.
TCP_FLAG_COLUMNS: list[str] = [
    "fin_flag_cnt", "syn_flag_cnt", "rst_flag_cnt", "psh_flag_cnt", "ack_flag_cnt", "urg_flag_cnt",
]

# Text a delivered CSV field may hold for a missing value (the usual pandas set).
MISSING_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Numbers and infinities as exporters write them.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY = r"^[+-]?(?i:inf|infinity)$"

TCP = 6
ATTACK_TOKEN = "ddos"
BENIGN_TOKEN = "benign"
STRICT_ATTACK_TOKEN = "DDoS"

POS_INF = float("inf")
NEG_INF = float("-inf")


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(name: str) -> str:
    """SQL text: the column holds a finite number."""
    c = q(name)
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) < double('inf'))"


def missing_sql(name: str, kind: str | None = None) -> str:
    """SQL text: NULL, or NaN in a double column."""
    c = q(name)
    if (kind or COLUMN_TYPES.get(name)) == "double":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def infinite_sql(name: str) -> str:
    c = q(name)
    return f"coalesce(abs({c}) = double('inf'), false)"


def is_finite(c: Column | str) -> Column:
    """True for a real number: not null, not NaN and not infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(POS_INF))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else NULL; aggregates then skip the rest."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(c), c)


def is_infinite(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.abs(c) == F.lit(POS_INF), F.lit(False))


def is_missing(name: str, kind: str | None = None) -> Column:
    """NULL, or NaN for a floating column."""
    c = F.col(name)
    if (kind or COLUMN_TYPES.get(name)) == "double":
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double to `digits` decimals, ties to even on the scaled value."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def whole_number_sql(text: str) -> str:
    """SQL text: the whole number that a text stands for, to its last digit; NULL for any other text."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"coalesce(try_cast({text} AS BIGINT), CASE WHEN {value} = rint({value}) THEN try_cast({value} AS BIGINT) END)"


def number_sql(text: str) -> str:
    """SQL text: the number or infinity that a text without spaces around it stands for; NULL for any other text."""
    infinite = f"CASE WHEN {text} LIKE '-%' THEN -double('inf') ELSE double('inf') END"
    return f"CASE WHEN {text} RLIKE '{INFINITY}' THEN {infinite} ELSE nanvl(try_cast({text} AS DOUBLE), NULL) END"


def attack_tag(label: Column | str = "label") -> Column:
    """Label, lower-cased, contains the attack token; NULL labels are false."""
    label = F.col(label) if isinstance(label, str) else label
    return F.coalesce(F.lower(label).contains(ATTACK_TOKEN), F.lit(False))


def benign_tag(label: Column | str = "label") -> Column:
    label = F.col(label) if isinstance(label, str) else label
    return F.coalesce(F.lower(label).contains(BENIGN_TOKEN), F.lit(False))


def strict_attack_tag(label: Column | str = "label") -> Column:
    """Label contains the attack token exactly as cased."""
    label = F.col(label) if isinstance(label, str) else label
    return F.coalesce(label.contains(STRICT_ATTACK_TOKEN), F.lit(False))


def is_underwater(dataset_type: Column | str = "dataset_type") -> Column:
    """Capture types naming IoUT or Underwater (case as written) are underwater."""
    t = F.col(dataset_type) if isinstance(dataset_type, str) else dataset_type
    return F.coalesce(t.contains("IoUT") | t.contains("Underwater"), F.lit(False))


def safe_share(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))
