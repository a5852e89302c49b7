"""Find secrets in texts and tell live-looking ones from widely copied examples.

Known forms (assignments to names such as `password`, access keys, long hex
strings) are always reported.  Other long random-looking strings are candidates:
a value that turns up with many owners is a copied example, while one that only a
few owners have is reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.tables import stored

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RANDOM_LOOKING = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "opaque"]
SPAN = "struct<start:bigint,kind:int,end:bigint,value:bigint>"


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """All leftmost non-overlapping matches of `pattern`, as an array of `SPAN`.

    Positions follow from the lengths of the matches and of the text between
    them, in code points.  `value` is the hash of `group`; matches whose group is
    shorter than `least` are left out.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["match"]), F.lit(0))
        value = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        F.xxhash64(value).alias("value"))
        kept = pair["match"].isNotNull() & (F.char_length(value) >= least)
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.aggregate(pairs, start, add, lambda state: state["found"])


def _only_if(condition: Column, found: Column) -> Column:
    return F.when(condition, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _listed(found: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 max_owners: int = 2) -> DataFrame:
    """One row per document with its secrets.

    `base` and `found` are arrays of spans ordered by start: the known forms, and
    those plus the opaque strings that at most `max_owners` distinct owners have.
    `n_copied` counts the document's spans whose value more owners share,
    `n_live` the others; `repositories` is the largest number of distinct
    repositories that hold one of its values.

    A null text is empty; null owners and repositories count as one of their own;
    repeated rows and rows without an id are each reported.  Owners are counted by
    nested grouping, so a value that a third of all documents repeat is combined
    before it is shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = _only_if(F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")),
                        spans(text, ASSIGNED, "assign", group=2, least=6))
    access = _only_if(F.contains(text, F.lit("AKIA")), spans(text, ACCESS_KEY, "access"))
    opaque = F.filter(_only_if(text.rlike(r"[0-9][A-Za-z+/_-]|[A-Za-z+/_-][0-9]"), spans(text, RANDOM_LOOKING, "opaque")),
                      lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"]).rlike(
                          r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"))
    scanned = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).alias("repository"),
                          F.col(owner).alias("owner"),
                          F.array_sort(F.concat(assigned, access, spans(text, HEX, "hex"))).alias("base"),
                          opaque.alias("opaque"))
    scanned = stored(scanned, "secrets")

    candidates = scanned.select("row", "repository", "owner", F.explode(F.concat("base", "opaque")).alias("span"))
    value = F.col("span.value").alias("value")
    spread = (candidates.groupBy(value, "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("value", "owner").agg(F.count("one").alias("repositories"))
              .groupBy("value").agg(F.count("repositories").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = candidates.select("row", "span", value).join(spread, "value")
    live = F.col("owners") <= max_owners
    is_opaque = F.col("span.kind") == KINDS.index("opaque")
    per_row = judged.groupBy("row").agg(
        F.collect_list(F.when(live & is_opaque, F.col("span"))).alias("added"),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"), F.max("repositories").alias("repositories"))
    apart = F.filter("added", lambda a: ~F.exists("base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    none = F.array().cast(f"array<{SPAN}>")
    return scanned.join(per_row, "row", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce(apart, none))).alias("found"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied", "repositories")])


def secret_report(found: DataFrame) -> DataFrame:
    """Counts by kind and the spans as text (`kind:start:end`, comma-joined) for the rows of `scan_secrets`."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
                        "n_live", "n_copied", "repositories")
