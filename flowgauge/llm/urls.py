"""Judge web addresses by rules for sites and by a weighted vocabulary.

A rule blocks or allows a site and its subdomains, below a path.  Where none fits, one automaton
finds all terms of the vocabulary in the address.  A term counts once, and only as a whole word.  Strict terms weigh as much
as the limit, so one is enough; of the soft ones it takes several.
"""

from __future__ import annotations

from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 2
# Words that hardly occur in addresses of pages fit for training, and those that also have a harmless sense.
STRICT_TERMS = ["camgirls", "escorts", "hentai", "keygen", "malware", "phishing", "porn", "porno", "spam", "warez", "xxx"]
SOFT_TERMS = ["ads", "adult", "bet", "bets", "betting", "bonus", "casino", "cheap", "cialis", "clicks", "crack", "dating", "free", "jackpot",
              "loan", "nude", "pills", "poker", "sex", "slots", "torrent", "track", "tracker", "viagra", "webcam", "win"]
TERMS = {**dict.fromkeys(STRICT_TERMS, LIMIT), **dict.fromkeys(SOFT_TERMS, 1)}


def host(url: Column) -> Column:
    """What stands between the first `://` and the path, in small letters; empty without one."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@lru_cache(maxsize=8)
def _automaton(terms: tuple[tuple[str, int], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def address_weight(url: str | None, terms: tuple[tuple[str, int], ...]) -> int:
    """The summed weights of the different terms that stand in an address as whole words."""
    if not url or not terms:
        return 0
    text = f" {unquote(url).lower()} "
    hits = {(term, weight) for end, (term, weight) in _automaton(terms).iter(text)
            if not text[end + 1].isalnum() and not text[end - len(term)].isalnum()}
    return sum(weight for _, weight in hits)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], terms: dict[str, int] = TERMS, limit: int = LIMIT) -> DataFrame:
    """`page_id`, `host`, `path`, the `rule` that fits best (or null) and the `verdict`, `allow` or `block`.

    `rules` are pairs of a verdict and a site with a path, such as `("block", "example.com/ads/")`; of those
    that fit the longest wins.  They are written into the plan, so keep them to some hundreds.  `terms` gives small-letter words
    their weights.  A null url, or one without `://`, has an empty host and path, which no rule fits; it is judged
    by its terms, and allowed if it has none.  Repeated rows are judged each.
    """
    known = tuple(sorted(terms.items()))

    @F.pandas_udf("int")
    def weight(urls: pd.Series) -> pd.Series:
        return urls.map(lambda url: address_weight(url, known)).astype("int32")

    def first_fitting(value: int) -> Column:
        chosen = F.lit(None).cast("string")
        for rule in sorted(rules, key=lambda rule: len(rule[1])):
            site, slash, below = rule[1].partition("/")
            fits = ((F.col("host") == site) | F.col("host").endswith(f".{site}")) & F.col("path").startswith(slash + below)
            chosen = F.when(fits, rule[value]).otherwise(chosen)
        return chosen

    judged = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = judged.withColumns({"rule": first_fitting(1), "verdict": first_fitting(0)})
    by_terms = F.when(weight(F.when(F.col("rule").isNull(), F.col("url"))) >= limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_terms).alias("verdict"))
