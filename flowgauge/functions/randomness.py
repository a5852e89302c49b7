"""Repeatable random draws as column expressions.

`rand(seed)` depends on how rows are partitioned, so a retried or re-planned
task could draw differently.  These draws hash a seed, a purpose string and
the row's own identity instead, so every recomputation gives the same value.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)
LARGEST_BLOCK = 24


def uniform(seed: int, purpose: str, *ids: Column) -> Column:
    """A uniform draw in (0, 1) from the row identity `ids`."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *ids)
    return (F.pmod(h, F.lit(2 ** 52).cast("long")).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def normal(seed: int, purpose: str, *ids: Column) -> Column:
    """A standard normal draw (Box-Muller over two independent uniforms)."""
    u1 = uniform(seed, purpose + "/n1", *ids)
    u2 = uniform(seed, purpose + "/n2", *ids)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


@lru_cache(maxsize=256)
def _block_table(power: int, p: float) -> tuple[int, np.ndarray]:
    """Cumulative chances of Binomial(2^power, p), 0 < p < 1, and the count the first one is for.

    Counts further than 12 deviations from the mean are left out: a draw has no chance to name them."""
    n = 1 << power
    spread = 12 * math.sqrt(n * p * (1 - p)) + 12
    low, high = max(0, math.floor(n * p - spread)), min(n, math.ceil(n * p + spread))
    k = np.arange(low, high, dtype=float)
    logs = np.concatenate([[0.0], np.cumsum(np.log((n - k) / (k + 1)) + math.log(p / (1 - p)))])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low, chances / chances[-1]


def _block_draws(key: np.ndarray, block: int, power: int, p: float) -> np.ndarray:
    """One draw of Binomial(2^power, p) for each 64-bit key; other blocks draw independently."""
    x = key ^ np.uint64((block + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    low, table = _block_table(power, p)
    return low + np.searchsorted(table, ((x >> np.uint64(12)).astype(float) + 0.5) / _TWO_52)


def draw_binomial(n: np.ndarray, p: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A Binomial(n, p) draw per row.  The trials are split into blocks of powers of two, one for each binary digit of n
    (and as many of the largest as n needs), as the sum of their draws has the same distribution."""
    drawn = np.where(p >= 1, n, 0)
    for chance in np.unique(p[(p > 0) & (p < 1)]):
        for power in range(LARGEST_BLOCK):
            rows = np.flatnonzero((p == chance) & (n >> power & 1 == 1))
            if len(rows):
                drawn[rows] += _block_draws(key[rows], power, power, float(chance))
        rows, block = np.flatnonzero((p == chance) & (n >> LARGEST_BLOCK > 0)), LARGEST_BLOCK
        while len(rows):
            drawn[rows] += _block_draws(key[rows], block, LARGEST_BLOCK, float(chance))
            block += 1
            rows = rows[n[rows] >> LARGEST_BLOCK > block - LARGEST_BLOCK]
    return drawn


def binomial(n: Column, p: Column, seed: int, purpose: str, *ids: Column) -> Column:
    """A Binomial(n, p) draw for a whole number n; a missing, negative or infinite n draws 0, a missing p counts as 1."""
    @F.pandas_udf("long")
    def draw(n: pd.Series, p: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(draw_binomial(n.to_numpy(np.int64), p.to_numpy(float), key.to_numpy(np.int64).view(np.uint64)))

    trials = F.when((n > 0) & (n < 2.0 ** 62), n).otherwise(F.lit(0)).cast("long")
    return draw(trials, F.coalesce(p, F.lit(1.0)).cast("double"), F.xxhash64(F.lit(int(seed)), F.lit(purpose), *ids))
