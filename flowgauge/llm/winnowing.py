"""Document fingerprints by winnowing.

A text is a sequence of short pieces (words, long ones cut every twelve characters).
Each run of `GRAM` pieces is hashed, and of every `WINDOW` consecutive hashes the
smallest is kept, the rightmost if several are equal.  Two texts that share a passage of at
least `GRAM + WINDOW - 1` pieces therefore always share a kept hash, and the kept
positions say where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = r"\S{1,12}"
GRAM = 5
WINDOW = 8
LAST = 2**31 - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _minimum_of(width: int, codes: Column) -> Column:
    """Minimum over each `width` (a power of two) values from a position on, by doubling."""
    if width == 1:
        return codes
    half = width // 2
    return _let(_minimum_of(half, codes), lambda c: F.zip_with(c, _shifted(c, half), lambda a, b: F.least(a, b)))


def winnow(text: Column) -> Column:
    """The fingerprint of `text`: an array of codes in order of position.

    A code is a 32-bit hash and, below it, the distance of its position from the
    largest possible one, so the smallest code is the rightmost smallest hash.  A null
    text is empty, and a text without any word has an empty fingerprint; one with
    fewer than `GRAM` pieces is hashed as a whole.
    """
    def grams(pieces: Column) -> Column:
        def code(first: Column, i: Column) -> Column:
            parts = [first, *[F.get(pieces, i + j) for j in range(1, GRAM)]]
            return F.shiftleft(F.xxhash64(*parts).bitwiseAND(2**32 - 1), 31).bitwiseOR(F.lit(LAST) - i)
        count = F.greatest(F.size(pieces) - (GRAM - 1), F.lit(1))
        return F.transform(F.slice(pieces, 1, count), code)

    hashed = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
    minima = _minimum_of(WINDOW, _let(hashed, grams))
    return _let(minima, lambda m: F.array_distinct(F.slice(m, 1, F.greatest(F.size(m) - (WINDOW - 1), F.lit(1)))))


def hashes(fingerprint: Column) -> Column:
    return F.transform(fingerprint, lambda c: F.shiftright(c, 31))


def positions(fingerprint: Column) -> Column:
    """Where each kept run begins, counted in pieces from 0."""
    return F.transform(fingerprint, lambda c: F.lit(LAST) - c.bitwiseAND(LAST))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hex digits for each kept hash."""
    return F.array_join(F.transform(fingerprint, lambda c: F.lpad(F.lower(F.hex(F.shiftright(c, 31))), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Shared kept hashes over all kept hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    def of(pair: Column) -> Column:
        a, b = F.get(pair, F.lit(0)), F.get(pair, F.lit(1))
        union = F.size(F.array_union(a, b))
        return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)
    return _let(F.array(hashes(left), hashes(right)), of)
