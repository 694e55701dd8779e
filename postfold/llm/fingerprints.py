"""Fingerprint texts so that a passage is recognised inside a much longer text.

A fingerprint keeps every shingle whose hash lies below a fixed fraction of all hashes. How many
it keeps therefore grows with the text, unlike a sketch of fixed size, and two fingerprints
always sample the same shingles: the share of the smaller one found in the larger one estimates
how much of the short text the long one contains. Fingerprints of parts merge into that of the
whole. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One in so many shingles is kept.
ONE_IN = 4


def fingerprint(text: Column, one_in: int = ONE_IN) -> Column:
    """The kept shingle hashes of ``text``, distinct and in order, as an array of BIGINT.

    Words are what stands between white space, in lower case. A text of fewer than five words is
    one shingle. A text without words, or a null, has an empty fingerprint; any other text keeps
    its smallest hash at least.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
        hashed = F.transform(starts, lambda at: F.shiftrightunsigned(F.xxhash64(F.slice(words, at, SHINGLE_WORDS)), 1))
        return F.when(F.size(words) > 0, hashed).otherwise(F.array().cast("array<bigint>"))

    return kept(once(words, hashes), one_in)


def kept(hashes: Column, one_in: int = ONE_IN) -> Column:
    """The hashes below the fixed fraction, or else the smallest one."""

    def choose(hashes: Column) -> Column:
        below = F.filter(hashes, lambda h: h < (1 << 63) // one_in)
        return F.when(F.size(below) > 0, F.sort_array(F.array_distinct(below))).otherwise(F.array_compact(F.array(F.array_min(hashes))))

    return once(hashes, choose)


def merged(left: Column, right: Column, one_in: int = ONE_IN) -> Column:
    """The fingerprint of the shingles of two texts together."""
    return kept(F.concat(left, right), one_in)


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too; 0 when ``part`` has none."""
    return F.when(F.size(part) > 0, F.size(F.array_intersect(part, whole)) / F.size(part)).otherwise(0.0)


def likeness(left: Column, right: Column) -> Column:
    """How much of the smaller text is in the larger one, from 0 to 1; equal fingerprints are alike, also empty ones."""
    smaller_first = F.when(F.size(left) <= F.size(right), containment(left, right)).otherwise(containment(right, left))
    return F.when(left == right, 1.0).otherwise(smaller_first)


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string of hexadecimal numbers with a full stop between them."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ".")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)
