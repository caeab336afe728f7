"""Fingerprints of documents: every word shingle whose hash lies below a fixed share of all hash values.

The hashes that two texts keep are chosen by the same rule, whatever the lengths of the texts.  So fingerprints can be
compared and merged without the texts: `likeness` estimates how much two texts have in common, `containment` how much of
one lies in the other, also if one is a sentence and the other a book.  The fingerprint of a text grows with the text, and
so does the precision.  Everything here is a column expression, evaluated row by row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
SHARE = 0.25
#: ASCII characters that aren't letters or digits separate words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of a value that it names several times but that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _below(share: float) -> Column:
    return F.lit(int(share * (1 << 32)))


def _kept(hashes: Column, share: float) -> Column:
    """The distinct hashes below the share, in order; if there are none, the smallest hash alone."""
    return _once(hashes, lambda all_: _once(
        F.array_sort(F.array_distinct(F.filter(all_, lambda h: h < _below(share)))),
        lambda kept: F.when(F.size(kept) > 0, kept).otherwise(F.filter(F.array(F.array_min(all_)), lambda h: h.isNotNull()))))


def fingerprint(text: Column, words: int = WORDS, share: float = SHARE) -> Column:
    """The fingerprint of a text: an ordered array of distinct 32-bit hashes, as longs.

    Words are compared in lower case without punctuation.  A text of fewer than `words` words is one shingle.  A text that
    keeps no hash below the share keeps its smallest one.  Only texts without a word, null among them, have an empty
    fingerprint.
    """
    hashes = F.transform(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), lambda w: w != ""),
                         lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        runs = F.transform(h, lambda w, i: F.when(
            i + words <= F.size(h), F.shiftrightunsigned(F.xxhash64(w, *[F.get(h, i + n) for n in range(1, words)]), 32)))
        return F.when(F.size(h) >= words, runs).when(F.size(h) > 0, F.array(F.shiftrightunsigned(F.xxhash64(h), 32)))

    return F.coalesce(_kept(_once(hashes, shingles), share), F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, share: float = SHARE) -> Column:
    """The fingerprint of everything that two fingerprints of the same share stand for."""
    return _kept(F.array_union(a, b), share)


def likeness(a: Column, b: Column, share: float = SHARE) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles of two texts; two texts without a word are alike."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(F.size(merged(a, b, share)), F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of the shingles of the first text that are in the second; null if the first has no word."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(found: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h), 8, "0")), ""))
