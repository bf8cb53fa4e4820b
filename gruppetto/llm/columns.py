"""Words and shingles of a text column with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def word_list(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the control
    characters tab to carriage return (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash of every run of ``size`` words of a text, in order.  A text of
    fewer words is one shingle; one without words has none."""
    def of(words: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
        return F.when(F.size(words) > 0, F.transform(
            at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])))

    # As the element of an outer array the words are split once, not once a shingle.
    hashes = F.get(F.transform(F.array(word_list(text)), of), F.lit(0))
    return F.coalesce(hashes, F.array().cast("array<bigint>"))
