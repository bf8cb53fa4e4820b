"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII blanks, next line, no-break space, ogham space,
# the en/em space family, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.  Spark's ``trim``
# only removes the plain space, so tabs and no-break spaces need this set.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as one string, for Spark's character-set trim, which
# runs in generated code without a regular expression.
WHITESPACE_CHARS = ("\t\n\x0b\f\r \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def trim_all(col: Column | str) -> Column:
    """Strip surrounding Unicode white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def trim_array(col: Column | str) -> Column:
    """Strip surrounding Unicode white space from every element of an array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda x: F.btrim(x, F.lit(WHITESPACE_CHARS)))


def contains_ci(col: Column | str, text: str) -> Column:
    """True when ``col`` contains ``text`` in any case; null when ``col`` is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).contains(text.lower())
