"""Number parsing for scraped text.

Spark runs with ANSI casts, so a plain ``cast`` of ``DNF`` fails the job.
These helpers check a pattern first and cast only text that matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gruppetto.functions.text import trim_all

# A rank is whole digits, sometimes exported as a float with ".0".
RANK_PATTERN = r"^[0-9]+(\.0)?$"
# A form value: optional sign, digits, optional fraction ("39.0", "-12.5").
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rank_number(col: Column | str) -> Column:
    """Integer rank of a rank text, null for DNF, DNS, DSQ, empty and the like."""
    t = trim_all(_col(col))
    return F.when(t.rlike(RANK_PATTERN),
                  F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("int"))


def text_to_double(col: Column | str) -> Column:
    """Double of a numeric text; ``-``, ``NaN``, ``DNF``, empty and null give null."""
    t = trim_all(_col(col))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def first_digits(col: Column | str) -> Column:
    """Integer of the first run of digits, null when there is none."""
    c = _col(col)
    return F.when(c.rlike("[0-9]"), F.regexp_extract(c, r"([0-9]+)", 1).try_cast("int"))


def number_after(col: Column | str, marker: str) -> Column:
    """Integer of the digit run that directly follows ``marker``, else null."""
    c = _col(col)
    pattern = marker.replace("-", r"\-") + r"([0-9]+)"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).try_cast("int"))


def decimal_comma(col: Column | str) -> Column:
    """Double of a number written with a decimal comma; blank gives null."""
    t = trim_all(_col(col))
    return F.when(t.rlike(r"^[+-]?[0-9]*([.,][0-9]+)?$") & (F.length(t) > 0),
                  F.translate(t, ",", ".").try_cast("double"))


def plain_number_text(col: Column | str) -> Column:
    """Decimal text of a double without exponent or trailing fractional zeros.

    ``730.0`` gives ``730``, ``12.5`` gives ``12.5`` and ``1.0E-5`` gives
    ``0.00001``; NaN and infinities keep Spark's spelling.
    """
    c = _col(col)
    text = c.cast("string")
    plain = F.when(text.contains("E"),
                   F.coalesce(c.try_cast("decimal(38,18)").cast("string"),
                              c.try_cast("decimal(38,0)").cast("string"), text)).otherwise(text)
    no_zeros = F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1")
    return F.when(c.isNotNull(), F.regexp_replace(no_zeros, r"\.$", ""))


# Text a number reader accepts: sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
NUMERIC_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_text_to_double(col: Column | str) -> Column:
    """Double of a numeric text (exponents allowed), null when not numeric."""
    t = trim_all(_col(col))
    return F.when(t.rlike(NUMERIC_TEXT_PATTERN), t.try_cast("double"))
