"""Date and instant expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time: date, 'T' or blank, time with optional seconds and fraction,
# then an optional 'Z' or numeric offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_iso_instant(col: Column | str) -> Column:
    """True when the text is an ISO date-time that Spark can read as an instant."""
    c = _col(col)
    return iso_instant(c).isNotNull()


def iso_instant(col: Column | str) -> Column:
    """Instant of an ISO date-time text; text without an offset is read as UTC.

    The session's time zone makes no difference.
    """
    c = _col(col)
    # Spark reads an offset only after seconds.
    full = F.regexp_replace(c, r"^(.{11}[0-9]{2}:[0-9]{2})(?!:)", "$1:00")
    has_offset = F.substring(full, 20, 40).rlike("[Z+-]")
    return F.when(c.rlike(ISO_INSTANT_PATTERN),
                  F.when(has_offset, full).otherwise(F.concat(full, F.lit("Z"))).try_cast("timestamp"))


def day_month_name_year(col: Column | str) -> Column:
    """Date of text such as ``17 July 2025`` (English month names), else null."""
    return F.try_to_date(_col(col), "d MMMM yyyy")


def day_month_in_year(col: Column | str, year: Column | str) -> Column:
    """Date of a ``dd/mm`` text in the given year, null when it does not parse."""
    c = _col(col)
    y = _col(year)
    ok = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}$")
    day = F.split(c, "/").getItem(0).try_cast("int")
    month = F.split(c, "/").getItem(1).try_cast("int")
    return F.when(ok, F.try_to_date(F.format_string("%04d-%02d-%02d", y, month, day),
                                    "yyyy-MM-dd"))


def years_before(col: Column | str, n: int) -> Column:
    """The same day ``n`` years earlier; 29 February becomes the 28th."""
    return F.add_months(_col(col), -12 * n)


def epoch_micros_to_timestamp(col: Column | str) -> Column:
    """Instant of microseconds since 1970-01-01 UTC."""
    return F.timestamp_micros(_col(col))


def shard_to_date(col: Column | str) -> Column:
    """Date of a ``yyyyMMdd`` shard name, null when it does not parse."""
    return F.try_to_date(_col(col), "yyyyMMdd")
