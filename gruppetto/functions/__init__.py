"""Column expressions shared by the jobs.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from Spark's own expressions, so they stay inside whole-stage code generation
and never call Python per row.
"""

from gruppetto.functions.codes import (
    TERRAIN_BY_CODE,
    PRICE_BY_TIER,
    TIER_BY_OVERRIDE_PRICE,
    map_code,
)
from gruppetto.functions.dates import (
    day_month_in_year,
    day_month_name_year,
    epoch_micros_to_timestamp,
    iso_instant,
    is_iso_instant,
    shard_to_date,
    years_before,
)
from gruppetto.functions.numbers import (
    decimal_comma,
    first_digits,
    number_after,
    numeric_text_to_double,
    plain_number_text,
    rank_number,
    text_to_double,
)
from gruppetto.functions.text import contains_ci, trim_all, trim_array, WHITESPACE_CLASS
from gruppetto.functions.urls import url_path_and_query

__all__ = [
    "TERRAIN_BY_CODE",
    "PRICE_BY_TIER",
    "TIER_BY_OVERRIDE_PRICE",
    "WHITESPACE_CLASS",
    "contains_ci",
    "day_month_in_year",
    "day_month_name_year",
    "decimal_comma",
    "epoch_micros_to_timestamp",
    "first_digits",
    "iso_instant",
    "is_iso_instant",
    "map_code",
    "number_after",
    "numeric_text_to_double",
    "plain_number_text",
    "rank_number",
    "shard_to_date",
    "text_to_double",
    "trim_all",
    "trim_array",
    "url_path_and_query",
    "years_before",
]
