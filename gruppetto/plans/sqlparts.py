"""Expressions shared by the reference SQL statements (DuckDB dialect)."""

from __future__ import annotations

# Unicode white space, as trimmed by the jobs (see ``gruppetto.functions.text``):
# the space, line and paragraph separators (\p{Z}) plus tab, line feed,
# vertical tab, form feed, carriage return and next line.
WHITESPACE = r"[\p{Z}\t\n\x{0B}\f\r\x{85}]"


def trim(expr: str) -> str:
    """SQL that strips surrounding Unicode white space from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def number(expr: str) -> str:
    """SQL double of a trimmed numeric text (sign, digits, fraction), else null."""
    t = trim(expr)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({t} AS DOUBLE) END"
