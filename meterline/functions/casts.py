"""Spark SQL expressions for casting raw strings. Invalid input yields null, never an error."""

from __future__ import annotations

from meterline.functions import clock
from meterline.layout import FIELDS, TEXT, TIME

# Without this check, Spark's casts would trim leading and trailing control characters as
# whitespace. Digits are enumerated because Java matches them faster than a range. Empty strings
# are excluded because casting them incurs a costly JVM exception.
_NUMERIC_PATTERN = r"\A[0123456789+\-.eE \t\n\x0B\f\r]++\z"


def try_cast_text(text: str, data_type: str) -> str:
    """Cast a string expression to ``data_type``, yielding null on failure.

    Decimal types accept fractions and exponents and round to the nearest integer; integer
    types accept only whole numbers.
    """
    if data_type == TEXT:
        return text
    if data_type == TIME:
        return clock.parse_compact(text)
    return (
        f"if({text} RLIKE r'{_NUMERIC_PATTERN}', try_cast({text} AS {data_type}), NULL)"
    )


def cast_field(field: str) -> str:
    """Cast a raw feed field to its declared type."""
    return try_cast_text(field, FIELDS[field])


def is_missing(text: str) -> str:
    """Check for a null or empty string. Whitespace-only strings do not count as missing."""
    return f"({text} IS NULL OR {text} = '')"


def is_unreadable(field: str) -> str:
    """Check whether a raw field is present but cannot be cast to its declared type."""
    return f"(NOT {is_missing(field)} AND {cast_field(field)} IS NULL)"


def format_feed_value(value: str, data_type: str) -> str:
    """Format a typed value as a feed string. Inverse of ``try_cast_text``."""
    if data_type == TIME:
        return clock.format_compact(value)
    return f"cast({value} AS string)"
