"""Spark SQL expressions for validating raw records. Predicates never evaluate to null.

Acceptance checks typed values while rejection checks raw strings, so they are not complements: a
record whose SIM number is ``n/a`` matches neither predicate. Such records are unclassified.
"""

from __future__ import annotations

from collections.abc import Callable

from meterline.functions.casts import (
    is_missing,
    is_unreadable,
    try_cast_text,
    cast_field,
)
from meterline.layout import INT, MANDATORY_FIELDS


def _first_failing_mandatory_field(is_invalid: Callable[[str], str]) -> str:
    branches = " ".join(
        f"WHEN {is_invalid(field)} THEN '{field}'" for field in MANDATORY_FIELDS
    )
    return f"CASE {branches} END"


# The bill cycle's yyyyMM prefix must parse as an integer.
HAS_CYCLE_PREFIX = (
    f"({try_cast_text('substr(start_time_of_billcycle, 1, 6)', INT)} IS NOT NULL)"
)

# A parsable bill cycle has 14 digits, so accepted records always pass the prefix check.
IS_ACCEPTED = "({})".format(
    " AND ".join(f"{cast_field(name)} IS NOT NULL" for name in MANDATORY_FIELDS)
)
IS_REJECTED = (
    f"({' OR '.join(map(is_missing, MANDATORY_FIELDS))} OR NOT {HAS_CYCLE_PREFIX})"
)
IS_UNCLASSIFIED = f"(NOT {IS_REJECTED} AND NOT {IS_ACCEPTED})"

VALIDATION_STATUSES = ("accepted", "rejected", "unclassified")
VALIDATION_STATUS_EXPR = (
    f"CASE WHEN {IS_REJECTED} THEN 'rejected' "
    f"WHEN {IS_ACCEPTED} THEN 'accepted' ELSE 'unclassified' END"
)

FIRST_MISSING_FIELD = _first_failing_mandatory_field(is_missing)
FIRST_UNPARSABLE_FIELD = _first_failing_mandatory_field(is_unreadable)
