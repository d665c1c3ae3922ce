"""Aggregates for monetary amounts and byte counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,0)"


def total(value: Column | str) -> Column:
    """Return the exact decimal sum of the non-null values, or 0 if there are none."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(column.cast(AMOUNT_TYPE)), F.lit(0).cast(AMOUNT_TYPE))


def totals(*names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the column name."""
    return [total(name).alias(name) for name in names]


def sums(*names: str) -> list[Column]:
    """Return the sum of each count column, defaulting to 0 and aliased to the column name."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]
