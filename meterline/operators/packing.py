"""Pack the 417 fields of a raw record into a single array column.

Spark copies a 417-column row value by value and caches it column by column, whereas it copies an
array as one block of bytes. Records are therefore packed wherever they are cached or grouped.
Every function here accepts packed or unpacked records and preserves any additional columns.

Catalyst estimates an array's size at only a few bytes. Packed records must therefore only appear
on a join side that cannot be broadcast, such as the left side of a semi-join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from meterline.layout import FEED

PACKED_COLUMN = "fields"

_PACK_EXPR = f"array({', '.join(FEED.columns)}) AS {PACKED_COLUMN}"
_UNPACK_EXPRS = {
    name: f"get({PACKED_COLUMN}, {index}) AS {name}"
    for index, name in enumerate(FEED.columns)
}


def pack(raw: DataFrame, *extra_exprs: str) -> DataFrame:
    """Pack the feed fields into an array column and append ``extra_exprs`` as columns."""
    other_cols = [name for name in raw.columns if name not in FEED.types]
    return raw.selectExpr(
        *other_cols,
        *([] if PACKED_COLUMN in other_cols else [_PACK_EXPR]),
        *extra_exprs,
    )


def unpack(raw: DataFrame) -> DataFrame:
    """Expand the packed array, if present, into one column per field."""
    if PACKED_COLUMN not in raw.columns:
        return raw
    other_cols = [
        name for name in raw.columns if name != PACKED_COLUMN and name not in FEED.types
    ]
    return raw.selectExpr(*_UNPACK_EXPRS.values(), *other_cols)


def expose_fields(raw: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Make ``fields`` available as named columns without unpacking the whole record."""
    existing_cols = set(raw.columns)
    missing_exprs = [
        _UNPACK_EXPRS[name]
        for name in dict.fromkeys(fields)
        if name not in existing_cols
    ]
    return raw.selectExpr("*", *missing_exprs) if missing_exprs else raw
