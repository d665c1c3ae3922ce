"""Point-in-interval joins that avoid a per-key cross join of timestamps and periods.

Most keys have only a few periods, which are compared with each timestamp directly. Hot keys, such
as a fleet's phone number, have many of both and are indexed with a segment tree of time cells.
Each period decomposes exactly into at most two cells per level and each timestamp falls in one
cell per level, so an equi-join on the cell matches a timestamp to exactly its covering periods.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.hot_keys import salted_join, with_group_aggregates

MAX_UNINDEXED_PERIODS = 16

# Seconds are numbered as the leaves of a binary heap, so the cell of 2**k seconds that contains
# leaf n is n >> k. The leaves span all timestamps from year 1 to year 9999.
_TREE_DEPTH = 39
_FIRST_LEAF = 2**_TREE_DEPTH
_EPOCH_LEAF = _FIRST_LEAF + 2**36
_CATCH_ALL_CELLS = "array(0L)"

_MOMENT_CELLS_SQL = f"transform(sequence(0, {_TREE_DEPTH}), k -> shiftright(_leaf, k))"
# At each level, keep the cell at either end of the period if its sibling extends outside it.
_PERIOD_CELLS_SQL = f"""
    array_compact(flatten(transform(
        transform(sequence(0, {_TREE_DEPTH}), k -> named_struct(
            'head', shiftright(_since - 1, k) + 1, 'tail', shiftright(_until, k) - 1)),
        c -> array(
            if(c.head <= c.tail AND c.head % 2 = 1, c.head, NULL),
            if(c.head <= c.tail AND c.tail % 2 = 0, c.tail, NULL)))))"""


def join_covering_periods(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    max_unindexed: int = MAX_UNINDEXED_PERIODS,
) -> DataFrame:
    """Join each distinct key and timestamp to the key's periods with ``since <= moment < until``.

    ``events`` has the join keys and ``moment``, a timestamp in whole seconds. ``periods`` has the
    keys, the timestamps ``since`` and ``until`` (null is unbounded) and the columns to return. Null
    keys or moments never match. Keys with up to ``max_unindexed`` periods are not indexed.
    """
    value_cols = [
        name for name in periods.columns if name not in (*keys, "since", "until")
    ]
    period_cells, hot_keys = _index_periods(periods, keys, max_unindexed)
    return _join_on_cells(events, period_cells, hot_keys, keys).select(
        *keys, "moment", *value_cols
    )


def aggregate_covering_periods(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    max_unindexed: int = MAX_UNINDEXED_PERIODS,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Aggregate the covering periods of each distinct key and timestamp that has any.

    Pass aggregates as ``name=(F.max, value)``; the function must be ``sum``, ``min`` or ``max``.
    Periods are pre-aggregated per cell before the join, so the cost does not grow with the number
    of periods that cover a timestamp. See ``join_covering_periods`` for the inputs.
    """
    period_cells, hot_keys = _index_periods(periods, keys, max_unindexed)
    cell_aggregates = period_cells.groupBy(*keys, "_cell", "_since", "_until").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    joined = _join_on_cells(events, cell_aggregates, hot_keys, keys)
    return joined.groupBy(*keys, "moment").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
    )


def _bound_to_leaf(timestamp_col: str, default_leaf: int) -> Column:
    """Return the leaf index of the first whole second at or after the bound."""
    second = f"unix_seconds({timestamp_col}) + int(unix_micros({timestamp_col}) % 1000000 != 0)"
    leaf = f"coalesce({second} + {_EPOCH_LEAF}L, {default_leaf}L)"
    return F.expr(f"least(greatest({leaf}, {_FIRST_LEAF}L), {2 * _FIRST_LEAF}L)")


def _index_periods(
    periods: DataFrame, keys: Sequence[str], max_unindexed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the periods exploded by cell, and the keys with over ``max_unindexed`` periods."""
    helper_cols = {
        "_since": _bound_to_leaf("since", _FIRST_LEAF),
        "_until": _bound_to_leaf("until", 2 * _FIRST_LEAF),
        "_row": F.xxhash64(*periods.columns),
    }
    valid_periods = (
        periods.dropna(subset=list(keys))
        .withColumns(helper_cols)
        .filter("_since < _until")
    )
    with_counts = with_group_aggregates(
        valid_periods, keys, "_row", _periods=(F.sum, F.lit(1))
    )
    is_hot_key = f"_periods > {max_unindexed}"
    period_cells = with_counts.selectExpr(
        *periods.columns,
        f"explode(if({is_hot_key}, {_PERIOD_CELLS_SQL}, {_CATCH_ALL_CELLS})) AS _cell",
        f"if({is_hot_key}, {_FIRST_LEAF}L, _since) AS _since",
        f"if({is_hot_key}, {2 * _FIRST_LEAF}L, _until) AS _until",
    )
    hot_keys = (
        valid_periods.groupBy(*keys)
        .agg(F.count("*").alias("_periods"))
        .filter(is_hot_key)
    )
    return period_cells, hot_keys


def _join_on_cells(
    events: DataFrame, period_cells: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Deduplicating leaves at most one row per key and second, however many records the key has.
    timestamps = events.select(*keys, "moment").distinct()
    leaves = timestamps.withColumn("_leaf", F.unix_seconds("moment") + _EPOCH_LEAF)
    probes = salted_join(leaves, hot_keys, keys, ["moment"], "left").withColumn(
        "_cell",
        F.expr(
            f"explode(if(_periods IS NULL, {_CATCH_ALL_CELLS}, {_MOMENT_CELLS_SQL}))"
        ),
    )
    return probes.join(period_cells, [*keys, "_cell"]).filter(
        "_since <= _leaf AND _leaf < _until"
    )
