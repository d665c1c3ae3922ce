"""Skew-safe window functions and joins.

A plain window sends a whole group to one task, and a single SIM, number or gateway can account
for a third of all records. These operators split each group into buckets, process the buckets in
parallel, and pass only one or two rows per bucket through the window over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import clock
from meterline.storage import Workspace

SALT_BUCKETS = 1024
# A key is a few numbers or a file name, so this limits a broadcast to about 100 MB.
MAX_BROADCAST_KEYS = 300_000
# A salted join replicates one side per salt bucket. Spark splits any bucket that is still skewed.
JOIN_SALT_BUCKETS = 32


def time_bucket(timestamp: str, seconds: int = clock.SECONDS_PER_HOUR) -> Column:
    """Return the index of the timestamp's time bucket.

    Wider buckets mean larger tasks for hot keys, but less work for the other keys.
    """
    return F.expr(clock.period_index(timestamp, seconds))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on ``keys``, salting ``left`` by ``salt_cols`` to spread each key across tasks."""
    salted = left.withColumn(
        "_lane", F.pmod(F.hash(*salt_cols), F.lit(JOIN_SALT_BUCKETS))
    )
    replicated = right.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALT_BUCKETS - 1)))
    )
    # Force a sort-merge join: Catalyst ignores the replication when deciding whether to broadcast.
    return salted.join(replicated.hint("merge"), [*keys, "_lane"], how).drop("_lane")


def skew_safe_semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return ``left`` rows whose ``key`` is in ``right``, without shuffling a hot key to one task.

    Small key sets are broadcast unless the session disables broadcasts. Otherwise the join is
    salted.
    """
    keys = right.select(key).distinct()
    broadcast_enabled = (
        left.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    if broadcast_enabled and keys.count() <= MAX_BROADCAST_KEYS:
        return left.join(F.broadcast(keys), key, "semi")
    return salted_join(left, keys, [key], left.columns, "semi")


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``previous``: the ``order_by`` columns of the group's preceding row, null for the first.

    ``bucket`` must be non-decreasing in sort order, and ``order_by`` must be unique within a group.
    """
    sort_key = F.struct(*order_by)
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    lagged = df.withColumn("_block", bucket).select(
        *df.columns,
        F.lag(sort_key).over(bucket_window).alias("previous"),
        F.lead(sort_key).over(bucket_window).isNull().alias("_is_last"),
    )
    is_first = F.col("previous").isNull()
    boundary_rows = lagged.filter(is_first | F.col("_is_last")).withColumn(
        "_bridge", F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    first_rows = boundary_rows.filter(is_first).select(
        *df.columns, F.col("_bridge").alias("previous")
    )
    return lagged.filter(~is_first).drop("_is_last").unionByName(first_rows)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the inclusive running total of the non-null column ``value_col``.

    ``bucket`` must be non-decreasing in sort order, and ``order_by`` must be unique within a group.
    """
    bucketed = df.withColumn("_block", bucket)
    bucket_keys = [*keys, "_block"]
    bucket_sums = bucketed.groupBy(*bucket_keys).agg(F.sum(value_col).alias("_sum"))
    cumulative_sum = F.sum("_sum").over(cumulative_window(keys, ["_block"]))
    offsets = bucket_sums.select(
        *bucket_keys, (cumulative_sum - F.col("_sum")).alias("_carried")
    )
    running_total = F.col("_carried") + F.sum(value_col).over(
        cumulative_window(bucket_keys, order_by)
    )
    return null_safe_join(bucketed, offsets, bucket_keys).select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_numbers(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based ``row_number`` within each group. Ties in ``order_by`` are allowed.

    Range partitioning splits the sorted rows evenly, so no bucket expression is needed.
    """
    # Break ties by input partition ID, so that even large runs of equal rows are split up.
    sort_cols = [key, *order_by, "_reader"]
    partitioned = df.withColumn("_reader", F.spark_partition_id()).repartitionByRange(
        *sort_cols
    )
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = partitioned.sortWithinPartitions(*sort_cols).withColumns(position_cols)
    indexed = Workspace(df.sparkSession).keep(indexed, compression="zstd")
    range_aggs = F.min("_place").alias("low"), F.count("*").alias("n")
    ranges = indexed.groupBy(key, "_range").agg(*range_aggs)
    offset = (
        F.sum("n").over(cumulative_window([key], ["_range"]))
        - F.col("n")
        - F.col("low")
    )
    offsets = ranges.select(key, "_range", offset.alias("_shift"))
    # Without a broadcast hint, Spark shuffles all rows before it finds that this side is small.
    if ranges.count() <= MAX_BROADCAST_KEYS:
        offsets = F.broadcast(offsets)
    joined = null_safe_join(indexed, offsets, [key, "_range"])
    return joined.selectExpr(*df.columns, "_place + _shift AS row_number")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, specified as ``name=(F.sum, value)``.

    Each function must be able to merge its own partial results: ``sum``, ``min`` or ``max``.
    ``salt_col`` names a column with high cardinality within each group.
    """
    salted = df.withColumn("_lane", F.pmod(F.xxhash64(salt_col), F.lit(SALT_BUCKETS)))
    salted_keys = [*keys, "_lane"]
    partial_aggs = salted.groupBy(*salted_keys).agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.select(
        *salted_keys,
        *(
            agg_func(name).over(group_window).alias(name)
            for name, (agg_func, _) in aggregations.items()
        ),
    )
    return null_safe_join(salted, group_aggs, salted_keys).drop("_lane")


def cumulative_window(keys: Sequence[str], order_by: Sequence[str], offset: int = 0):
    """Return a window from the start of the group to ``offset`` rows after the current row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, offset)
