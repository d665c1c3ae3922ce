"""Partitioning helpers that limit task skew and keep the number of output files low."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A full record takes 5 to 8 KB in memory, so a task can sort this many without spilling.
ROWS_PER_TASK = 50_000


class PartitionGroup(NamedTuple):
    """A group's key, its row count and the number of buckets (``lots``) to split it into."""

    key: int
    rows: int
    lots: int


def repartition_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance by ``keys``, keeping a small partition in one task and splitting a large one."""
    return df.hint("rebalance", *keys)


def assign_tasks(
    groups: Sequence[PartitionGroup],
    key: Column,
    row_hash: Column,
    cores: int,
    task_rows: int = ROWS_PER_TASK,
) -> tuple[int, Column]:
    """Return the number of tasks and a task ID column for ``repartitionById``.

    ``key`` identifies a row's group and ``row_hash`` selects its bucket. A large bucket gets its
    own task, which hash partitioning would not guarantee. Small groups are bin-packed into shared
    tasks of at most ``task_rows`` rows.
    """
    target_rows = min(task_rows, math.ceil(sum(group.rows for group in groups) / cores))
    task_offsets = {}
    num_tasks = 0
    shared_task = 0
    shared_rows = target_rows
    for group in sorted(groups):
        if group.lots > 1 or group.rows >= target_rows:
            task_offsets[group.key], num_tasks = num_tasks, num_tasks + group.lots
            continue
        if shared_rows >= target_rows or shared_rows + group.rows > task_rows:
            shared_task = num_tasks
            num_tasks = num_tasks + 1
            shared_rows = 0
        task_offsets[group.key], shared_rows = shared_task, shared_rows + group.rows

    task_id = _lookup_or_default(task_offsets, key, 0)
    if bucket_counts := {group.key: group.lots for group in groups if group.lots > 1}:
        task_id += F.pmod(row_hash, _lookup_or_default(bucket_counts, key, 1))
    return max(num_tasks, 1), task_id.cast("int")


def _lookup_or_default(mapping: dict[int, int], key: Column, default: int) -> Column:
    pairs = ", ".join(f"{k}L, {v}" for k, v in mapping.items())
    map_col = F.expr(f"cast(map({pairs}) AS map<bigint, int>)")
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))
