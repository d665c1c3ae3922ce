"""Partitioning of a corpus into shards balanced by bytes, tokens and rows simultaneously.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011). Documents with identical text form a group. Each group is assigned to the shard
whose residual capacity has the highest dot product with the group's load.

The few heavy groups are assigned first, on the driver. The rest are aggregated and hashed into
buckets (lanes) that are packed in parallel, each into its share of the remaining capacity. A lane
holds one load vector per group, so its size does not depend on the size of any group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import columns_except
from meterline.llm.draws import with_salted_hash
from meterline.operators.hot_keys import with_running_total
from meterline.storage import Workspace

# Per-row storage overhead in a shard, excluding the text.
ROW_OVERHEAD_BYTES = 16

# Dot-product weights for bytes, tokens and rows. Bytes take priority when they conflict.
_WEIGHTS = np.array([16.0, 1.0, 1.0])
# A group is split if its bytes, tokens or rows exceed these multiples of a shard's capacity.
_SPLIT_THRESHOLDS = np.array([1.0, 2.0, 2.0])
# Target rows per shard in each lane. A group is heavy if it exceeds 1 / _GRAIN of a shard in any
# dimension, so there are at most 3 * num_shards * _GRAIN heavy groups.
_GRAIN = 256
# Number of packing passes. Each runs largest first, and all large loads go in the first. A shard
# that is low on row capacity can then take large texts to compensate for the small ones it missed.
_WAVES = 8


def plan_shards(
    docs: DataFrame,
    num_shards: int,
    tokens: Column | str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a per-row manifest of id, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot``.

    ``tokens`` is the token count column. Shards, and the slots within each shard, are numbered
    consecutively from 0. Identical texts are co-located in one shard unless they would overflow it,
    in which case they are assigned row by row.

    Null text is treated as empty and null tokens as 0. A text larger than a shard is never split.
    Duplicate rows and rows with a null id each get their own slot. Ties are broken by hash, so the
    plan is independent of row order. Other columns are not read, and empty input gives empty
    output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    workspace = Workspace(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    stats_df = workspace.keep(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        )
    )
    totals = np.array(
        [total or 1 for total in stats_df.agg(*_build_load_aggregates()).first()]
    )
    capacity = totals / num_shards
    residual = np.ones((num_shards, 3))
    heavy_df = _assign_heavy_groups(stats_df, capacity, residual)
    num_lanes = math.ceil(totals[2] / (num_shards * _GRAIN))

    # An item is the unit of assignment: a light group, or a single row of a split group.
    item_key = F.when(F.col("home").isNull(), F.col("group")).otherwise(F.col("draw"))
    salted_df = with_salted_hash(stats_df).select("row.*", "draw")
    keyed_df = salted_df.join(F.broadcast(heavy_df), "group", "left").withColumn(
        "item", item_key
    )
    items_df = (
        keyed_df.filter("home IS NULL OR home < 0")
        .groupBy("item")
        .agg(*_build_load_aggregates())
    )
    by_lane = items_df.withColumn("lane", F.pmod("item", num_lanes)).groupBy("lane")
    item_shards_df = by_lane.applyInArrow(
        lambda lane: _pack_lane(lane, capacity, residual), "item long, shard int"
    )
    # Materialise one side and add no downstream operators, so Spark can split skewed join keys.
    assigned_df = keyed_df.join(
        workspace.keep(item_shards_df), "item", "left"
    ).withColumns(
        {"shard": F.coalesce("shard", "home"), "lane": F.pmod("draw", num_lanes)}
    )
    return _with_slots(
        workspace.keep(assigned_df.drop("item", "group", "home"))
    ).select(F.col("id").alias(id_col), "size", "tokens", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame, plan: DataFrame, path: str, id_col: str = "doc_id"
) -> None:
    """Write the documents to a new Parquet dataset, partitioned by shard and sorted by ``slot``.

    Ids must be unique. A large shard spans several files, each holding a range of slots.
    """
    slots_df = plan.select(F.col(id_col).alias("id"), "shard", "slot")
    nested_df = docs.select(
        F.struct(*columns_except(docs, ["shard", "slot"])).alias("doc")
    )
    assigned_df = nested_df.join(slots_df, F.col("doc")[id_col].eqNullSafe(F.col("id")))
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("doc.*", "slot", "shard").write.partitionBy("shard").parquet(path)


def place(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Assign each load (in units of shard capacity) to a shard, updating ``residual`` in place."""
    assignments = np.empty(len(loads), np.int32)
    weighted = loads * _WEIGHTS
    sizes = weighted.sum(axis=1)
    order = np.argsort(-sizes, kind="stable")
    is_large = sizes[order] > sizes.sum() / (4 * _WAVES * len(residual))
    pass_ids = np.where(is_large, 0, np.arange(len(order)) % _WAVES)
    for item in order[np.argsort(pass_ids, kind="stable")].tolist():
        assignments[item] = shard = (residual @ weighted[item]).argmax()
        residual[shard] -= loads[item]
    return assignments


def _build_load_aggregates() -> list[Column]:
    return [
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        F.count("*").alias("n"),
    ]


def _assign_heavy_groups(
    stats_df: DataFrame, capacity: np.ndarray, residual: np.ndarray
) -> DataFrame:
    """Return the shard (``home``) of each heavy ``group``, or -1 if the group must be split."""
    groups_df = stats_df.groupBy("group").agg(*_build_load_aggregates())
    fractions = [
        F.col(name) / float(size) for name, size in zip(groups_df.columns[1:], capacity)
    ]
    heavy_groups = sorted(
        groups_df.filter(F.greatest(*fractions) > 1 / _GRAIN).collect()
    )
    keys, *metrics = np.array(heavy_groups, np.int64).reshape(-1, 4).T
    loads = np.stack(metrics, axis=1) / capacity
    keep_together = (loads <= _SPLIT_THRESHOLDS).all(axis=1) | (metrics[-1] == 1)
    shard_ids = np.full(len(keys), -1, np.int32)
    shard_ids[keep_together] = place(loads[keep_together], residual)
    return stats_df.sparkSession.createDataFrame(
        pa.table({"group": keys, "home": shard_ids})
    )


def _pack_lane(items: pa.Table, capacity: np.ndarray, residual: np.ndarray) -> pa.Table:
    """Assign a ``shard`` to each ``item`` in one lane."""
    items = items.sort_by("item")
    loads = (
        np.stack([items[name].to_numpy() for name in ("size", "tokens", "n")], 1)
        / capacity
    )
    quota = np.maximum(residual, 1e-9)
    quota *= loads.sum(axis=0) / quota.sum(axis=0)
    # Permute the shard order per lane so that small imbalances cancel out across lanes.
    order = (
        np.random.default_rng(items["lane"][0].as_py())
        .permutation(len(quota))
        .astype(np.int32)
    )
    return pa.table({"item": items["item"], "shard": order[place(loads, quota[order])]})


def _with_slots(assigned_df: DataFrame) -> DataFrame:
    """Number each shard's rows in lane order, without shuffling a whole shard to one task."""
    counts_df = assigned_df.groupBy("shard", "lane").agg(F.count("*").alias("n"))
    block = F.floor(F.col("lane") / 4096)
    offsets_df = with_running_total(counts_df, ["shard"], ["lane"], block, "n", "end")
    lane_window = Window.partitionBy("shard", "lane").orderBy("draw", "id")
    slot = F.col("end") - F.col("n") + F.row_number().over(lane_window) - 1
    return assigned_df.join(offsets_df, ["shard", "lane"]).withColumn("slot", slot)
