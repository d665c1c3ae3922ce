"""Deduplication and latest-version selection for redelivered files and re-rated records."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.layout import RECORD_KEY, VERSION_KEY
from meterline.operators.packing import PACKED_COLUMN, pack
from meterline.operators.placement import (
    ROWS_PER_TASK,
    PartitionGroup,
    assign_tasks,
    repartition_for_write,
)
from meterline.operators.records import typed_columns

# Later versions rank higher, with the amounts as tie-breakers. Nulls rank lowest.
VERSION_ORDER = ("re_rating_times", "create_date", "debit_amount", "total_flux")
HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in RECORD_KEY)


def get_latest_versions(accepted: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``VERSION_ORDER`` and ``extra_cols`` from each record's top row by those columns.

    Rows with an incomplete key cannot be deduplicated, so all are retained: identical ones become
    one row with their count in ``records``. For all other rows ``records`` is 1. This takes one
    scan and one aggregation, and avoids skew on null keys.
    """
    version = F.struct(*VERSION_ORDER, *extra_cols)
    fallback_key = F.when(~F.expr(HAS_KEY), version).alias("keyless")
    grouped = accepted.groupBy(*RECORD_KEY, fallback_key).agg(
        F.max(version).alias("latest"), F.count("*").alias("copies")
    )
    return grouped.selectExpr("latest.*", "if(keyless IS NULL, 1L, copies) AS records")


def latest_raw_records(
    raw: DataFrame,
    rank: str,
    offers: DataFrame,
    wanted: DataFrame,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one top-ranked raw row per record in ``wanted``, packed and partitioned by event hour.

    ``rank`` is a struct expression with an ``event_hour`` field. ``offers`` lists the candidates,
    the raw rows with a complete key: the typed key as the struct ``record_key`` and the rank as
    ``offered``. ``wanted`` holds the top-ranked candidate of each record to return.

    A join would shuffle the full rows a second time. Instead, ``wanted`` is unioned in as marker
    rows before the shuffle that the write needs, and each marker selects the matching row sorted
    right after it. Only hot keys with more than ``task_rows`` rows are deduplicated beforehand.
    """
    bucket_cols = {
        "event_hour": F.col("offered.event_hour"),
        "digest": F.xxhash64("record_key"),
    }
    num_tasks, task_id, hot_digests = _assign_hourly_buckets(
        offers.withColumns(bucket_cols), task_rows
    )
    key_expr = f"struct({', '.join(typed_columns(*RECORD_KEY))}) AS record_key"
    keyed = pack(raw, key_expr, f"{rank} AS offered").withColumns(bucket_cols)
    keyed = keyed.dropna(subset=[f"record_key.{name}" for name in RECORD_KEY])
    if hot_digests:
        is_hot_key = F.col("digest").isin(hot_digests)
        rank_window = Window.partitionBy("record_key").orderBy(F.desc("offered"))
        ranked = keyed.filter(is_hot_key).withColumn(
            "_place", F.row_number().over(rank_window)
        )
        keyed = keyed.filter(~is_hot_key).union(
            ranked.filter("_place = 1").drop("_place")
        )

    markers = wanted.select("record_key", "offered").withColumns(
        bucket_cols | {"_claims": F.lit(True)}
    )
    combined = keyed.unionByName(markers, allowMissingColumns=True).withColumn(
        "lot", task_id
    )
    match_key = F.struct("record_key", "offered")
    match_window = Window.partitionBy("digest", "lot").orderBy(
        "record_key", "offered", F.desc("_claims")
    )
    follows_marker = (
        F.lag(F.when(F.col("_claims"), match_key)).over(match_window) == match_key
    )
    flagged = combined.repartitionById(num_tasks, "lot").withColumn(
        "_claimed", follows_marker
    )
    return flagged.filter("_claimed").drop(
        *bucket_cols, "offered", "lot", "_claims", "_claimed"
    )


def deduplicate_deliveries(raw: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Deduplicate on all 417 fields and return packed records partitioned by event hour.

    Keeps the minimum ``raw_filename`` of each duplicate group and adds ``copy_count`` and
    ``file_count``. Rows are compared by their field values, not by a hash.

    Duplicates share an hour and a key. A scan of those few fields splits each hour into buckets of
    about ``task_rows`` rows, so one shuffle serves both the deduplication and the write. Only hot
    keys with more than ``task_rows`` rows take a separate path, which uses map-side aggregation.
    """
    digest_expr = f"xxhash64({', '.join(VERSION_KEY)}) AS digest"
    keyed = pack(raw, *typed_columns("event_hour"), digest_expr)
    num_tasks, task_id, hot_digests = _assign_hourly_buckets(keyed, task_rows)
    keyed = keyed.withColumn("lot", task_id)
    is_hot_key = F.col("digest").isin(hot_digests)
    deduped = _aggregate_duplicates(
        keyed.filter(~is_hot_key).repartitionById(num_tasks, "lot")
    )
    if hot_digests:
        deduped = deduped.union(
            repartition_for_write(
                _aggregate_duplicates(keyed.filter(is_hot_key)), ["event_hour"]
            )
        )
    return deduped.drop("event_hour", "lot")


def _assign_hourly_buckets(
    keyed: DataFrame, task_rows: int
) -> tuple[int, Column, list[int]]:
    """Split each ``event_hour`` by ``digest`` into buckets of about ``task_rows`` rows.

    Returns the number of tasks, a task ID column, and the digests with over ``task_rows`` rows.
    """
    hour_hash = F.xxhash64("event_hour")
    digest_counts = keyed.groupBy(hour_hash.alias("hour"), "digest").count()
    hot_digests = F.collect_list(
        F.when(F.col("count") > task_rows, F.col("digest"))
    ).alias("floods")
    # Safe to collect: the date range bounds the hours, and there are fewer hot keys than buckets.
    hourly_stats = (
        digest_counts.groupBy("hour")
        .agg(F.sum("count").alias("rows"), hot_digests)
        .collect()
    )
    groups = [
        PartitionGroup(row.hour, row.rows, math.ceil(row.rows / task_rows))
        for row in hourly_stats
    ]
    cores = keyed.sparkSession.sparkContext.defaultParallelism
    num_tasks, task_id = assign_tasks(
        groups, hour_hash, F.col("digest"), cores, task_rows
    )
    return num_tasks, task_id, [digest for row in hourly_stats for digest in row.floods]


def _aggregate_duplicates(keyed: DataFrame) -> DataFrame:
    per_file = keyed.groupBy("event_hour", "lot", PACKED_COLUMN, "raw_filename").count()
    return per_file.groupBy("event_hour", "lot", PACKED_COLUMN).agg(
        F.min("raw_filename").alias("raw_filename"),
        F.sum("count").alias("copy_count"),
        F.count("*").alias("file_count"),
    )
