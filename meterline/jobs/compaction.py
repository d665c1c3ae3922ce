"""Compact the small files that appends create in each partition into fewer, larger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.aggregates import sums
from meterline.jobs.edits import (
    Transaction,
    FileGroup,
    iter_file_groups,
    recover_and_read,
)
from meterline.operators.placement import PartitionGroup, assign_tasks
from meterline.sinks.datasets import Dataset
from meterline.storage import Workspace

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    spark: SparkSession, dataset: Dataset, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files wherever this reduces the file count, leaving the rows unchanged.

    Files of at least 75% of the target size are skipped unless their partition fits in one file.
    Returns each partition's ``files``, ``bytes`` and ``records`` before compaction.
    """
    partition_cols = dataset.layout.partition_by
    file_size = F.col("_metadata.file_size").alias("bytes")
    by_file = recover_and_read(spark, dataset).groupBy(
        *partition_cols, "stored_file", file_size
    )
    file_stats_df = Workspace(spark).keep(by_file.agg(F.count("*").alias("records")))

    window = Window.partitionBy(*partition_cols)
    target_file_count = F.ceil(F.sum("bytes").over(window) / target_bytes)
    is_small = F.expr("wanted = 1") | (F.col("bytes") < 0.75 * target_bytes)
    small_files_df = file_stats_df.withColumn("wanted", target_file_count).filter(
        is_small
    )
    counts_df = small_files_df.withColumns(
        {"wanted": target_file_count, "files": F.count("*").over(window)}
    )
    to_compact_df = counts_df.filter("files > wanted")
    for group in iter_file_groups(dataset, to_compact_df):
        _merge(group, group.among(to_compact_df))
    return file_stats_df.groupBy(*partition_cols).agg(
        F.count("*").alias("files"), *sums("bytes", "records")
    )


def _merge(group: FileGroup, file_stats_df: DataFrame) -> None:
    # Distribute each partition's rows across consecutive tasks, one per target output file.
    partition_hash = F.xxhash64(F.lit(0), *group.dataset.layout.partition_by)
    sizes_df = file_stats_df.groupBy(partition_hash).agg(
        F.sum("records"), F.min("wanted")
    )
    partitions = [PartitionGroup(*row) for row in sizes_df.collect()]
    salt = F.xxhash64("stored_file", "_metadata.row_index")
    parallelism = group.spark.sparkContext.defaultParallelism
    num_tasks, task_id = assign_tasks(partitions, partition_hash, salt, parallelism)
    repartitioned_df = (
        group.rows().withColumn("task", task_id).repartitionById(num_tasks, "task")
    )
    txn = Transaction(group.spark)
    txn.add(
        group.dataset, repartitioned_df, sum(partition.rows for partition in partitions)
    )
    txn.commit(replacing=group)
