"""Salted row hashes for partitioning rows evenly, even when they are heavily duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import columns_except
from meterline.storage import Workspace

# Duplicate rows are regenerated in chunks of this size, so the work can be spread across tasks.
MAX_COPIES_PER_RUN = 1 << 16


def with_salted_hash(df: DataFrame, chunk_size: int = MAX_COPIES_PER_RUN) -> DataFrame:
    """Return each row of a materialised table as a ``row`` struct with a 64-bit hash, ``draw``.

    Duplicate rows would share a hash and cause skew, so they are counted and then regenerated,
    with each hash salted by the copy index. The result does not depend on row order.
    """
    row_hash = F.xxhash64(F.col("row").cast("string"))
    hashed = df.select(F.struct(*columns_except(df)).alias("row")).withColumn(
        "draw", row_hash
    )
    dup_hashes = Workspace(df.sparkSession).keep(
        hashed.groupBy("draw").count().filter("count > 1")
    )
    if dup_hashes.isEmpty():
        return hashed

    last, first = F.col("count") - 1, F.col("first")
    dup_counts = hashed.join(dup_hashes, "draw", "left_semi").groupBy("row").count()
    chunks = dup_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last, F.lit(chunk_size)))
    )
    # Repartition explicitly, or Spark would explode these few small rows in a single task.
    chunks = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, row_hash, first
    )
    salt = F.explode(F.sequence(first, F.least(first + chunk_size - 1, last))).alias(
        "copy"
    )
    salted = chunks.select("row", salt).select(
        "row", F.xxhash64(row_hash, "copy").alias("draw")
    )
    return hashed.join(dup_hashes, "draw", "left_anti").unionByName(salted)
