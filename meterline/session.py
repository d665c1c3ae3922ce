"""Spark settings tuned for this feed. They never affect results or override user settings."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Spark redacts settings with "secret" in their names from its logs.
SECRET_SETTING = "spark.meterline.secret"

_log = logging.getLogger(__name__)
# Number of active contexts that rely on each setting applied by ``configured``.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SETTING_REF_COUNTS_LOCK = threading.Lock()


def _scan_settings(cores: int) -> dict[str, str]:
    return {
        # With the default of 4096 rows, a batch of 418 columns does not fit in the CPU cache.
        "spark.sql.parquet.columnarReaderBatchSize": "256",
        # Stored records compress so well that a few megabytes are enough for one task. By default
        # the files of the peak hours would all be packed into the same task.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.minPartitionNum": str(3 * cores),
    }


def whole_record_settings(cores: int) -> dict[str, str]:
    """Return settings for jobs that read every column."""
    # A record is twenty times larger in memory, so the default of 128 MB expands to gigabytes.
    return _scan_settings(cores) | {"spark.sql.files.maxPartitionBytes": "16m"}


def rewrite_settings(cores: int) -> dict[str, str]:
    """Return settings for rewriting stored rows, where a task usually writes few partitions."""
    # Without concurrent writers, a task sorts all its rows by partition even if there is only one.
    return whole_record_settings(cores) | {
        "spark.sql.maxConcurrentOutputFileWriters": "8"
    }


def recommended_settings(cores: int) -> dict[str, str]:
    return {
        **_scan_settings(cores),
        # Parquet keeps no statistics for Spark's default timestamp type, preventing data skipping.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # File listing otherwise launches a task for every landed file and every hourly directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max(cores, 16)),
        # A cached result otherwise keeps a task for each shuffle partition, however small it is.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # State grows with the record count, so store it on executor disks instead of the heap.
        STATE_STORE_SETTING: (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Hive-format tables otherwise reject inserts that specify no static partition.
        "hive.exec.dynamic.partition.mode": "nonstrict",
    }


def configure(
    spark: SparkSession,
    settings: Callable[[int], dict[str, str]] = recommended_settings,
) -> list[str]:
    """Apply any settings not already set on the session and return their names."""
    values = settings(spark.sparkContext.defaultParallelism)
    unset_names = [name for name in values if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, values[name])
    return unset_names


@contextmanager
def configured(
    spark: SparkSession,
    settings: Callable[[int], dict[str, str]] = recommended_settings,
) -> Iterator[None]:
    """Apply ``configure`` temporarily. Streams started in the context retain the settings.

    Settings are reference-counted across concurrent contexts and unset when the last one exits.
    """
    with _SETTING_REF_COUNTS_LOCK:
        applied = configure(spark, settings)
        requested = settings(spark.sparkContext.defaultParallelism)
        acquired = [
            name
            for name in requested
            if name in applied or (spark, name) in _SETTING_REF_COUNTS
        ]
        _SETTING_REF_COUNTS.update((spark, name) for name in acquired)
    try:
        yield
    finally:
        with _SETTING_REF_COUNTS_LOCK:
            for name in acquired:
                _SETTING_REF_COUNTS[spark, name] -= 1
                if not _SETTING_REF_COUNTS[spark, name]:
                    del _SETTING_REF_COUNTS[spark, name]
                    spark.conf.unset(name)


def get_secret_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key used by the built-in queries.

    If none is configured, log a warning and fall back to an insecure, hard-coded trial key.
    """
    key = spark.conf.get(SECRET_SETTING, None)
    if not key:
        _log.warning("%s is unset: do not release the result", SECRET_SETTING)
    return key or "trial key"
