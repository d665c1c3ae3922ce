"""Readers for the data directory's tables, each a file or directory named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.layout import MANIFEST, RAW
from meterline.sources.landing import NO_FILE_AGE_LIMIT
from meterline.storage import escape_glob

# Every micro-batch has fixed overhead regardless of size: tasks, reports and stored-data lookups.
_BATCH_BYTES_PER_CORE = 128 * 2**20

SCHEMAS = {
    # Raw records from previous loads.
    "cdr_records": RAW.ddl,
    # The archive of newly landed files.
    "cdr_lines": "file_path string, line_no bigint, line string",
    # A listing of the landing directory.
    "landing_files": "file_path string, modified_at timestamp, size_bytes bigint",
    # The manifest of earlier loads.
    "processed_files": MANIFEST.ddl,
    # The subscriber register: one row per SIM and validity period.
    "subscriptions": (
        "subscription_id bigint, calling_party_number string, calling_party_imsi string, "
        "main_offering_id string, be_id string, valid_from timestamp, valid_to timestamp"
    ),
    # Requests to itemise or erase a subscriber number's usage.
    "subscriber_requests": (
        "request_id bigint, request_kind string, calling_party_number string, "
        "period_start timestamp, period_end timestamp"
    ),
    # The operator's base stations.
    "radio_sites": "enodeb string, region_name string, site_kind string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's files. By default, a micro-batch is sized for one task per core."""
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        cores = spark.sparkContext.defaultParallelism
        rate_limit = {"maxBytesPerTrigger": cores * _BATCH_BYTES_PER_CORE}
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **rate_limit, **NO_FILE_AGE_LIMIT
    )
    # The file source accepts a single file only through a glob pattern, hence the braces.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
