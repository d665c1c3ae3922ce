"""Upsert into a table of current records, where a re-rated version replaces the previous one."""

from __future__ import annotations

from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.concurrency import run_concurrently
from meterline.errors import RowCountMismatchError
from meterline.functions.casts import cast_field
from meterline.functions.validation import IS_ACCEPTED
from meterline.jobs.edits import delete_rows, recover_and_read
from meterline.jobs.side_output import append_missing_records
from meterline.layout import (
    D20,
    LOCAL_START_COL,
    MANDATORY_FIELDS,
    RECORD_KEY,
    TEXT,
    Layout,
)
from meterline.operators.packing import expose_fields, pack, unpack
from meterline.operators.records import typed_columns, typed_records
from meterline.operators.versions import HAS_KEY, VERSION_ORDER, latest_raw_records
from meterline.sinks.datasets import Dataset, ParquetFolder
from meterline.sources.landing import FILE_LISTING_LAYOUT, Landing
from meterline.storage import Workspace

_VERSION_SORT_COLUMNS = (*VERSION_ORDER, "event_hour", "billing_month")
_MERGE_KEY_EXPR = f"struct({', '.join(RECORD_KEY)})"
_VERSION_EXPR = f"struct({', '.join(_VERSION_SORT_COLUMNS)})"
_MERGE_ACTIONS_LAYOUT = Layout(dict.fromkeys(RECORD_KEY, D20) | {"merge_action": TEXT})


def upsert_records(
    raw: DataFrame,
    table: Dataset,
    set_aside: Dataset,
    load_time: datetime | None = None,
) -> DataFrame:
    """Upsert the accepted records in ``raw`` into a table with one row per record key.

    A stored row is replaced only by a strictly higher version, so the upsert is idempotent.
    Changes are detected using only the key and version columns. New rows are appended first,
    then files containing superseded rows are rewritten without them. If the job is interrupted
    between these steps, rerun it to complete the upsert.

    Records with an incomplete key are quarantined in ``set_aside``, a dataset of raw records.
    Returns the ``merge_action`` of every inserted or updated record.
    """
    required_columns = [*MANDATORY_FIELDS, *RECORD_KEY, *VERSION_ORDER, LOCAL_START_COL]
    valid = expose_fields(raw, required_columns).filter(IS_ACCEPTED)
    null_key_records = valid.filter(
        " OR ".join(f"{cast_field(name)} IS NULL" for name in RECORD_KEY)
    )
    actions, _ = run_concurrently(
        raw.sparkSession,
        lambda: _merge(valid, table, load_time),
        lambda: append_missing_records(null_key_records, set_aside),
    )
    return actions


def upsert_files(
    spark: SparkSession,
    landing: Landing,
    table: Dataset,
    set_aside: Dataset,
    load_time: datetime | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Run ``upsert_records`` on landing zone files added or modified since the last upsert.

    Merged files are tracked in a hidden directory under the table.
    """
    workspace = Workspace(spark)
    merged_files = ParquetFolder(
        f"{table.folder(spark).path}/_merged/files", FILE_LISTING_LAYOUT
    )
    pending_files = workspace.keep(
        landing.listing(spark).subtract(merged_files.read(spark))
    )
    actions = ParquetFolder(workspace.new_path("actions"), _MERGE_ACTIONS_LAYOUT)
    paths = (row.file_path for row in pending_files.sort("file_path").toLocalIterator())
    for batch_paths in batched(paths, files_per_batch):
        # Parsed records are several times the size of their text, too large to be worth caching.
        raw = pack(landing.read_files(spark, batch_paths))
        actions.append(upsert_records(raw, table, set_aside, load_time))
        merged_files.append(
            pending_files.filter(
                F.col("file_path").between(batch_paths[0], batch_paths[-1])
            )
        )
    # A record inserted by one batch and updated by a later one is reported as inserted.
    first_action = F.min("merge_action").alias("merge_action")
    return actions.read(spark).groupBy(*RECORD_KEY).agg(first_action)


def _merge(valid: DataFrame, table: Dataset, load_time: datetime | None) -> DataFrame:
    workspace = Workspace(valid.sparkSession)
    projected = workspace.keep(
        valid.selectExpr(*typed_columns(*RECORD_KEY, *_VERSION_SORT_COLUMNS))
    )
    source_versions = projected.filter(HAS_KEY).selectExpr(
        f"{_MERGE_KEY_EXPR} AS record_key", f"{_VERSION_EXPR} AS offered"
    )
    latest_source_versions = source_versions.groupBy("record_key").agg(
        F.max("offered").alias("offered")
    )
    target = recover_and_read(valid.sparkSession, table)
    target_versions = target.selectExpr(
        f"{_MERGE_KEY_EXPR} AS record_key", f"{_VERSION_EXPR} AS stored", "stored_file"
    )
    # An interrupted merge can leave two versions of a record, so compare each stored row separately.
    joined_versions = workspace.keep(
        latest_source_versions.join(target_versions, "record_key", "left")
    )
    versions_to_upsert = workspace.keep(
        joined_versions.groupBy("record_key", "offered")
        .agg(
            F.count("stored").alias("rows"),
            F.expr("count_if(stored >= offered) AS unbeaten"),
        )
        .filter("unbeaten = 0")
    )

    if expected_count := versions_to_upsert.count():
        rank_expr = f"struct({', '.join(typed_columns(*_VERSION_SORT_COLUMNS))})"
        to_insert = latest_raw_records(
            valid, rank_expr, source_versions, versions_to_upsert
        )
        written_count = table.append(typed_records(unpack(to_insert), load_time))
        if written_count != expected_count:
            raise RowCountMismatchError(
                f"merged {written_count} records, not {expected_count}: has the input changed?"
            )

    to_delete = joined_versions.filter("stored < offered").selectExpr(
        "stored_file", "struct(record_key, stored) AS row_key", "1L AS row_count"
    )
    delete_rows(
        table,
        to_delete,
        F.expr(f"struct({_MERGE_KEY_EXPR} AS record_key, {_VERSION_EXPR} AS stored)"),
    )
    action_expr = "if(rows = 0, 'inserted', 'updated') AS merge_action"
    return versions_to_upsert.selectExpr("record_key.*", action_expr)
