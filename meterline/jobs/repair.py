"""Repair duplicate deliveries, rejected records, and duplicate or missing loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import clock, derived
from meterline.functions.aggregates import sums
from meterline.functions.validation import IS_ACCEPTED
from meterline.jobs.edits import (
    Transaction,
    delete_rows,
    iter_file_groups,
    recover_transactions,
    recover_and_read,
)
from meterline.layout import MANDATORY_FIELDS, VERSION_KEY
from meterline.operators.deliveries import file_loads
from meterline.operators.hot_keys import MAX_BROADCAST_KEYS
from meterline.operators.packing import expose_fields, unpack
from meterline.operators.placement import repartition_for_write
from meterline.operators.records import (
    accepted_for_storage,
    rejected_as_raw,
    typed_columns,
    typed_records,
)
from meterline.operators.subscribers import REGISTER_FIELDS, fill_from_register
from meterline.operators.versions import deduplicate_deliveries
from meterline.sinks.datasets import Dataset
from meterline.storage import Workspace, cached

# The only lineage columns on a stored row: the source file's base name and the load timestamp.
_FILE_LOAD_KEY = ["filename", "load_processing_timestamp"]
_ROW_LOCATION_KEY = ["stored_file", "stored_row"]


def load_deduplicated(
    raw: DataFrame, accepted: Dataset, load_time: datetime | None = None
) -> DataFrame:
    """Deduplicate and append accepted records, keeping each record's copy from its first file.

    Returns one row per distinct record, with its copy count and file count.
    """
    report_columns = [*VERSION_KEY, "debit_amount", "total_flux"]
    with cached(deduplicate_deliveries(raw.filter(IS_ACCEPTED))) as deduplicated:
        report = expose_fields(deduplicated, report_columns).selectExpr(
            *typed_columns(*report_columns),
            "copy_count",
            "file_count",
            "raw_filename AS first_file",
        )
        report = Workspace(raw.sparkSession).keep(report)
        accepted.append(typed_records(unpack(deduplicated), load_time))
    return report


def recover_rejects(
    rejected: Dataset,
    subscriptions: DataFrame,
    accepted: Dataset,
    load_time: datetime | None = None,
) -> DataFrame:
    """Backfill stored rejected records from the subscriber register and revalidate them.

    Records that now pass move from ``rejected`` to ``accepted`` in a single transaction, so each is
    stored exactly once across reruns and interruptions. The remaining records are unchanged.
    Returns the validation fields of every rejected record after ``fill_from_register``.
    """
    spark = subscriptions.sparkSession
    load_time = clock.resolve_datetime(load_time)
    recover_transactions(spark, accepted)
    row_index = F.col("_metadata.row_index").alias("stored_row")
    required_columns = ["filename", "cdr_id", "start_date", *MANDATORY_FIELDS]
    stored_rejects = recover_and_read(spark, rejected).select(
        "stored_file", row_index, *required_columns
    )
    revalidated = Workspace(spark).keep(
        fill_from_register(stored_rejects, subscriptions)
    )

    fill_struct = F.struct(*REGISTER_FIELDS).alias("fill")
    fill_values = revalidated.filter("now_accepted").select(
        *_ROW_LOCATION_KEY, fill_struct
    )
    for group in iter_file_groups(rejected, fill_values):
        records = group.rows()
        recovered_count = group.among(fill_values).count()
        joined = records.select("*", row_index).join(
            group.among(fill_values), _ROW_LOCATION_KEY, "left"
        )
        fill_columns = {field: F.col("fill")[field] for field in REGISTER_FIELDS}
        recovered = rejected_as_raw(
            joined.filter("fill IS NOT NULL").withColumns(fill_columns)
        )
        still_rejected = repartition_for_write(
            joined.filter("fill IS NULL"), rejected.layout.partition_by
        )
        txn = Transaction(spark)
        txn.add(accepted, accepted_for_storage(recovered, load_time), recovered_count)
        txn.add(rejected, still_rejected, records.count() - recovered_count)
        txn.commit(replacing=group)
    return revalidated.drop(*_ROW_LOCATION_KEY)


def repair_duplicate_loads(
    table: Dataset,
    manifest: DataFrame,
    raw: DataFrame,
    corrected_manifest: Dataset,
    load_time: datetime | None = None,
) -> DataFrame:
    """Repair an accepted dataset so that every source file is loaded exactly once.

    The manifest identifies duplicate and missing loads; ``raw`` contains the records of all files.
    Data files with rows from duplicate loads are rewritten without them, and missing source files
    are appended. Returns the before, removed, added and after row counts per event hour.
    The corrected manifest is written last, so an interrupted repair can safely be rerun.
    """
    spark = raw.sparkSession
    workspace = Workspace(spark)
    repair_plan = workspace.keep(_plan_file_repairs(manifest, raw, load_time))
    files_to_reload = repair_plan.filter("reload").selectExpr(
        "file_path AS raw_filename", "load_date", "load_count"
    )
    # Broadcast explicitly: Spark estimates size from the full file list and would shuffle every record.
    can_broadcast = files_to_reload.count() <= MAX_BROADCAST_KEYS
    records_to_reload = raw.join(
        F.broadcast(files_to_reload) if can_broadcast else files_to_reload,
        "raw_filename",
    )

    grouped_by_load = recover_and_read(spark, table).groupBy(
        "stored_file", "event_hour", *_FILE_LOAD_KEY
    )
    stored_counts = workspace.keep(grouped_by_load.count())
    delete_candidates = stored_counts.join(
        repair_plan.filter("load_count != 1"), "filename", "semi"
    )
    delete_counts = workspace.keep(
        delete_candidates.join(repair_plan.filter("NOT reload"), _FILE_LOAD_KEY, "anti")
    )
    incoming = records_to_reload.filter(IS_ACCEPTED).selectExpr(
        *typed_columns("event_hour"), "load_count"
    )
    incoming = workspace.keep(incoming.groupBy("event_hour", "load_count").count())

    load_key = F.struct(*_FILE_LOAD_KEY)
    to_delete = delete_counts.withColumns(
        {"row_key": load_key, "row_count": F.col("count")}
    )
    delete_rows(table, to_delete, load_key)
    if not incoming.isEmpty():
        table.append(accepted_for_storage(records_to_reload, "load_date"))
    entries = repair_plan.selectExpr("file_path AS filename", "load_date")
    corrected_manifest.append(
        entries.join(corrected_manifest.read(spark), "filename", "anti")
    )

    # Rows that were deleted and then reloaded count as neither removed nor added.
    changes = delete_counts.selectExpr(
        "event_hour", "count AS rows_removed", "0L AS rows_added"
    ).union(
        incoming.selectExpr(
            "event_hour",
            "if(load_count = 0, 0, -count)",
            "if(load_count = 0, count, 0)",
        )
    )
    metrics = (
        table.read(spark)
        .selectExpr("event_hour", "1L AS rows_after")
        .unionByName(
            stored_counts.withColumnRenamed("count", "rows_before"),
            allowMissingColumns=True,
        )
        .unionByName(changes, allowMissingColumns=True)
    )
    agg_exprs = sums("rows_before", "rows_removed", "rows_added", "rows_after")
    return workspace.keep(metrics.groupBy("event_hour").agg(*agg_exprs))


def _plan_file_repairs(
    manifest: DataFrame, raw: DataFrame, load_time: datetime | None
) -> DataFrame:
    """Return the load to retain for each file and whether the file must be reloaded.

    A file is reloaded if it was never loaded, or if its rows are indistinguishable from those
    of a duplicate load with the same base name and load timestamp.
    """
    load_key_exprs = [
        f"{derived.base_name('file_path')} AS filename",
        f"{derived.to_processing_timestamp('load_date')} AS load_processing_timestamp",
    ]
    loads = file_loads(manifest)
    load_history = manifest.withColumnRenamed("filename", "file_path").join(
        loads, "file_path"
    )
    duplicate_loads = (
        load_history.filter("load_date > first_load")
        .selectExpr(*load_key_exprs, "true AS mixed")
        .distinct()
    )
    source_files = raw.selectExpr("raw_filename AS file_path").distinct()
    files = loads.join(source_files, "file_path", "full").selectExpr(
        "file_path",
        "ifnull(load_count, 0) AS load_count",
        f"ifnull(first_load, {clock.timestamp_literal(load_time)}) AS load_date",
    )
    flagged = files.selectExpr("*", *load_key_exprs).join(
        duplicate_loads, _FILE_LOAD_KEY, "left"
    )
    return flagged.withColumn("reload", F.expr("load_count = 0 OR mixed IS NOT NULL"))
