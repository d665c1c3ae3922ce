"""Queries that load data into a scratch workspace and run a maintenance job on it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.concurrency import run_concurrently
from meterline.functions.aggregates import totals
from meterline.jobs import compaction, erasure, reload, repair, retention, upsert
from meterline.jobs.edits import recover_and_read
from meterline.layout import ACCEPTED, RAW, RECORD_KEY
from meterline.operators.hot_keys import null_safe_join
from meterline.operators.records import (
    STORAGE_TRANSFORMS,
    FieldCorrection,
    Enrichment,
    rejected_for_storage,
)
from meterline.operators.subscribers import REGISTER_FIELDS
from meterline.operators.versions import VERSION_ORDER
from meterline.plans.inputs import (
    LOAD_TIME,
    Sandbox,
    read_archived_lines,
    read_history,
    read_history_for_storage,
)
from meterline.sources.tables import read_table

# Gateways have started sending time zone offsets in hours (e.g. UTC-06); the feed uses minutes.
TIMEZONE_HOURS_CORRECTION = FieldCorrection(
    "timezone_of_sgsn",
    applies=r"timezone_of_sgsn RLIKE r'\AUTC[+-][0-9]{2}\z'",
    value="60 * try_cast(substr(timezone_of_sgsn, 4) AS int)",
)
RELOAD_TIME = datetime(2024, 3, 12, 9, tzinfo=timezone.utc)


def repeated_delivery_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the history, returning each retained record with its copy count."""
    accepted = Sandbox(spark).outputs.accepted
    return repair.load_deduplicated(read_history(spark, data_dir), accepted, LOAD_TIME)


def reject_repair_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected records from subscription data and report which now pass validation."""
    outputs = Sandbox(spark).outputs
    full_path_options = Enrichment(filename_source="whole-path")
    outputs.rejected.append(
        rejected_for_storage(
            read_history(spark, data_dir), LOAD_TIME, full_path_options
        )
    )
    subscriptions = read_table(spark, data_dir, "subscriptions")
    repaired_df = repair.recover_rejects(
        outputs.rejected, subscriptions, outputs.accepted, LOAD_TIME
    )
    return repaired_df.selectExpr(
        "filename AS raw_filename",
        "cdr_id",
        "subscription_id",
        *REGISTER_FIELDS,
        "now_accepted",
    )


def rerated_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed files into the history and return current records with their merge actions."""
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))
    target = sandbox.outputs.accepted
    quarantine = sandbox.folder(RAW)
    upsert.upsert_records(read_history(spark, data_dir), target, quarantine, LOAD_TIME)
    merge_actions = upsert.upsert_files(
        spark, sandbox.landing, target, quarantine, LOAD_TIME
    )
    current_df = target.read(spark).select(*RECORD_KEY, *VERSION_ORDER, "event_hour")
    return current_df.join(merge_actions, list(RECORD_KEY), "left").fillna(
        "kept", ["merge_action"]
    )


def accepted_compaction(
    spark: SparkSession,
    data_dir: str,
    batches: int = 3,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact hourly partitions after a multi-batch load and report their row and file counts."""
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))
    sandbox.run(sandbox.limit_for(batches))
    accepted = sandbox.outputs.accepted
    partition_keys = ACCEPTED.partition_by
    compaction_report = compaction.compact(spark, accepted, target_bytes)
    partitions = recover_and_read(spark, accepted).groupBy(*partition_keys)
    stats_after = partitions.agg(
        F.count("*").alias("record_count"),
        *totals("total_flux", "debit_amount"),
        F.count_distinct("stored_file").alias("files_after"),
    )
    stats_before = compaction_report.selectExpr(
        *partition_keys, "files AS files_before"
    )
    columns = [*stats_after.columns[:-1], "files_before", "files_after"]
    return null_safe_join(stats_after, stats_before, partition_keys).select(*columns)


def retention_rollup(
    spark: SparkSession, data_dir: str, first_kept_month: int = 202403
) -> DataFrame:
    """Return daily usage per phone number after replacing expired months with a summary."""
    sandbox = Sandbox(spark)
    accepted = sandbox.outputs.accepted
    summary = retention.UsageSummary(sandbox.workspace.new_path("summary"))
    accepted.append(read_history_for_storage(spark, data_dir))
    expired_df = retention.expire_months(spark, accepted, summary, first_kept_month)
    detail_df = retention.aggregate_daily_usage(accepted.read(spark)).withColumn(
        "held_as", F.lit("detail")
    )
    daily_usage = detail_df.unionByName(
        expired_df.withColumn("held_as", F.lit("summary"))
    )
    metric_columns = ("record_count", "total_flux", "debit_amount")
    return daily_usage.select(
        "local_day", "calling_party_number", "held_as", *metric_columns
    )


def subscriber_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all erasure requests to both datasets and count erased and remaining rows per hour."""
    outputs = Sandbox(spark).outputs
    raw_df = read_history(spark, data_dir)
    requests = read_table(spark, data_dir, "subscriber_requests")

    def load_and_erase(status: str) -> DataFrame:
        dataset = outputs.by_verdict[status]
        dataset.append(STORAGE_TRANSFORMS[status](raw_df, LOAD_TIME))
        report = erasure.erase_subscribers(dataset, requests)
        return report.select(F.lit(status).alias("dataset"), "*")

    accepted, rejected = run_concurrently(
        spark, lambda: load_and_erase("accepted"), lambda: load_and_erase("rejected")
    )
    return accepted.union(rejected)


def reload_after_rule_change(
    spark: SparkSession,
    data_dir: str,
    correction: FieldCorrection = TIMEZONE_HOURS_CORRECTION,
) -> DataFrame:
    """Reload files needing a correction; aggregate by file, event hour, value and load hour."""
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))
    raw_df = sandbox.landing.read(spark)
    accepted = sandbox.outputs.accepted
    accepted.append(STORAGE_TRANSFORMS["accepted"](raw_df, LOAD_TIME))
    reload.reload_corrected(raw_df, accepted, correction, RELOAD_TIME)
    group_keys = ("filename", "event_hour", correction.field, "load_processing_hour")
    grouped = accepted.read(spark).groupBy(*group_keys)
    return grouped.agg(F.count("*").alias("record_count"), *totals("debit_amount"))
