"""End-to-end runs of the ingestion pipeline in each execution mode."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import layout
from meterline.functions import clock
from meterline.functions.casts import format_feed_value
from meterline.functions.derived import base_name
from meterline.functions.validation import VALIDATION_STATUSES
from meterline.jobs.load import load_records
from meterline.jobs.replay import load_new_files
from meterline.layout import ACCEPTED, FEED, LONG, REJECTED, TEXT, Layout
from meterline.plans.inputs import LOAD_TIME, Sandbox, read_archived_lines, read_history
from meterline.sinks.datasets import Dataset, Outputs
from meterline.sources.tables import read_table
from meterline.streaming.ingest import start_load

FIRST_RUN_TIME = datetime(2024, 3, 9, 12, tzinfo=timezone.utc)

# Field 417 is replaced by the name of the delivered file, which is stored in a separate column.
_STORED_FIELDS = FEED.columns[:-1]


def raw_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw landing zone records with their source files, before casting or validation."""
    raw_df = Sandbox(spark, read_archived_lines(spark, data_dir)).landing.read(spark)
    fields_expr = f"array({', '.join(FEED.columns)}) AS raw_fields"
    return raw_df.selectExpr("cdr_id", fields_expr, "filename", "raw_filename")


def ingest_stream_to_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed files and return the accepted records with fields packed into arrays."""
    return _pack_accepted_columns(
        _run_sandbox_stream(spark, data_dir).accepted.read(spark)
    )


def ingest_stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed files and return the rejected records with raw fields in an array."""
    return _pack_rejected_columns(
        _run_sandbox_stream(spark, data_dir).rejected.read(spark)
    )


def ingest_stream_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional fourth output: raw records that are neither accepted nor rejected."""
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))
    unclassified = sandbox.folder(REJECTED)
    sandbox.run(unclassified=unclassified.path)
    return _pack_rejected_columns(unclassified.read(spark))


def ingest_stream_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed files and return the manifest of loaded files and their load times."""
    return _run_sandbox_stream(spark, data_dir).manifest.read(spark)


def ingest_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history in one batch and return the accepted records with fields in arrays."""
    outputs = Sandbox(spark).outputs
    load_records(read_history(spark, data_dir), outputs, LOAD_TIME)
    return _pack_accepted_columns(outputs.accepted.read(spark))


def ingest_stream_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the accepted and rejected catalog tables and return their rows.

    Selects the columns whose position differs between the feed and the tables.
    """
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))

    def project_table(
        table: Dataset, label: str, imei_column: str, *extra_columns: str
    ) -> DataFrame:
        return table.read(spark).selectExpr(
            f"'{label}' AS dataset",
            "filename",
            *(
                f"string({name}) AS {name}"
                for name in ("cdr_id", "be_id", "debit_amount")
            ),
            f"{imei_column} AS imei_text",
            "fu_bonus_offer_id",
            "filler",
            *extra_columns,
        )

    with sandbox.table(ACCEPTED) as accepted, sandbox.table(REJECTED) as rejected:
        sandbox.run(sink="table", accepted=accepted.name, rejected=rejected.name)
        return sandbox.workspace.keep(
            _union_by_name(
                project_table(accepted, "accepted", "imei_str", *ACCEPTED.partition_by),
                project_table(
                    rejected, "rejected", "imei", "error_type", *REJECTED.partition_by
                ),
            )
        )


def ingest_restart_from_checkpoint(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Count rows per file name and load hour after three runs that share a checkpoint.

    The first run loads files modified before ``first_run``, the second loads the remaining
    files, and the third finds no new input.
    """
    lines = read_archived_lines(spark, data_dir)
    landing_files = read_table(spark, data_dir, "landing_files")
    initial_files = landing_files.filter(
        f"modified_at < {clock.timestamp_literal(first_run)}"
    )
    sandbox = Sandbox(spark, lines.join(initial_files, "file_path", "semi"))
    sandbox.run(load_time=first_run)
    sandbox.land(lines.join(initial_files, "file_path", "anti"))
    sandbox.run()
    sandbox.run()
    count_exprs = (
        F.count_if(F.col("dataset") == dataset).alias(f"{dataset}_rows")
        for dataset in ("accepted", "rejected", "manifest")
    )
    return (
        read_stored_rows(spark, sandbox.outputs)
        .groupBy("filename", "load_hour")
        .agg(*count_exprs)
    )


@dataclass
class _FailingDataset:
    """Dataset wrapper that fails after a set number of writes, for testing recovery."""

    dataset: Dataset
    writes_left: int

    def append(self, df: DataFrame) -> int:
        self.writes_left -= 1
        if self.writes_left < 0:
            raise OSError("rehearsed outage")
        return self.dataset.append(df)


def ingest_replay_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per dataset, file name and hour after a simulated crash and restart.

    The last micro-batch fails between writing its accepted and rejected rows. After recovery,
    the result matches that of a run without the failure.
    """
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))
    file_count = sandbox.landing.listing(spark).count()
    file_limit = max(1, math.ceil(file_count / 2))
    failing_sink = _FailingDataset(
        sandbox.outputs.rejected, writes_left=1 if file_count > file_limit else 0
    )
    failing_outputs = replace(sandbox.outputs, rejected=failing_sink)
    try:
        start_load(
            spark,
            sandbox.landing,
            failing_outputs,
            sandbox.checkpoint,
            file_limit,
            load_time=LOAD_TIME,
            until_idle=True,
        ).awaitTermination()
    except StreamingQueryException:
        if failing_sink.writes_left >= 0:
            raise
    sandbox.run(file_limit)
    grouped = read_stored_rows(spark, sandbox.outputs).groupBy(
        "dataset", "filename", "event_hour"
    )
    return grouped.agg(F.count("*").alias("row_count"))


def ingest_rate_limited_progress(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Return each file's batch ID and the batch's reported input rows after a rate-limited load."""
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))
    stats_layout = Layout({"file_path": TEXT, "record_count": LONG, "batch_id": LONG})
    file_stats = sandbox.folder(stats_layout)

    def record_file_stats(counts_df: DataFrame, batch_id: int) -> None:
        stats_df = counts_df.selectExpr("raw_filename", "input_rows", f"{batch_id}L")
        file_stats.append(stats_df.toDF(*stats_layout.columns))

    progress = sandbox.run(sandbox.limit_for(batches), after_batch=record_file_stats)
    joined_df = file_stats.read(spark).join(progress.batches(spark), "batch_id", "left")
    return joined_df.selectExpr(*stats_layout.columns, "input_rows AS batch_input_rows")


def ingest_unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files missing from the manifest, without a checkpoint, and return their row counts."""
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))
    manifest = sandbox.outputs.manifest
    manifest.append(read_table(spark, data_dir, "processed_files"))
    count_columns = {f"{status}_rows": LONG for status in VALIDATION_STATUSES}
    file_stats = sandbox.folder(Layout({"raw_filename": TEXT} | count_columns))

    def record_file_stats(counts_df: DataFrame, _batch_id: int) -> None:
        file_stats.append(counts_df)

    load_new_files(
        spark,
        sandbox.landing,
        sandbox.outputs,
        LOAD_TIME,
        after_batch=record_file_stats,
    )
    loaded_files = file_stats.read(spark).join(
        manifest.read(spark), F.expr("raw_filename = filename")
    )
    return loaded_files.selectExpr("filename AS file_path", *count_columns, "load_date")


def read_stored_rows(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Return the dataset, file name, load hour and event hour of every row in the three outputs."""
    lineage_exprs = ("filename", "load_processing_hour AS load_hour")
    return _union_by_name(
        outputs.accepted.read(spark).selectExpr(
            "'accepted' AS dataset", *lineage_exprs, "event_hour"
        ),
        outputs.rejected.read(spark).selectExpr(
            "'rejected' AS dataset", *lineage_exprs
        ),
        outputs.manifest.read(spark).selectExpr(
            "'manifest' AS dataset",
            f"{base_name('filename')} AS filename",
            f"{clock.hour_key('load_date')} AS load_hour",
        ),
    )


def _run_sandbox_stream(spark: SparkSession, data_dir: str) -> Outputs:
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))
    sandbox.run()
    return sandbox.outputs


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _pack_rejected_columns(rejected: DataFrame) -> DataFrame:
    fields_expr = f"array({', '.join(_STORED_FIELDS)}) AS raw_fields"
    return rejected.selectExpr(
        "cdr_id",
        fields_expr,
        "filename",
        *layout.LOAD_AUDIT_COLUMNS,
        "error_type",
        "load_error_date",
    )


def _pack_accepted_columns(accepted: DataFrame) -> DataFrame:
    def build_array_expr(names: Iterable[str]) -> str:
        return f"array({', '.join(format_feed_value(name, ACCEPTED.types[name]) for name in names)})"

    return accepted.selectExpr(
        "cdr_id",
        f"{build_array_expr(_STORED_FIELDS)} AS typed_fields",
        f"{build_array_expr(layout.SESSION_PARTS)} AS session_parts",
        f"{build_array_expr(layout.AREA_PARTS | layout.CELL_PARTS)} AS cell_parts",
        *layout.RADIO_PARTS,
        "filename",
        *layout.LOAD_AUDIT_COLUMNS,
        "imei_str",
        *ACCEPTED.partition_by,
    )
