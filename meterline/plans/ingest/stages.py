"""Queries that exercise each ingestion source, sink and streaming feature in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.aggregates import sums
from meterline.jobs.load import load_records
from meterline.layout import ACCEPTED, FEED, LONG, RAW, REJECTED, Layout
from meterline.operators import records
from meterline.plans.ingest.queries import read_stored_rows
from meterline.plans.inputs import (
    BACKLOG_FILES_PER_BATCH,
    LOAD_TIME,
    Sandbox,
    read_archived_lines,
    read_history,
    read_history_for_storage,
)
from meterline.sinks.datasets import Dataset, Outputs
from meterline.sources.archive import parse_records


def raw_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files as 417 named string columns plus the source file path."""
    return _create_sandbox(spark, data_dir).landing.read(spark)


def file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file of each landed record."""
    return raw_schema_scan(spark, data_dir).select("cdr_id", "raw_filename")


def ragged_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landed record's non-null fields after padding or truncating it to 417 fields."""
    count_expr = (
        f"size(array_compact(array({', '.join(FEED.columns)}))) AS filled_fields"
    )
    return raw_schema_scan(spark, data_dir).selectExpr(
        "raw_filename", "cdr_id", count_expr, "filename"
    )


def glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that match the default glob pattern, with their sizes."""
    return (
        _create_sandbox(spark, data_dir)
        .landing.listing(spark)
        .select("file_path", "size_bytes")
    )


def stream_file_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw records from the landing zone to Parquet unchanged and read them back."""
    sandbox = _create_sandbox(spark, data_dir)
    raw_sink = sandbox.folder(RAW)
    writer = sandbox.landing.stream(spark, BACKLOG_FILES_PER_BATCH).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", sandbox.checkpoint
    )
    writer.start(raw_sink.path, format="parquet").awaitTermination()
    return raw_sink.read(spark)


def stream_rate_limit(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Count the files and records in each micro-batch under a files-per-batch limit."""
    sandbox = _create_sandbox(spark, data_dir)
    stats_layout = Layout(
        dict.fromkeys(("batch_id", "file_limit", "file_count", "record_count"), LONG)
    )
    batch_stats = sandbox.folder(stats_layout)
    file_limit = sandbox.limit_for(batches)

    def record_batch_stats(batch_df: DataFrame, batch_id: int) -> None:
        stats_exprs = (
            f"{batch_id}L",
            f"{file_limit}L",
            "count(DISTINCT raw_filename)",
            "count(*)",
        )
        batch_stats.append(
            batch_df.selectExpr(*stats_exprs).toDF(*stats_layout.columns)
        )

    writer = (
        sandbox.landing.stream(spark, file_limit).select("raw_filename").writeStream
    )
    writer = writer.foreachBatch(record_batch_stats).trigger(availableNow=True)
    writer.start(checkpointLocation=sandbox.checkpoint).awaitTermination()
    return batch_stats.read(spark)


def stream_micro_batch(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Count accepted rows per hourly partition after appending several micro-batches."""
    sandbox = _create_sandbox(spark, data_dir)
    sandbox.run(sandbox.limit_for(batches))
    return _row_counts(sandbox.outputs.accepted.read(spark), *ACCEPTED.partition_by)


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a single stream writes to each of its three outputs."""
    sandbox = _create_sandbox(spark, data_dir)
    sandbox.run()
    return _row_counts(read_stored_rows(spark, sandbox.outputs), "dataset")


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows for two runs that share a checkpoint; the second run reads none."""
    sandbox = _create_sandbox(spark, data_dir)

    def run_and_count(run_number: int) -> DataFrame:
        progress_df = sandbox.run().batches(spark)
        return progress_df.select(F.lit(run_number).alias("run"), *sums("input_rows"))

    return run_and_count(1).union(run_and_count(2))


def stream_progress(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Return each micro-batch's input row count, as reported to the progress listener."""
    sandbox = _create_sandbox(spark, data_dir)
    return sandbox.run(sandbox.limit_for(batches)).batches(spark)


def processed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for historical records: one row per file, with the load time."""
    return records.manifest_entries(read_history(spark, data_dir), LOAD_TIME)


def processed_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files in the manifest for historical records."""
    return processed_manifest(spark, data_dir).selectExpr("count(*) AS file_count")


def sink_accepted_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted history to Parquet, partitioned by month and hour, and read it back."""
    return _round_trip(
        Sandbox(spark).outputs.accepted, read_history_for_storage(spark, data_dir)
    )


def sink_rejected_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected history to Parquet, partitioned by load hour, and read it back."""
    rejected_df = records.rejected_for_storage(read_history(spark, data_dir), LOAD_TIME)
    return _round_trip(Sandbox(spark).outputs.rejected, rejected_df)


def sink_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest for historical records to its directory and read it back."""
    return _round_trip(
        Sandbox(spark).outputs.manifest, processed_manifest(spark, data_dir)
    )


def sink_accepted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the accepted history into a catalog table by column position and read it back."""
    return _round_trip_table(ACCEPTED, read_history_for_storage(spark, data_dir))


def sink_rejected_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the rejected history into a catalog table by column position and read it back."""
    rejected_df = records.rejected_for_storage(read_history(spark, data_dir), LOAD_TIME)
    return _round_trip_table(REJECTED, rejected_df)


def sink_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per output after routing the same records to Parquet and table sinks."""
    sandbox = Sandbox(spark)
    raw_df = parse_records(read_archived_lines(spark, data_dir))
    new_path = sandbox.workspace.new_path

    def load_and_read(sink: str, accepted: str, rejected: str) -> DataFrame:
        outputs = Outputs.route(accepted, rejected, new_path("manifest"), sink)
        load_records(raw_df, outputs, LOAD_TIME)
        return read_stored_rows(spark, outputs).withColumn("sink", F.lit(sink))

    parquet_df = load_and_read("parquet", new_path("accepted"), new_path("rejected"))
    with sandbox.table(ACCEPTED) as accepted, sandbox.table(REJECTED) as rejected:
        table_df = load_and_read("table", accepted.name, rejected.name)
        return sandbox.workspace.keep(
            _row_counts(parquet_df.union(table_df), "sink", "dataset")
        )


def _create_sandbox(spark: SparkSession, data_dir: str) -> Sandbox:
    return Sandbox(spark, read_archived_lines(spark, data_dir))


def _row_counts(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys).agg(F.count("*").alias("row_count"))


def _round_trip(dataset: Dataset, df: DataFrame) -> DataFrame:
    dataset.append(df)
    return dataset.read(df.sparkSession)


def _round_trip_table(layout: Layout, df: DataFrame) -> DataFrame:
    sandbox = Sandbox(df.sparkSession)
    table_folder = sandbox.folder(layout)
    with sandbox.table(layout, table_folder.path) as table:
        table.append(df)
    return table_folder.read(df.sparkSession)
