"""Streaming ingestion of landed files into accepted records, rejected records and a manifest."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline.jobs.replay import BatchHook, IdempotentLoader
from meterline.operators.packing import pack
from meterline.operators.records import DEFAULT_ENRICHMENT, Enrichment
from meterline.session import configured
from meterline.sinks.datasets import Outputs
from meterline.sources.landing import DEFAULT_PATTERN, Landing
from meterline.streaming.progress import (
    ProgressLogger,
    observe_input_rows,
    logging_progress,
)


def start_load(
    spark: SparkSession,
    landing: Landing,
    outputs: Outputs,
    checkpoint: str,
    files_per_batch: int = 1,
    *,
    load_time: datetime | None = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
    until_idle: bool = False,
    after_batch: BatchHook | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start exactly-once ingestion of landed files and return the running query.

    ``load_time`` defaults to the start time of each micro-batch. With ``until_idle`` the query
    terminates once the currently available files are loaded; otherwise it runs until stopped.
    ``after_batch`` is called with the per-file counts and the ID of each loaded batch, and is
    called again if the batch is replayed.
    """
    journal_path = f"{checkpoint}/load_times"
    loader = IdempotentLoader(
        outputs, journal_path, landing, load_time, enrichment, after_batch
    )
    records = observe_input_rows(pack(landing.stream(spark, files_per_batch)))
    writer = records.writeStream.foreachBatch(loader.load_files)
    if until_idle:
        writer = writer.trigger(availableNow=True)
    with configured(spark):
        return writer.start(queryName=name, checkpointLocation=checkpoint)


def run_stream(
    spark: SparkSession,
    input_path: str = "input",
    pattern: str = DEFAULT_PATTERN,
    checkpoint: str = "chk-point-dir",
    accepted: str = "output",
    rejected: str = "outputErr",
    manifest: str = "processed",
    files_per_batch: int = 1,
    *,
    sink: str = "parquet",
    unclassified: str | None = None,
    load_time: datetime | None = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
    until_idle: bool = False,
    after_batch: BatchHook | None = None,
) -> ProgressLogger:
    """Run the ingestion query with progress logging, and block until it terminates.

    ``accepted``, ``rejected`` and the optional ``unclassified`` are directories, or the names of
    existing catalog tables when ``sink="table"``. See ``start_load`` for the other parameters.
    """
    with configured(spark), logging_progress(
        spark, f"load-{uuid.uuid4().hex}"
    ) as progress:
        query = start_load(
            spark,
            Landing(input_path, pattern),
            Outputs.route(accepted, rejected, manifest, sink, unclassified),
            checkpoint,
            files_per_batch,
            load_time=load_time,
            enrichment=enrichment,
            until_idle=until_idle,
            after_batch=after_batch,
            name=progress.name,
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return progress
