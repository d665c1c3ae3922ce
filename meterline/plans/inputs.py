"""Input readers and scratch workspaces shared by the queries."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meterline.layout import Layout
from meterline.operators.records import accepted_for_storage, accepted_records
from meterline.session import configured
from meterline.sinks.datasets import CatalogTable, Outputs, ParquetFolder
from meterline.sources.archive import restore_files
from meterline.sources.landing import Landing
from meterline.sources.tables import read_table
from meterline.storage import Workspace
from meterline.streaming.ingest import run_stream
from meterline.streaming.progress import ProgressLogger

# Use a fixed load timestamp so that query results are reproducible.
LOAD_TIME = datetime(2024, 3, 11, 3, 15, tzinfo=timezone.utc)
# Process backlogs in large batches; one file per batch suits a low arrival rate.
BACKLOG_FILES_PER_BATCH = 10_000


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw historical records."""
    return read_table(spark, data_dir, "cdr_records")


def read_accepted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_records(read_history(spark, data_dir), LOAD_TIME)


def read_history_for_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted historical records, prepared for appending to a dataset."""
    return accepted_for_storage(read_history(spark, data_dir), LOAD_TIME)


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of files that landed after the historical period."""
    return read_table(spark, data_dir, "cdr_lines")


class Sandbox:
    """An isolated ingestion workspace with its own landing zone, checkpoint and outputs."""

    def __init__(self, spark: SparkSession, lines: DataFrame | None = None):
        self.spark = spark
        self.workspace = Workspace(spark)
        self.landing = Landing(f"{self.workspace.path}/landing")
        self.checkpoint = f"{self.workspace.path}/checkpoint"
        self.outputs = Outputs.under(self.workspace.path)
        if lines is not None:
            self.land(lines)

    def land(self, lines: DataFrame) -> None:
        restore_files(lines, self.landing.path)

    def limit_for(self, batches: int) -> int:
        """Return the minimum files per batch to load all landed files within the batch count."""
        return max(1, math.ceil(self.landing.listing(self.spark).count() / batches))

    def run(
        self, files_per_batch: int = BACKLOG_FILES_PER_BATCH, **options
    ) -> ProgressLogger:
        """Run the streaming load until all landed files are processed; see ``run_stream``."""
        defaults = {
            "checkpoint": self.checkpoint,
            "accepted": self.outputs.accepted.path,
            "rejected": self.outputs.rejected.path,
            "manifest": self.outputs.manifest.path,
            "files_per_batch": files_per_batch,
            "load_time": LOAD_TIME,
            "until_idle": True,
        }
        return run_stream(self.spark, self.landing.path, **defaults | options)

    def folder(self, layout: Layout) -> ParquetFolder:
        """Return a new, empty Parquet dataset in the workspace."""
        return ParquetFolder(self.workspace.new_path("dataset"), layout)

    @contextmanager
    def table(
        self, layout: Layout, location: str | None = None
    ) -> Iterator[CatalogTable]:
        """Yield a catalog table that is dropped on exit; materialise results inside the context."""
        table = CatalogTable(f"meterline_{uuid.uuid4().hex}", layout)
        table.create(self.spark, location or self.workspace.new_path("table"))
        try:
            with configured(self.spark):
                yield table
        finally:
            self.spark.sql(f"DROP TABLE {table.name}")
