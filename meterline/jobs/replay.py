"""Load records in idempotent batches that can be replayed after a crash."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import clock, derived
from meterline.functions.aggregates import sums
from meterline.jobs.load import LoadReport, load_records
from meterline.layout import TEXT, Layout
from meterline.operators.packing import PACKED_COLUMN, pack
from meterline.operators.records import (
    STORAGE_TRANSFORMS,
    DEFAULT_ENRICHMENT,
    Enrichment,
    manifest_entries,
)
from meterline.sinks.datasets import Dataset, Outputs, ParquetFolder, collect_partitions
from meterline.sources.landing import Landing
from meterline.storage import Folder, Workspace, cached, escape_glob

log = logging.getLogger(__name__)

# Maximum number of file paths a job holds in memory at a time.
FILES_PER_BATCH = 10_000

_PACKED_RAW = Layout({"raw_filename": TEXT, PACKED_COLUMN: f"array<{TEXT}>"})

# Called after a batch is loaded, with its ``count_records_by_file`` result and batch ID.
BatchHook = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class _ResumableDataset:
    """A dataset wrapper that appends only the rows missing from a partially written batch.

    ``has_stamp`` is a SQL predicate matching stored rows with the batch's load timestamp.
    ``lookalikes`` contains the matching rows that were written by earlier batches.
    """

    dataset: Dataset
    has_stamp: str
    lookalikes: DataFrame | None = None

    def append(self, df: DataFrame) -> int:
        layout = self.dataset.layout
        file_partition_key = F.struct("filename", *layout.partition_by).alias("place")

        def filter_by_keys(records: DataFrame, keys: DataFrame) -> DataFrame:
            return (
                records.select("*", file_partition_key)
                .join(keys, "place", "semi")
                .drop("place")
            )

        with cached(
            df.groupBy(file_partition_key).agg(F.count("*").alias("due"))
        ) as expected_by_key:
            partitions = collect_partitions(expected_by_key.select("place.*"), layout)
            self.dataset.recover(df.sparkSession, partitions)
            stored = self.dataset.read(df.sparkSession, partitions).filter(
                self.has_stamp
            )
            count_deltas = stored.select(file_partition_key, F.lit(1).alias("done"))
            if self.lookalikes is not None:
                count_deltas = count_deltas.union(
                    self.lookalikes.select(file_partition_key, F.lit(-1))
                )
            progress = expected_by_key.join(
                count_deltas.groupBy("place").agg(*sums("done")), "place", "left"
            )
            progress = Workspace(df.sparkSession).keep(progress.fillna(0, ["done"]))
        is_partial = F.expr("0 < done AND done < due")
        expected_count, written_count, partial_key_count = progress.agg(
            *sums("due", "done"), F.count_if(is_partial)
        ).first()
        if written_count == expected_count:
            return expected_count

        missing_rows = (
            filter_by_keys(df, progress.filter("done = 0")) if written_count else df
        )
        # A write is atomic unless it is interrupted during the commit itself.
        # Even then, full rows are compared only for partially written (file, partition) keys.
        if partial_key_count:
            partial_keys = progress.filter(is_partial)
            written_rows = filter_by_keys(stored, partial_keys)
            if self.lookalikes is not None:
                written_rows = written_rows.exceptAll(
                    filter_by_keys(self.lookalikes, partial_keys)
                )
            missing_rows = missing_rows.union(
                filter_by_keys(df, partial_keys).exceptAll(written_rows)
            )
        return written_count + self.dataset.append(missing_rows)


@dataclass(frozen=True)
class IdempotentLoader:
    """Load raw records by batch ID, so that replaying a batch creates no duplicates.

    Each batch's load timestamp is recorded in the ``journal`` directory before any data is written.
    If an entry already exists, the batch is a retry: it reuses that timestamp, finds the rows already
    stored with it in the target partitions, and appends the missing ones. Nothing is rolled back.

    With a fixed ``load_time``, rows from an earlier file with the same name can be mistaken for the
    current batch's rows. That file is reread from ``landing`` to distinguish them.
    """

    outputs: Outputs
    journal: str
    landing: Landing | None = None
    load_time: datetime | None = None
    enrichment: Enrichment = DEFAULT_ENRICHMENT
    after_batch: BatchHook | None = None

    def load(self, raw: DataFrame, batch_id: int = 0) -> LoadReport:
        def on_loaded(counts_by_file: DataFrame) -> None:
            if self.after_batch:
                self.after_batch(counts_by_file, batch_id)

        journal = Folder(raw.sparkSession, self.journal)
        if journal_entries := journal.glob(f"{batch_id}/*"):
            log.warning("Completing batch %d, which was begun before", batch_id)
            load_time = clock.from_micros(int(journal_entries[0].rpartition("/")[2]))
            outputs = self._completing(raw, load_time)
        else:
            load_time = clock.resolve_datetime(self.load_time)
            outputs = self.outputs
            journal.create(f"{batch_id}/{clock.to_micros(load_time)}")
        return load_records(raw, outputs, load_time, self.enrichment, on_loaded)

    def load_files(self, raw: DataFrame, batch_id: int) -> LoadReport:
        """Cache and ``load`` records from text files, so they are parsed once for all outputs."""
        with cached(pack(raw)) as records:
            return self.load(records, batch_id)

    def _completing(self, raw: DataFrame, load_time: datetime) -> Outputs:
        load_time_sql = clock.timestamp_literal(load_time)
        # Filter on the hour too, so Parquet statistics can skip files from other hours.
        load_time_predicate = (
            f"load_processing_hour = {clock.hour_key(load_time_sql)} "
            f"AND load_processing_timestamp = {derived.to_processing_timestamp(load_time_sql)}"
        )
        colliding_raw = self._read_again(self._namesakes(raw, load_time_sql))

        def make_resumable(status: str, dataset: Dataset) -> _ResumableDataset:
            if colliding_raw is None:
                return _ResumableDataset(dataset, load_time_predicate)
            colliding_rows = STORAGE_TRANSFORMS[status](
                colliding_raw, load_time, self.enrichment
            )
            return _ResumableDataset(dataset, load_time_predicate, colliding_rows)

        return Outputs(
            manifest=_ResumableDataset(
                self.outputs.manifest, f"load_date = {load_time_sql}"
            ),
            **{
                status: make_resumable(status, output)
                for status, output in self.outputs.by_verdict.items()
            },
        )

    def _namesakes(self, raw: DataFrame, load_time_sql: str) -> DataFrame:
        """Return files from earlier batches stored with the same load timestamp and file name.

        Collisions occur only when the load time is fixed and a name is reused in another directory.
        """
        batch_files = manifest_entries(raw).select("filename")
        earlier_files = self.outputs.manifest.read(raw.sparkSession).filter(
            f"load_date = {load_time_sql}"
        )
        earlier_files = earlier_files.join(batch_files, "filename", "anti")
        if self.enrichment.filename_source == "path":
            base_name = F.expr(derived.base_name("filename")).alias("name")
            earlier_files = earlier_files.select("filename", base_name).join(
                batch_files.select(base_name), "name", "semi"
            )
        return earlier_files.select("filename")

    def _read_again(self, files: DataFrame) -> DataFrame | None:
        """Stage the files' records in batches and return them, or None if there are no files."""
        spark, staging = files.sparkSession, None
        for paths in batched(
            (row.filename for row in files.toLocalIterator()), FILES_PER_BATCH
        ):
            if not self.landing:
                raise ValueError(
                    f"the batch's rows cannot be told from those of {paths[0]}"
                )
            staging = staging or ParquetFolder(
                Workspace(spark).new_path("namesakes"), _PACKED_RAW
            )
            staging.append(pack(self.landing.read_files(spark, paths)))
        return staging.read(spark) if staging else None


def load_new_files(
    spark: SparkSession,
    landing: Landing,
    outputs: Outputs,
    load_time: datetime | None = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
    files_per_batch: int = FILES_PER_BATCH,
    after_batch: BatchHook | None = None,
) -> list[LoadReport]:
    """Load landing zone files that are not yet in the manifest. No checkpoint is needed.

    Each batch's file list is journaled alongside the manifest before loading. After a crash, the
    next run first completes the interrupted batch instead of duplicating its rows.
    """
    journal = Folder(spark, f"{outputs.manifest.path}/_journal")
    loader = IdempotentLoader(
        outputs, journal.path, landing, load_time, enrichment, after_batch
    )

    def iter_pending_paths(files: DataFrame) -> Iterator[str]:
        loaded_files = outputs.manifest.read(spark).selectExpr("filename AS file_path")
        pending_files = files.join(loaded_files, "file_path", "anti").sort("file_path")
        return (row.file_path for row in pending_files.toLocalIterator())

    def load_batch(paths: Sequence[str], batch_id: int) -> list[LoadReport]:
        # Files with no records are never added to the manifest, so every run rediscovers them.
        raw = landing.read_files(spark, paths)
        if raw.isEmpty():
            return []
        if not journal.exists(f"files/{batch_id}"):
            journal.create(f"files/{batch_id}", "\n".join(paths))
        return [loader.load_files(raw, batch_id)]

    reports = []
    batch_id = max(journal.numbers("files/"), default=-1)
    if batch_id >= 0:
        last_batch_files = spark.read.text(
            f"{escape_glob(journal.path)}/files/{batch_id}"
        )
        reports += load_batch(
            list(iter_pending_paths(last_batch_files.toDF("file_path"))), batch_id
        )
    for paths in batched(iter_pending_paths(landing.listing(spark)), files_per_batch):
        batch_id += 1
        reports += load_batch(paths, batch_id)
    return reports
