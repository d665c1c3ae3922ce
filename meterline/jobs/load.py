"""Load raw records into the accepted dataset, the rejected dataset and the manifest."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.concurrency import run_concurrently
from meterline.errors import RowCountMismatchError
from meterline.functions import clock
from meterline.functions.aggregates import sums
from meterline.operators.records import (
    STORAGE_TRANSFORMS,
    DEFAULT_ENRICHMENT,
    Enrichment,
    count_records_by_file,
    manifest_entries,
)
from meterline.sinks.datasets import Dataset, Outputs
from meterline.storage import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """File and row counts for one batch."""

    files: int
    input_rows: int
    accepted_rows: int
    rejected_rows: int
    unclassified_rows: int


def load_records(
    raw: DataFrame,
    outputs: Outputs,
    load_time: datetime | None = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
    on_loaded: Callable[[DataFrame], object] | None = None,
) -> LoadReport:
    """Append a batch of raw records to the outputs with a single load timestamp.

    The manifest is written last, and only after the accepted, rejected and unclassified row
    counts reconcile with the input, so every file it lists is fully loaded. ``on_loaded`` is then
    called with the batch's ``count_records_by_file`` result. An empty batch writes nothing.
    """
    load_time = clock.resolve_datetime(load_time)
    with cached(count_records_by_file(raw)) as counts_by_file:
        agg_exprs = sums(*(field.name for field in fields(LoadReport)))
        report = LoadReport(
            *counts_by_file.withColumn("files", F.lit(1)).agg(*agg_exprs).first()
        )
        if report.input_rows:
            _write_records(raw, outputs, load_time, enrichment, report)
            outputs.manifest.append(
                manifest_entries(counts_by_file, load_time).hint("rebalance")
            )
            if on_loaded:
                on_loaded(counts_by_file)
    log.info("Loaded %d files: %s", report.files, report)
    return report


def _write_records(
    raw: DataFrame,
    outputs: Outputs,
    load_time: datetime,
    enrichment: Enrichment,
    expected: LoadReport,
) -> None:
    def write_output(status: str, dataset: Dataset) -> tuple[str, int]:
        return status, dataset.append(
            STORAGE_TRANSFORMS[status](raw, load_time, enrichment)
        )

    write_tasks = (
        partial(write_output, *output) for output in outputs.by_verdict.items()
    )
    row_counts = {"unclassified": expected.unclassified_rows} | dict(
        run_concurrently(raw.sparkSession, *write_tasks)
    )
    if sum(row_counts.values()) != expected.input_rows:
        raise RowCountMismatchError(
            f"the rows {row_counts} do not add up to the input of {expected}"
        )
