"""Quarantine raw records that a job cannot process."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline.operators.packing import PACKED_COLUMN, pack, unpack
from meterline.sinks.datasets import Dataset
from meterline.storage import Workspace


def append_missing_records(raw: DataFrame, side_output: Dataset) -> None:
    """Append records not stored by an earlier run, preserving duplicates within each source file."""
    records = Workspace(raw.sparkSession).keep(
        pack(raw).select("raw_filename", PACKED_COLUMN)
    )
    source_files = records.select("raw_filename").distinct()
    stored = pack(
        side_output.read(raw.sparkSession).join(source_files, "raw_filename", "semi")
    )
    side_output.append(
        unpack(records.exceptAll(stored.select(records.columns)).hint("rebalance"))
    )
