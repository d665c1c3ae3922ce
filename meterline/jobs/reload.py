"""Reprocess loaded files after a field's parsing rule has been corrected."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.validation import IS_ACCEPTED
from meterline.jobs.edits import Transaction, delete_rows, recover_and_read
from meterline.operators.hot_keys import skew_safe_semi_join
from meterline.operators.records import (
    FILENAME_SOURCES,
    DEFAULT_ENRICHMENT,
    FieldCorrection,
    Enrichment,
    accepted_for_storage,
)
from meterline.sinks.datasets import Dataset
from meterline.storage import Workspace


def reload_corrected(
    raw: DataFrame,
    accepted: Dataset,
    correction: FieldCorrection,
    load_time: datetime | None = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Replace the stored rows of each source file with an accepted record that needs the correction.

    ``raw`` contains the loaded files' records, and ``enrichment`` must match the original load.
    Stored rows identify their source only by ``filename``, so files that share one are reloaded
    together. New rows are staged before old rows are deleted, and unaffected data files are left
    untouched. Rerun the job to complete an interrupted run. Returns the affected ``filename`` values.
    """
    spark = raw.sparkSession
    workspace = Workspace(raw.sparkSession)
    filename_col = F.expr(FILENAME_SOURCES[enrichment.filename_source])
    valid = raw.filter(IS_ACCEPTED).withColumn(
        "row_key", F.struct(filename_col.alias("filename"))
    )
    affected_files = workspace.keep(
        valid.filter(correction.applies).select("row_key").distinct()
    )

    file_key = F.struct("filename")
    grouped_by_file = recover_and_read(spark, accepted).groupBy(
        "stored_file", file_key.alias("row_key")
    )
    row_counts = grouped_by_file.agg(F.count("*").alias("row_count"))
    to_delete = workspace.keep(row_counts.join(affected_files, "row_key", "semi"))

    corrected_enrichment = replace(
        enrichment, corrections=(*enrichment.corrections, correction)
    )
    to_insert = accepted_for_storage(
        skew_safe_semi_join(valid, affected_files, "row_key"),
        load_time,
        corrected_enrichment,
    )
    txn = Transaction(spark)
    txn.add(accepted, to_insert)
    delete_rows(accepted, to_delete, file_key)
    txn.commit()
    return affected_files.select("row_key.filename")
