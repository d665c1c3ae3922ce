"""Delete records covered by subscriber erasure requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.aggregates import sums
from meterline.jobs.edits import delete_rows, recover_and_read
from meterline.layout import PHONE_NUMBER_COL, TEXT, Layout
from meterline.operators.hot_keys import skew_safe_semi_join, null_safe_join
from meterline.operators.records import typed_columns
from meterline.operators.subscribers import timestamps_to_erase, requested_periods
from meterline.sinks.datasets import Dataset
from meterline.storage import Workspace


def erase_subscribers(dataset: Dataset, requests_df: DataFrame) -> DataFrame:
    """Delete the requested records from an accepted or rejected dataset by rewriting their files.

    The records are removed from the dataset, but the original files are archived (see
    ``get_archive_folder``). The owner must delete the archive to make the erasure permanent.
    Returns ``rows_erased`` and ``rows_left`` per event hour.
    """
    spark = requests_df.sparkSession
    workspace = Workspace(spark)
    row_key = _build_usage_struct(dataset.layout)
    keys_df = recover_and_read(spark, dataset).select(
        row_key.alias("row_key"), "stored_file"
    )

    # Scan only three columns to find matches; full rows are read only from matching files.
    periods_df = requested_periods(requests_df, "erase")
    matched_df = skew_safe_semi_join(
        keys_df.select("*", "row_key.*"), periods_df, PHONE_NUMBER_COL
    )
    candidates_df = workspace.keep(
        matched_df.groupBy(*matched_df.columns).agg(F.count("*").alias("row_count"))
    )
    timestamps_df = timestamps_to_erase(candidates_df, requests_df)
    deletes_df = workspace.keep(
        null_safe_join(
            candidates_df, timestamps_df, [PHONE_NUMBER_COL, "moment"], "semi"
        )
    )
    delete_rows(dataset, deletes_df, row_key)

    erased_df = deletes_df.selectExpr(
        "event_hour", "row_count AS rows_erased", "0L AS rows_left"
    )
    remaining_df = dataset.read(spark).select(row_key["event_hour"], F.lit(0), F.lit(1))
    report_df = (
        erased_df.union(remaining_df)
        .groupBy("event_hour")
        .agg(*sums("rows_erased", "rows_left"))
    )
    return workspace.keep(report_df)


def _build_usage_struct(layout: Layout) -> Column:
    """Build a typed (phone number, start time, event hour) struct for accepted or rejected rows."""
    col_names = [PHONE_NUMBER_COL, "start_date", "event_hour"]
    exprs = (
        typed_columns(*col_names)
        if layout.types[PHONE_NUMBER_COL] == TEXT
        else col_names
    )
    schema = f"struct<{PHONE_NUMBER_COL}: bigint, moment: timestamp, event_hour: int>"
    return F.expr(f"struct({', '.join(exprs)})").cast(schema)
