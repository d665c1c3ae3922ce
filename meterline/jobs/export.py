"""Export each operator brand's records as numbered files in the feed format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.concurrency import run_concurrently
from meterline.functions.aggregates import total
from meterline.functions.text import join_fields
from meterline.functions.validation import IS_ACCEPTED
from meterline.layout import RAW
from meterline.operators.hot_keys import with_row_numbers
from meterline.operators.packing import PACKED_COLUMN, pack, unpack
from meterline.operators.records import typed_columns
from meterline.sinks.datasets import ParquetFolder
from meterline.sources.archive import restore_files
from meterline.storage import Folder, Workspace

LINES_PER_FILE = 1000

_OUTPUT_FILE_KEY = ["be_id", "file_no"]


def export_by_brand(
    raw_df: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Export the accepted records in ``raw_df`` to a new folder, preserving raw field values.

    Each brand is written to ``brand_ID/000001.add`` onwards, sorted by start time and line text.
    The format cannot represent fields containing double quotes or line breaks, so those records
    are quarantined in ``set_aside``. ``control``, a CSV of line counts and total charges per file,
    is written last and marks the export as complete. Returns each line with its position and its
    file's control totals.
    """
    spark = raw_df.sparkSession
    if Folder(spark, path).exists():
        raise FileExistsError(path)
    is_exportable = ~F.concat_ws("", PACKED_COLUMN).rlike('["\r\n]')
    typed_expr = f"struct({', '.join(typed_columns('be_id', 'start_date', 'debit_amount'))}) AS typed"
    packed_df = pack(raw_df.filter(IS_ACCEPTED), typed_expr)
    lines_df = packed_df.filter(is_exportable).select(
        "typed.*", join_fields(PACKED_COLUMN).alias("line")
    )
    numbered_df = with_row_numbers(
        lines_df, "be_id", ["start_date", "line"]
    ).selectExpr(
        "*",
        f"row_number div {lines_per_file} + 1 AS file_no",
        f"row_number % {lines_per_file} + 1 AS line_no",
    )
    numbered_df = numbered_df.withColumn(
        "file_path", F.format_string("brand_%d/%06d.add", *_OUTPUT_FILE_KEY)
    )
    file_totals_df = numbered_df.groupBy(*_OUTPUT_FILE_KEY, "file_path").agg(
        F.count("*").alias("file_records"), total("debit_amount").alias("file_debit")
    )
    quarantine_df = unpack(packed_df.filter(~is_exportable).hint("rebalance"))
    control_df, *_ = run_concurrently(
        spark,
        lambda: Workspace(spark).keep(file_totals_df),
        lambda: restore_files(numbered_df, path, in_ranges=True),
        lambda: ParquetFolder(f"{path}/set_aside", RAW).append(quarantine_df),
    )
    control_df.sort(_OUTPUT_FILE_KEY).write.csv(f"{path}/control", header=True)
    return numbered_df.join(control_df, _OUTPUT_FILE_KEY).select(
        *_OUTPUT_FILE_KEY, "line_no", "line", *control_df.columns[-2:]
    )
