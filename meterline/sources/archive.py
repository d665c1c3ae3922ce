"""An archive of landed files, stored as one row per line: ``file_path``, ``line_no``, ``line``."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterline.concurrency import parallel_for_each
from meterline.functions.text import is_input_file, is_record
from meterline.session import configured, whole_record_settings
from meterline.sources.landing import Landing, parse_lines
from meterline.storage import Folder, Workspace

_FILE_NAME_BATCH_SIZE = 1000


def record_lines(lines_df: DataFrame) -> DataFrame:
    """Keep only the lines that a load would read as records."""
    return lines_df.filter(is_input_file("file_path") & is_record("line"))


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse archived input files into raw records without restoring the files."""
    return parse_lines(lines_df.filter(is_input_file("file_path")))


def restore_files(lines_df: DataFrame, path: str, in_ranges: bool = False) -> Landing:
    """Restore archived files to a landing directory so that they can be reloaded.

    Executors write to a staging directory on the same file system, streaming each file through
    a sort that can spill to disk. A file is moved to its final path only once it is complete.

    Set ``in_ranges`` if the lines are already stored in ranges sorted by file. This skips the
    repartition, so only files that span task boundaries are shuffled.
    """
    spark = lines_df.sparkSession
    staging = Folder(spark, Workspace(spark).new_path("files"))
    path_hash = F.sha2("file_path", 256).alias("file")
    hashed_df = lines_df.select("*", path_hash)
    partitioned_df = hashed_df if in_ranges else hashed_df.repartition("file")
    sorted_df = partitioned_df.sortWithinPartitions("file", "line_no")
    writer = sorted_df.select("file", "line").write.options(
        maxRecordsPerFile=0, compression="none"
    )
    with configured(spark, whole_record_settings):
        writer.partitionBy("file").text(staging.path)

    landing, split_files = Folder(spark, path), []

    def move_to_landing(file_row: Row) -> None:
        part_files = staging.glob(f"file={file_row.file}/part-*")
        if in_ranges and len(part_files) > 1:
            split_files.append(file_row.file_path)
        else:
            (part_file,) = part_files
            landing.take_in(f"{staging.path}/{part_file}", file_row.file_path)

    files_df = lines_df.select("file_path").distinct().select(path_hash, "file_path")
    for file_rows in batched(files_df.toLocalIterator(), _FILE_NAME_BATCH_SIZE):
        parallel_for_each(move_to_landing, file_rows)
    if split_files:
        restore_files(lines_df.filter(F.col("file_path").isin(split_files)), path)
    return Landing(path)
