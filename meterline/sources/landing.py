"""Batch and streaming readers for pipe-delimited charging files in the landing directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.text import is_record, split_fields
from meterline.layout import FEED, LONG, RAW, TEXT, TIME, Layout
from meterline.operators.packing import PACKED_COLUMN, unpack
from meterline.storage import Folder, escape_glob, empty_dataframe

DEFAULT_PATTERN = "/*/*.add"
FILE_LISTING_LAYOUT = Layout(
    {"file_path": TEXT, "modified_at": TIME, "size_bytes": LONG}
)

# By default a stream silently skips files more than a week older than the newest file.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

# Recursive lookup disables partition inference from names like ``day=9`` and lists each file once.
# Without it, one name with a bracket or brace makes a stream read the rest of its batch twice.
_FILE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class Landing:
    """A source for the files under ``path`` that match the glob ``pattern``.

    Records have 417 string columns plus ``raw_filename``, the source file's path relative
    to ``path``. No schema inference, trimming or casting is applied; empty fields are null.
    """

    path: str
    pattern: str = DEFAULT_PATTERN

    def read(self, spark: SparkSession) -> DataFrame:
        """Read records from all files currently in the landing zone."""
        reader = spark.read.options(**_FILE_LOOKUP_OPTIONS)
        return _read_or_empty(
            spark, RAW.ddl, lambda: self._records(reader.text(self._glob))
        )

    def read_files(self, spark: SparkSession, files: Sequence[str]) -> DataFrame:
        """Read records from the given files, specified by relative path."""
        if not files:
            return empty_dataframe(spark, RAW.ddl)
        paths = [escape_glob(f"{self.path}/{file}") for file in files]
        return self._records(spark.read.options(**_FILE_LOOKUP_OPTIONS).text(paths))

    def stream(self, spark: SparkSession, files_per_batch: int = 1) -> DataFrame:
        """Stream records, reading at most ``files_per_batch`` new files per micro-batch."""
        reader = spark.readStream.options(**_FILE_LOOKUP_OPTIONS, **NO_FILE_AGE_LIMIT)
        return self._records(
            reader.option("maxFilesPerTrigger", files_per_batch).text(self._glob)
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the path, arrival time and size of each non-empty file without reading it."""

        def list_files() -> DataFrame:
            files_df = (
                spark.read.format("binaryFile")
                .options(**_FILE_LOOKUP_OPTIONS)
                .load(self._glob)
            )
            return files_df.select(
                self._relative(spark, F.col("_metadata.file_path")).alias("file_path"),
                F.col("modificationTime").alias("modified_at"),
                F.col("length").alias("size_bytes"),
            )

        return _read_or_empty(spark, FILE_LISTING_LAYOUT.ddl, list_files)

    @property
    def _glob(self) -> str:
        return f"{escape_glob(self.path.rstrip('/'))}/{self.pattern.lstrip('/')}"

    def _records(self, text_df: DataFrame) -> DataFrame:
        path = self._relative(text_df.sparkSession, F.col("_metadata.file_path"))
        return parse_lines(
            text_df.select(F.col("value").alias("line"), path.alias("file_path"))
        )

    def _relative(self, spark: SparkSession, uri: Column) -> Column:
        # Spark reports a percent-encoded URI, in which "+" is a literal plus sign, not a space.
        root_pattern = (
            rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{Folder(spark, self.path).depth}}}/"
        )
        encoded_path = F.regexp_replace(uri, root_pattern, "")
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` into a raw record, with ``file_path`` as ``raw_filename``.

    Lines are padded or truncated to the expected field count rather than rejected.
    """
    # With a plain projection, predicate pushdown would re-evaluate the split in every filter.
    fields = F.explode(F.array(split_fields("line", len(FEED.columns)))).alias(
        PACKED_COLUMN
    )
    records_df = lines_df.filter(is_record("line"))
    return unpack(records_df.select(fields, F.col("file_path").alias("raw_filename")))


def _read_or_empty(
    spark: SparkSession, ddl: str, read_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Call ``read_fn``, returning an empty DataFrame if no files have landed yet."""
    try:
        return read_fn()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_dataframe(spark, ddl)
