"""Output datasets for a load, each backed by a Parquet directory or a catalog table."""

from __future__ import annotations

import secrets
import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterline.functions.validation import VALIDATION_STATUSES
from meterline.layout import ACCEPTED, FEED, MANIFEST, REJECTED, Layout
from meterline.session import configured, whole_record_settings
from meterline.storage import Folder, escape_glob, empty_dataframe

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Even the smallest 436-column file has hundreds of pages, so Parquet's per-page overhead matters:
# it allocates a buffer (64 KB under Spark) and keeps size statistics that Spark never reads.
_WRITER_OPTIONS = {
    "io.file.buffer.size": "4096",
    "parquet.size.statistics.enabled": "false",
}

# Hadoop stages finished task output in ``_temporary/N`` and then commits everything there. N is
# 0 unless set through this key, so a write would also commit a killed application's orphaned files.
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"
_ACTIVE_INSERTS: dict[SparkSession, SimpleNamespace] = {}
_ACTIVE_INSERTS_LOCK = threading.Lock()


class Dataset(Protocol):
    """A stored dataset with a fixed layout. Only one job may append to it at a time."""

    layout: Layout

    def append(self, df: DataFrame) -> int:
        """Append the rows and return the number written.

        Each task writes one file per output partition in its data; see ``operators.placement``.
        """

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read all rows, or only the given partitions (see ``collect_partitions``).

        Other partitions are pruned without listing their files.
        """

    def recover(self, spark: SparkSession, partitions: Collection[str]) -> None:
        """Make data written to the partitions by an interrupted ``append`` visible to ``read``."""

    def forget(self, spark: SparkSession, partitions: Collection[str]) -> None:
        """Refresh metadata after files have been moved, and deregister the given partitions."""

    def folder(self, spark: SparkSession) -> ParquetFolder:
        """Return the underlying Parquet directory, with its physical column names."""


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet directory with one subdirectory per partition, including null partitions."""

    path: str
    layout: Layout

    def append(self, df: DataFrame) -> int:
        df, observation = _observe_row_count(df, self.layout)
        writer = df.write.mode("append").options(**_WRITER_OPTIONS)
        writer = writer.option(_ATTEMPT_SETTING, _new_attempt_id())
        with _scoped_scan_settings(self.layout, df.sparkSession):
            writer.partitionBy(*self.layout.partition_by).parquet(self.path)
        return observation.get["rows"]

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        folder = Folder(spark, self.path)
        paths = [""] if partitions is None else partitions
        return self.read_files(spark, list(filter(folder.exists, paths)))

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the given files or subdirectories, with paths relative to the dataset root."""
        if not paths:
            return empty_dataframe(spark, self.layout.ddl)
        root = Folder(spark, self.path).path
        reader = spark.read.schema(self.layout.ddl).option("basePath", root)
        with configured(spark):
            return reader.parquet(*(escape_glob(f"{root}/{path}") for path in paths))

    def recover(self, spark: SparkSession, partitions: Collection[str]) -> None:
        """No-op: files in a directory are visible as soon as they exist."""

    def forget(self, spark: SparkSession, partitions: Collection[str]) -> None:
        """No-op: a directory has no file metadata to refresh."""

    def folder(self, spark: SparkSession) -> ParquetFolder:
        return self


@dataclass(frozen=True)
class CatalogTable:
    """A partitioned catalog table. Columns are matched by position, so their names may differ."""

    name: str
    layout: Layout

    def create(self, spark: SparkSession, location: str) -> None:
        """Create an external Parquet table and register any existing partitions at the location."""
        folder = Folder(spark, location)
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in _WRITER_OPTIONS.items()
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.layout.ddl}) "
            f"USING parquet OPTIONS ({options}) "
            f"PARTITIONED BY ({', '.join(self.layout.partition_by)}) "
            f"LOCATION {sql_string(folder.path)}"
        )
        if folder.exists():
            spark.catalog.recoverPartitions(self.name)

    def append(self, df: DataFrame) -> int:
        df, observation = _observe_row_count(df, self.layout)
        with _scoped_attempt_id(df.sparkSession), _scoped_scan_settings(
            self.layout, df.sparkSession
        ):
            df.write.insertInto(self.name)
        return observation.get["rows"]

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        # A stream writes through its own session, leaving this session's file listing stale.
        spark.catalog.refreshTable(self.name)
        df = rename_by_position(spark.table(self.name), self.layout)
        return (
            df
            if partitions is None
            else df.filter(_partition_filter_sql(partitions, self.layout))
        )

    def recover(self, spark: SparkSession, partitions: Collection[str]) -> None:
        """Register missing partitions, which an insert does only after committing their files."""
        if specs := self._specs(spark, partitions):
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs)}")

    def forget(self, spark: SparkSession, partitions: Collection[str]) -> None:
        if specs := self._specs(spark, partitions):
            spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)}")
        spark.catalog.refreshTable(self.name)

    def folder(self, spark: SparkSession) -> ParquetFolder:
        location_df = spark.sql(f"DESCRIBE EXTENDED {self.name}").filter(
            "col_name = 'Location'"
        )
        columns = spark.table(self.name).columns
        types = dict(zip(columns, self.layout.types.values(), strict=True))
        table_layout = Layout(types, tuple(columns[-len(self.layout.partition_by) :]))
        return ParquetFolder(location_df.collect()[-1].data_type, table_layout)

    def _specs(self, spark: SparkSession, partitions: Collection[str]) -> list[str]:
        partition_keys = spark.table(self.name).columns[
            -len(self.layout.partition_by) :
        ]
        return [partition_spec(partition, partition_keys) for partition in partitions]


SINKS = {"parquet": ParquetFolder, "table": CatalogTable}


@dataclass(frozen=True)
class Outputs:
    """The datasets that a load appends to.

    Records that are neither accepted nor rejected are always counted. They are also stored if
    an ``unclassified`` dataset is provided, which uses the same layout as ``rejected``.
    """

    accepted: Dataset
    rejected: Dataset
    manifest: Dataset
    unclassified: Dataset | None = None

    @property
    def by_verdict(self) -> dict[str, Dataset]:
        """The configured record datasets, keyed by validation status."""
        return {
            status: dataset
            for status in VALIDATION_STATUSES
            if (dataset := getattr(self, status))
        }

    @classmethod
    def route(
        cls,
        accepted: str,
        rejected: str,
        manifest: str,
        sink: str = "parquet",
        unclassified: str | None = None,
    ) -> Outputs:
        """Route records to directories (``parquet``) or existing catalog tables (``table``).

        The manifest is always a Parquet directory.
        """
        if sink not in SINKS:
            raise ValueError(f"sink must be one of {list(SINKS)}")
        return cls(
            SINKS[sink](accepted, ACCEPTED),
            SINKS[sink](rejected, REJECTED),
            ParquetFolder(manifest, MANIFEST),
            SINKS[sink](unclassified, REJECTED) if unclassified else None,
        )

    @classmethod
    def under(cls, base_dir: str) -> Outputs:
        """Use the ``accepted``, ``rejected`` and ``manifest`` subdirectories of ``base_dir``."""
        return cls.route(
            f"{base_dir}/accepted", f"{base_dir}/rejected", f"{base_dir}/manifest"
        )


def rename_by_position(df: DataFrame, layout: Layout) -> DataFrame:
    """Rename columns by position to match the layout."""
    return df if df.columns == layout.columns else df.toDF(*layout.columns)


def sql_string(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def collect_partitions(df: DataFrame, layout: Layout) -> set[str]:
    """The partitions that rows belong to, like ``billing_month=202403/event_hour=2024030812``.

    There is one partition per hour, so the calendar bounds their number, not the traffic.
    """
    partition_values_df = df.selectExpr(*layout.partition_by, "true").distinct()
    return {
        name
        for (name,) in partition_values_df.selectExpr(
            _partition_name_sql(layout)
        ).collect()
    }


def partition_spec(partition: str, partition_keys: Sequence[str]) -> str:
    """Convert a partition name to a SQL ``PARTITION`` clause. All partition columns are numeric."""
    pairs = zip(partition_keys, _parse_partition_values(partition), strict=True)
    return f"PARTITION ({', '.join(f'`{key}` = {value}' for key, value in pairs)})"


def _scoped_scan_settings(
    layout: Layout, spark: SparkSession
) -> AbstractContextManager[None]:
    """Tune scans for wide layouts at write time, which is when Spark sizes tasks and batches."""
    is_wide = len(layout.columns) >= len(FEED.columns)
    return configured(spark, whole_record_settings) if is_wide else nullcontext()


def _new_attempt_id() -> str:
    return str(1 + secrets.randbits(30))


@contextmanager
def _scoped_attempt_id(spark: SparkSession) -> Iterator[None]:
    """Temporarily set an attempt ID on the session, since ``insertInto`` ignores writer options.

    Concurrent inserts share one ID, and the last to finish restores the previous setting.
    """
    with _ACTIVE_INSERTS_LOCK:
        if spark not in _ACTIVE_INSERTS:
            previous_id = spark.conf.get(_ATTEMPT_SETTING, None)
            _ACTIVE_INSERTS[spark] = SimpleNamespace(running=0, before=previous_id)
            spark.conf.set(_ATTEMPT_SETTING, _new_attempt_id())
        insert_state = _ACTIVE_INSERTS[spark]
        insert_state.running += 1
    try:
        yield
    finally:
        with _ACTIVE_INSERTS_LOCK:
            insert_state.running -= 1
            if not insert_state.running:
                del _ACTIVE_INSERTS[spark]
                spark.conf.unset(_ATTEMPT_SETTING)
                if insert_state.before is not None:
                    spark.conf.set(_ATTEMPT_SETTING, insert_state.before)


def _partition_filter_sql(partitions: Collection[str], layout: Layout) -> str:
    """Build a partition filter, with per-column predicates to enable metastore pruning."""
    if not partitions:
        return "false"
    predicates = [
        f"{_partition_name_sql(layout)} IN ({', '.join(map(sql_string, partitions))})"
    ]
    for key, values in zip(
        layout.partition_by, zip(*map(_parse_partition_values, partitions))
    ):
        in_list = ", ".join(sorted(set(values) - {"NULL"}))
        in_predicate = f"{key} IN ({in_list})" if in_list else "false"
        predicates.append(
            f"({in_predicate} OR {key} IS NULL)" if "NULL" in values else in_predicate
        )
    return " AND ".join(predicates)


def _parse_partition_values(partition: str) -> list[str]:
    return [
        part.partition("=")[2].replace(NULL_PARTITION, "NULL")
        for part in partition.split("/")
    ]


def _partition_name_sql(layout: Layout) -> str:
    partition_keys = layout.partition_by
    parts = (
        f"'{key}=' || ifnull(string({key}), '{NULL_PARTITION}')"
        for key in partition_keys
    )
    return " || '/' || ".join(parts) or "''"


def _observe_row_count(df: DataFrame, layout: Layout) -> tuple[DataFrame, Observation]:
    """Observe the row count in the write stage, where task retries are not double-counted."""
    if df.columns != layout.columns:
        df = df.selectExpr(*layout.columns)
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation
