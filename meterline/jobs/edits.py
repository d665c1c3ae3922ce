"""Transactional file replacement for folders and catalog tables, preserving their partitioning.

New files are staged in a hidden folder inside the dataset and their rows are counted. A write-ahead
journal then records the pending moves: staged files into their partitions, and replaced files out
of the dataset. Writing the journal is the commit point. Until then the data is unchanged; after
that, the next job on any affected dataset completes an interrupted transaction. Each dataset
supports only one writer at a time, and readers may see duplicate rows while files are being moved.

This module never deletes data files. Replaced files are archived for the dataset owner to clean
up (see ``get_archive_folder``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.concurrency import parallel_for_each
from meterline.errors import ConcurrentModificationError, RowCountMismatchError
from meterline.functions.aggregates import sums
from meterline.operators.hot_keys import MAX_BROADCAST_KEYS
from meterline.operators.placement import repartition_for_write
from meterline.session import configured, rewrite_settings
from meterline.sinks.datasets import Dataset, ParquetFolder, rename_by_position
from meterline.storage import Folder, uri_to_path

# Approximate files per transaction, so a job need not hold every affected path in memory.
FILES_PER_EDIT = 10_000

_TRANSACTIONS_DIR = "_edits"


def get_archive_folder(spark: SparkSession, dataset: Dataset) -> Folder:
    """Return the dataset's sibling folder for replaced files. Jobs never read archived data."""
    return _get_archive_root(Folder(spark, dataset.folder(spark).path))


def recover_and_read(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Recover interrupted transactions, then read the dataset with a ``stored_file`` column."""
    recover_transactions(spark, dataset)
    # File metadata is only available if the folder exists.
    Folder(spark, dataset.folder(spark).path).make()
    return _with_file_path(dataset.read(spark))


@dataclass(frozen=True)
class FileGroup:
    """A subset of a dataset's files, identified by sorted ``stored_file`` values."""

    spark: SparkSession
    dataset: Dataset
    files: list[str]

    def rows(self) -> DataFrame:
        """Read this group's rows with a ``stored_file`` column, without listing other files."""
        folder = self.dataset.folder(self.spark)
        df = folder.read_files(
            self.spark, self.paths_in(Folder(self.spark, folder.path))
        )
        return _with_file_path(rename_by_position(df, self.dataset.layout))

    def among(self, df: DataFrame) -> DataFrame:
        """Filter the DataFrame passed to ``iter_file_groups`` to this group's files."""
        return df.filter(F.col("stored_file").between(self.files[0], self.files[-1]))

    def paths_in(self, root: Folder) -> list[str]:
        paths = [uri_to_path(uri).removeprefix(f"{root.path}/") for uri in self.files]
        for path in paths:
            if path.count("/") != len(self.dataset.layout.partition_by):
                raise ValueError(
                    f"{path} does not lie in a partition folder of {root.path}"
                )
        return paths


def iter_file_groups(dataset: Dataset, df: DataFrame) -> Iterator[FileGroup]:
    """Yield the files in ``stored_file`` in transaction-sized groups, keeping partitions whole."""
    spark, group = df.sparkSession, []
    file_rows = (
        df.select("stored_file").distinct().sort("stored_file").toLocalIterator()
    )
    for _, partition_files in groupby((uri for (uri,) in file_rows), dirname):
        group += partition_files
        if len(group) >= FILES_PER_EDIT:
            yield FileGroup(spark, dataset, group)
            group = []
    if group:
        yield FileGroup(spark, dataset, group)


class Transaction:
    """An all-or-nothing change to one or more datasets."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = uuid.uuid4().hex
        self._own = f"{_TRANSACTIONS_DIR}/{self._name}"
        self._opened: list[tuple[Dataset, Folder]] = []
        self._additions: list[tuple[Dataset, Folder, list[str]]] = []

    def add(
        self, dataset: Dataset, df: DataFrame, expected_rows: int | None = None
    ) -> Dataset:
        """Stage rows and return the staged dataset for further validation.

        Call at most once per dataset in each transaction.
        """
        root = self._open(dataset)
        layout = dataset.folder(self._spark).layout
        staged = ParquetFolder(f"{root.path}/{self._own}/rows", layout)
        with configured(df.sparkSession, rewrite_settings):
            rows_written = staged.append(
                rename_by_position(df.selectExpr(*dataset.layout.columns), layout)
            )
        if expected_rows not in (None, rows_written):
            raise RowCountMismatchError(
                f"wrote {rows_written} rows to {staged.path}, not {expected_rows}"
            )
        pattern = "/".join([*(f"{key}=*" for key in layout.partition_by), "part-*"])
        self._additions.append(
            (dataset, root, Folder(self._spark, staged.path).glob(pattern))
        )
        return staged

    def commit(self, replacing: FileGroup | None = None) -> None:
        """Move the staged files into their datasets and archive the files in ``replacing``."""
        moves = []
        for dataset, root, paths in self._additions:
            dataset.recover(self._spark, set(map(dirname, paths)))
            moves.append([f"{root.path}/{self._own}/rows", root.path, paths])
        if replacing:
            source_root = self._open(replacing.dataset)
            archive_path = f"{_get_archive_root(source_root).path}/{self._name}"
            moves.append(
                [source_root.path, archive_path, replacing.paths_in(source_root)]
            )
        for _, root in self._opened:
            if not root.exists(f"{self._own}/lead"):
                raise ConcurrentModificationError(
                    f"another job has begun on {root.path}; run this one again"
                )

        _, journal_root = self._opened[0]
        journal_root.create(f"{self._own}/draft", json.dumps(moves))
        journal_root.take_in(
            f"{journal_root.path}/{self._own}/draft", f"{self._own}/journal"
        )
        for dataset, _ in self._opened:
            recover_transactions(self._spark, dataset, self._name)

    def _open(self, dataset: Dataset) -> Folder:
        """Return the dataset's root folder, writing a pointer to the journal on first use."""
        root = Folder(self._spark, dataset.folder(self._spark).path)
        if all(root.path != opened_root.path for _, opened_root in self._opened):
            self._opened.append((dataset, root))
            root.create(f"{self._own}/lead", self._opened[0][1].path)
        return root


def recover_transactions(
    spark: SparkSession, dataset: Dataset, name: str = "*"
) -> None:
    """Roll forward the dataset's transactions that have a journal and abort the rest."""
    root = Folder(spark, dataset.folder(spark).path)
    for txn_dir in root.glob(f"{_TRANSACTIONS_DIR}/{name}"):
        journal_root_path = root.exists(f"{txn_dir}/lead") and root.read(
            f"{txn_dir}/lead"
        )
        journal_root = Folder(spark, journal_root_path) if journal_root_path else root
        if journal_root.exists(f"{txn_dir}/journal"):
            for source, target, paths in json.loads(
                journal_root.read(f"{txn_dir}/journal")
            ):
                _move_remaining(Folder(spark, source), Folder(spark, target), paths)
        dataset.forget(
            spark,
            _archive_empty_partitions(
                root, basename(txn_dir), dataset.layout.partition_by
            ),
        )
        _get_archive_root(root).take_in(f"{root.path}/{txn_dir}", txn_dir)


def delete_rows(
    dataset: Dataset,
    deletes_df: DataFrame,
    key: Column,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> None:
    """Delete rows by rewriting only the files that contain them (copy-on-write).

    ``deletes_df`` must not read from the dataset itself. It has ``stored_file``, ``row_key`` (the
    value of ``key`` to delete from that file) and ``row_count`` (the number of matching rows).
    Small key sets are broadcast so that rows are copied file by file; the wide rows are shuffled
    only when the key count exceeds ``max_broadcast_keys``.
    """
    join_condition = (F.col("stored_file") == F.col("doomed_file")) & (
        key == F.col("row_key")
    )
    for group in iter_file_groups(dataset, deletes_df):
        existing_df = group.rows()
        group_deletes_df = group.among(deletes_df)
        num_keys, num_deleted = group_deletes_df.agg(
            F.count("*"), *sums("row_count")
        ).first()
        delete_keys_df = group_deletes_df.selectExpr(
            "stored_file AS doomed_file", "row_key"
        )
        if num_keys <= max_broadcast_keys:
            remaining_df = existing_df.join(
                F.broadcast(delete_keys_df), join_condition, "anti"
            )
        else:
            remaining_df = existing_df.join(
                delete_keys_df.hint("merge"), join_condition, "anti"
            )
            remaining_df = repartition_for_write(
                remaining_df, dataset.layout.partition_by
            )
        txn = Transaction(deletes_df.sparkSession)
        txn.add(dataset, remaining_df, existing_df.count() - num_deleted)
        txn.commit(replacing=group)


def _with_file_path(df: DataFrame) -> DataFrame:
    # Normalise file URIs: Spark uses one or three slashes depending on how the file was listed.
    return df.selectExpr(
        "*", "replace(_metadata.file_path, ':///', ':/') AS stored_file"
    )


def _get_archive_root(root: Folder) -> Folder:
    return root.sibling(".retired")


def _archive_empty_partitions(
    root: Folder, txn_id: str, partition_cols: tuple[str, ...]
) -> list[str]:
    """Archive the partition folders emptied by a transaction and return their relative paths."""
    archive = _get_archive_root(root)
    affected_partitions = [
        path.removeprefix(f"{txn_id}/")
        for path in archive.glob(txn_id + "/*=*" * len(partition_cols))
    ]
    empty_partitions = [
        name
        for name in affected_partitions
        if not root.exists(name) or root.is_empty(name)
    ]
    for name in filter(root.exists, empty_partitions):
        archive.take_in(f"{root.path}/{name}", f"{txn_id}/_emptied/{name}")
    return empty_partitions


def _move_remaining(source: Folder, target: Folder, paths: list[str]) -> None:
    def move_if_exists(path: str) -> None:
        if source.exists(path):
            target.take_in(f"{source.path}/{path}", path)

    parallel_for_each(move_if_exists, paths)
