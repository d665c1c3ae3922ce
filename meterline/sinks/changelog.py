"""A keyed table maintained by a stream as an append-only change log."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.layout import LONG, Layout
from meterline.sinks.datasets import ParquetFolder
from meterline.storage import Folder

# Batch directories are grouped into ``shelf`` partitions so that readers list only recent ones.
_BATCHES_PER_GROUP = 100
_SNAPSHOT_PREFIX = "_snapshots/"


@dataclass(frozen=True)
class ChangeLog:
    """A table whose current state is the latest row written for each key.

    Each batch writes only its changes. Replays are idempotent: they write the same rows under
    the same batch ID. A full snapshot is written every ``snapshot_every`` batches, and readers
    skip the batches before it. Each batch directory is further partitioned by the key columns
    in ``partition_by``.
    """

    path: str
    keys: dict[str, str]
    values: dict[str, str]
    partition_by: tuple[str, ...] = ()
    snapshot_every: int = 100

    def write(
        self, batch_id: int, upserts_df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``upserts_df`` and delete the keys in ``deleted``. Upserts take precedence."""
        spark = upserts_df.sparkSession
        changes_df = upserts_df.withColumn("is_live", F.lit(True))
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, F.lit(False).alias("is_live"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._append(batch_id, changes_df)

        folder = Folder(spark, self.path)
        snapshot_marker = f"{_SNAPSHOT_PREFIX}{batch_id}"
        if (batch_id + 1) % self.snapshot_every == 0 and not folder.exists(
            snapshot_marker
        ):
            self._append(batch_id, self.read(spark).withColumn("is_live", F.lit(True)))
            folder.create(snapshot_marker)

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        choose: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the table's current state, or its state before the given batch.

        ``choose`` filters rows by key before the shuffle.
        """
        folder = Folder(spark, self.path)
        end_batch_id = math.inf if before is None else before
        snapshot_id = max(
            (n for n in folder.numbers(_SNAPSHOT_PREFIX) if n < end_batch_id), default=0
        )
        partitions = [
            f"shelf={group_id}/batch_id={batch_id}"
            for group_id in folder.numbers("shelf=")
            if group_id >= snapshot_id // _BATCHES_PER_GROUP
            for batch_id in folder.numbers(f"shelf={group_id}/batch_id=")
            if snapshot_id <= batch_id < end_batch_id
        ]
        changes_df = self._folder.read(spark, partitions)
        return self._latest(choose(changes_df) if choose else changes_df)

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the rows upserted by a batch, or all rows if the batch wrote a snapshot."""
        partition = f"shelf={batch_id // _BATCHES_PER_GROUP}/batch_id={batch_id}"
        return self._latest(self._folder.read(spark, [partition]))

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_change = F.max(F.struct("batch_id", "is_live", *self.values)).alias(
            "last"
        )
        live_df = (
            changes_df.groupBy(*self.keys).agg(latest_change).filter("last.is_live")
        )
        return live_df.select(*self.keys, *(f"last.{name}" for name in self.values))

    @property
    def _folder(self) -> ParquetFolder:
        types = (
            self.keys
            | self.values
            | {"is_live": "boolean", "shelf": LONG, "batch_id": LONG}
        )
        return ParquetFolder(
            self.path, Layout(types, ("shelf", "batch_id", *self.partition_by))
        )

    def _append(self, batch_id: int, changes_df: DataFrame) -> None:
        partition_exprs = (
            f"{batch_id // _BATCHES_PER_GROUP}L AS shelf",
            f"{batch_id}L AS batch_id",
        )
        self._folder.append(changes_df.selectExpr("*", *partition_exprs))
