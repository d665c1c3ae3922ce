"""Tables that are updated incrementally from a stream of records.

Records can arrive days late and must still be counted, so no watermark is set and state is stored
in RocksDB. The final content of each table does not depend on record order or on micro-batch
boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterline.functions import clock, validation
from meterline.functions.aggregates import AMOUNT_TYPE, total, totals
from meterline.layout import (
    ACCEPTED,
    D10,
    D20,
    INT,
    LONG,
    RECORD_KEY,
    IMSI_COL,
    TEXT,
    TIME,
    VERSION_KEY,
    Layout,
)
from meterline.operators.activity import MAX_GAP_SECONDS, merge_periods, record_periods
from meterline.operators.records import accepted_records, typed_columns
from meterline.session import configured
from meterline.sinks.changelog import ChangeLog
from meterline.sinks.datasets import ParquetFolder
from meterline.storage import cached


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. The state store holds one entry per key.

    A streaming ``dropDuplicates`` shuffles every duplicate, so a hot key would overload one task.
    Spark has no stateless operator for deduplicating a stream before the shuffle, so a UDF does
    it: within each Arrow batch of a few thousand rows, it keeps one row per key.
    """

    @F.arrow_udf("boolean")
    def is_first(json_keys: pa.Array) -> pa.Array:
        codes = json_keys.dictionary_encode().indices.to_numpy()
        mask = np.zeros(len(codes), bool)
        mask[np.unique(codes, return_index=True)[1]] = True
        return pa.array(mask)

    prefiltered_df = stream_df.filter(
        is_first.asNondeterministic()(F.to_json(F.struct(*keys)))
    )
    return prefiltered_df.dropDuplicates(list(keys))


@dataclass(frozen=True)
class Monitor(ABC):
    """A table maintained by a streaming query, stored with its checkpoint under ``folder``."""

    folder: str

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last completed batch."""

    @abstractmethod
    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    def start(self, raw_df: DataFrame, until_idle: bool = False) -> StreamingQuery:
        """Start updating the table from a stream of raw records, resuming from the checkpoint."""
        writer = self._writer(raw_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with configured(raw_df.sparkSession):
            return (writer.trigger(availableNow=True) if until_idle else writer).start()

    def catch_up(self, raw_df: DataFrame) -> DataFrame:
        """Process all currently available input and return the table."""
        self.start(raw_df, until_idle=True).awaitTermination()
        return self.read(raw_df.sparkSession)


class _AggregationMonitor(Monitor):
    """A streaming aggregation that writes its updated rows to a changelog after each batch."""

    @property
    @abstractmethod
    def _log(self) -> ChangeLog:
        """The changelog that stores the aggregated rows."""

    @abstractmethod
    def aggregate(self, raw_df: DataFrame) -> DataFrame:
        """Aggregate a streaming or batch DataFrame of raw records into the table's rows."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self._log.read(spark)

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(raw_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._log.write(batch_id, updates_df)


class HourlyUsage(_AggregationMonitor):
    """Tracks record counts, bytes and charges per event hour, brand and rating group."""

    @property
    def _log(self) -> ChangeLog:
        return ChangeLog(
            f"{self.folder}/totals",
            {"event_hour": INT, "be_id": LONG, "rating_group": D10},
            {
                "record_count": LONG,
                "up_flux": AMOUNT_TYPE,
                "down_flux": AMOUNT_TYPE,
                "debit_amount": AMOUNT_TYPE,
            },
        )

    def aggregate(self, raw_df: DataFrame) -> DataFrame:
        usage_df = accepted_records(raw_df).filter("re_rating_times = 0")
        return usage_df.groupBy(*self._log.keys).agg(
            F.count("*").alias("record_count"),
            *totals("up_flux", "down_flux", "debit_amount"),
        )


@dataclass(frozen=True)
class RejectRate(_AggregationMonitor):
    """Counts and alerts on bad records per gateway, in 1-hour windows sliding by 15 minutes."""

    min_records: int = 5
    max_bad_share: float = 0.25

    @property
    def _log(self) -> ChangeLog:
        counts = dict.fromkeys(
            ("record_count", "rejected_rows", "unclassified_rows"), LONG
        )
        keys = {"main_node": TEXT, "period_start": TIME}
        return ChangeLog(
            f"{self.folder}/counts", keys, counts | {"is_alert": "boolean"}
        )

    def aggregate(self, raw_df: DataFrame) -> DataFrame:
        status_df = raw_df.selectExpr(
            *typed_columns("main_node", "create_date"),
            f"{validation.VALIDATION_STATUS_EXPR} AS verdict",
        )
        counts_df = status_df.groupBy(
            "main_node", F.window("create_date", "1 hour", "15 minutes")
        ).agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("verdict") == "rejected").alias("rejected_rows"),
            F.count_if(F.col("verdict") == "unclassified").alias("unclassified_rows"),
        )
        record_count = F.col("record_count")
        bad_count = F.expr("rejected_rows + unclassified_rows")
        is_alert = (record_count >= self.min_records) & (
            bad_count > record_count * self.max_bad_share
        )
        flagged_df = counts_df.withColumns(
            {"period_start": F.col("window.start"), "is_alert": is_alert}
        )
        return flagged_df.select(*self._log.keys, *self._log.values)


class SimLastSeen(_AggregationMonitor):
    """Tracks each SIM's latest location, device and plan. Late records cannot revert them."""

    @property
    def _log(self) -> ChangeLog:
        values = {
            "first_seen": TIME,
            "last_seen": TIME,
            "calling_cell_id": TEXT,
            "imei_str": TEXT,
            "main_offering_id": D20,
        }
        return ChangeLog(f"{self.folder}/sims", {IMSI_COL: LONG}, values)

    def aggregate(self, raw_df: DataFrame) -> DataFrame:
        sim_state_expr = (
            "struct(end_date AS last_seen, calling_cell_id, imei_str, main_offering_id)"
        )
        timestamped_df = accepted_records(raw_df).filter("end_date IS NOT NULL")
        sims_df = timestamped_df.groupBy(IMSI_COL).agg(
            F.min("end_date").alias("first_seen"),
            F.max(F.expr(sim_state_expr)).alias("latest"),
        )
        return sims_df.select(IMSI_COL, "first_seen", "latest.*")


_ACCOUNT_CYCLE = {"default_acct_id": D20, "start_time_of_billcycle": TIME}


@dataclass(frozen=True)
class SpendAlerts(_AggregationMonitor):
    """Emits one alert for each threshold that an account's charges reach within a bill cycle."""

    thresholds: tuple[int, ...] = (100_000, 1_000_000, 10_000_000)

    @property
    def _log(self) -> ChangeLog:
        return ChangeLog(f"{self.folder}/spend", _ACCOUNT_CYCLE, {"spend": AMOUNT_TYPE})

    @property
    def _alerts(self) -> ParquetFolder:
        layout = Layout(
            _ACCOUNT_CYCLE | {"threshold": LONG, "spend_at_alert": AMOUNT_TYPE}
        )
        return ParquetFolder(f"{self.folder}/alerts", layout)

    def aggregate(self, raw_df: DataFrame) -> DataFrame:
        charges_df = accepted_records(raw_df).filter(
            "re_rating_times = 0 AND default_acct_id IS NOT NULL AND debit_amount > 0"
        )
        dedup_keys = [*RECORD_KEY, *_ACCOUNT_CYCLE, "debit_amount"]
        deduplicated_df = deduplicate_stream(charges_df.select(*dedup_keys), dedup_keys)
        return deduplicated_df.groupBy(*_ACCOUNT_CYCLE).agg(
            total("debit_amount").alias("spend")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each alert with its triggering spend and the spend to date (``final_spend``)."""
        spend_df = self._log.read(spark).withColumnRenamed("spend", "final_spend")
        return self._alerts.read(spark).join(
            spend_df.hint("merge"), list(_ACCOUNT_CYCLE)
        )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        super()._store(updates_df, batch_id)
        # Any further task over ``updates_df``, cached or not, would double-count state metrics.
        spend_df = self._log.written(updates_df.sparkSession, batch_id)
        thresholds = F.explode(F.lit(list(self.thresholds)).cast(f"array<{LONG}>"))
        triggered_df = spend_df.withColumn("threshold", thresholds).filter(
            "spend >= threshold"
        )
        # The alerts table only grows, so use a sort-merge join to avoid a broadcast in every batch.
        existing_alerts_df = self._alerts.read(updates_df.sparkSession).hint("merge")
        new_alerts_df = triggered_df.join(
            existing_alerts_df, [*_ACCOUNT_CYCLE, "threshold"], "anti"
        )
        num_partitions = updates_df.sparkSession.sparkContext.defaultParallelism
        self._alerts.append(
            new_alerts_df.withColumnRenamed("spend", "spend_at_alert").coalesce(
                num_partitions
            )
        )


@dataclass(frozen=True)
class FirstDeliveries(Monitor):
    """Emits each record version exactly once, in the batch where it first appears.

    ``columns`` lists the accepted columns to output in addition to the key and ``raw_filename``.
    """

    columns: tuple[str, ...] = tuple(ACCEPTED.columns)

    @property
    def _records(self) -> ParquetFolder:
        types = {name: ACCEPTED.types[name] for name in VERSION_KEY} | {
            "raw_filename": TEXT
        }
        types |= {name: ACCEPTED.types[name] for name in self.columns} | {"route": TEXT}
        return ParquetFolder(f"{self.folder}/records", Layout(types, ("route",)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._records.read(spark).filter("route = 'passed'").drop("route")

    def set_aside(self, spark: SparkSession) -> DataFrame:
        """Read the records that cannot be deduplicated because a key column is null."""
        return self._records.read(spark).filter("route = 'set_aside'").drop("route")

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        column_names = dict.fromkeys((*VERSION_KEY, *self.columns))
        accepted_df = raw_df.filter(validation.IS_ACCEPTED).selectExpr(
            "raw_filename", *typed_columns(*column_names)
        )
        has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in VERSION_KEY))
        deduplicated_df = deduplicate_stream(
            accepted_df.filter(has_key), VERSION_KEY
        ).withColumn("route", F.lit("passed"))
        null_key_df = accepted_df.filter(~has_key).withColumn(
            "route", F.lit("set_aside")
        )
        writer = (
            deduplicated_df.unionByName(null_key_df)
            .writeStream.format("parquet")
            .partitionBy("route")
        )
        return writer.option("path", self._records.path)


def _boundary_weeks(margin_seconds: int = 0) -> list[str]:
    """Return SQL expressions for the first and last week of a period padded by the margin."""
    seconds_per_week = 7 * clock.SECONDS_PER_DAY
    return [
        f"floor((unix_seconds(period_start) - {margin_seconds}) / {seconds_per_week}) AS first_week",
        f"floor((unix_seconds(period_end) + {margin_seconds}) / {seconds_per_week}) AS last_week",
    ]


@dataclass(frozen=True)
class ActivityPeriods(Monitor):
    """Sessionizes each SIM's records into activity periods. A late record can merge two periods.

    Spark's session windows emit a period only after a watermark closes it, so the state lives in
    the table itself: each batch merges its periods with nearby stored ones. The table is
    partitioned by week, so a batch reads only the affected partitions.
    """

    pause_seconds: int = MAX_GAP_SECONDS

    @property
    def _log(self) -> ChangeLog:
        partition_cols = {"first_week": LONG, "last_week": LONG}
        keys = {
            IMSI_COL: LONG,
            "period_start": TIME,
            "period_end": TIME,
            **partition_cols,
        }
        metrics = {"record_count": LONG, "total_flux": AMOUNT_TYPE}
        return ChangeLog(f"{self.folder}/periods", keys, metrics, tuple(partition_cols))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._log.read(spark).drop(*self._log.partition_by)

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return record_periods(accepted_records(raw_df)).writeStream.foreachBatch(
            self._merge
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(merge_periods(batch_df, self.pause_seconds)) as incoming_df,
            cached(self._stored_near(incoming_df, batch_id)) as existing_df,
        ):
            merged_df = merge_periods(
                incoming_df.union(existing_df.select(incoming_df.columns)),
                self.pause_seconds,
            )
            self._log.write(
                batch_id,
                merged_df.selectExpr("*", *_boundary_weeks()),
                deleted=existing_df,
            )

    def _stored_near(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        bounds_df = incoming_df.groupBy(F.col(IMSI_COL).alias("active_sim")).agg(
            (F.min(F.unix_seconds("period_start")) - self.pause_seconds).alias("since"),
            (F.max(F.unix_seconds("period_end")) + self.pause_seconds).alias("until"),
        )
        # The number of SIMs grows with traffic, and a broadcast would collect them on the driver.
        bounds_df = bounds_df.hint("merge")
        overlaps_bounds = F.expr(
            f"{IMSI_COL} = active_sim "
            "AND unix_seconds(period_end) >= since AND unix_seconds(period_start) <= until"
        )
        # Safe to collect: there is at most one span per week, regardless of traffic volume.
        week_spans = incoming_df.selectExpr(
            *_boundary_weeks(self.pause_seconds)
        ).groupBy("first_week")
        spans_sql = ", ".join(
            f"array{tuple(span)}" for span in week_spans.max("last_week").collect()
        )
        partition_filter = (
            f"exists(cast(array({spans_sql}) AS array<array<int>>), "
            "span -> last_week >= span[0] AND first_week <= span[1])"
        )
        # Read the table as it was before this batch so that a replay produces the same changes.
        return self._log.read(
            incoming_df.sparkSession,
            before=batch_id,
            choose=lambda df: df.filter(partition_filter).join(
                bounds_df, overlaps_bounds, "semi"
            ),
        )
