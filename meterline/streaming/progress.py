"""Logging of streaming query lifecycle events: start, batch progress and termination."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)

_INPUT_METRIC = "input"
_LAST_EVENT_WAIT_SECONDS = 30
# A query may run for years, so the in-memory history is capped. Only the log has every batch.
_MAX_TRACKED_BATCHES = 10_000


def observe_input_rows(stream_df: DataFrame) -> DataFrame:
    """Attach an observed metric that reports the row count in each progress event.

    Spark's built-in count comes from the source, so for text files it includes blank lines.
    """
    return stream_df.observe(_INPUT_METRIC, F.count("*").alias("rows"))


class ProgressLogger(StreamingQueryListener):
    """Logs the named query's events and tracks the input row counts of recent batches."""

    def __init__(self, name: str):
        self.name = name
        self.stream_id: str | None = None
        self.input_rows: dict[int, int] = {}
        self.ended = threading.Event()

    def batches(self, spark: SparkSession) -> DataFrame:
        """Return ``batch_id`` and ``input_rows`` for the most recently reported batches."""
        pairs = ", ".join(
            f"{batch_id}, {row_count}"
            for batch_id, row_count in self.input_rows.items()
        )
        map_expr = f"cast(map({pairs}) AS map<bigint, bigint>)"
        return spark.sql(f"SELECT explode({map_expr}) AS (batch_id, input_rows)")

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            self.stream_id = str(event.id)
            log.info("Stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if str(progress.id) == self.stream_id and "addBatch" in progress.durationMs:
            metrics = progress.observedMetrics.get(_INPUT_METRIC)
            self.input_rows[progress.batchId] = (
                metrics.rows if metrics else progress.numInputRows
            )
            self.input_rows.pop(progress.batchId - _MAX_TRACKED_BATCHES, None)
            log.info(
                "Stream %s finished batch %d: %d rows in %d ms",
                progress.id,
                progress.batchId,
                self.input_rows[progress.batchId],
                progress.batchDuration,
            )
            log.debug("%s", progress.json)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.id) == self.stream_id:
            if event.exception:
                log.error("Stream %s ended in failure", event.id)
            else:
                log.info("Stream %s ended", event.id)
            self.ended.set()


@contextmanager
def logging_progress(spark: SparkSession, name: str) -> Iterator[ProgressLogger]:
    """Listen to the named query. Events are asynchronous, so wait for the last one on exit."""
    listener = ProgressLogger(name)
    spark.streams.addListener(listener)
    try:
        yield listener
    finally:
        if listener.stream_id:
            listener.ended.wait(_LAST_EVENT_WAIT_SECONDS)
        spark.streams.removeListener(listener)
