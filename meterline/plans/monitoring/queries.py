"""Queries that stream all available records through a monitor and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.inputs import Sandbox, read_archived_lines
from meterline.sources.tables import stream_table
from meterline.storage import Workspace
from meterline.streaming import monitors


def _history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "cdr_records")


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly usage and charges from landed files, including late-arriving records."""
    sandbox = Sandbox(spark, read_archived_lines(spark, data_dir))
    stream_df = sandbox.landing.stream(spark, sandbox.limit_for(batches=2))
    return monitors.HourlyUsage(sandbox.workspace.new_path("usage")).catch_up(stream_df)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping one row per record version."""
    columns = ("calling_party_number", "debit_amount", "total_flux")
    monitor = monitors.FirstDeliveries(Workspace(spark).path, columns)
    return monitor.catch_up(_history_stream(spark, data_dir))


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's invalid record rate over a one-hour sliding window and flag spikes."""
    return monitors.RejectRate(Workspace(spark).path).catch_up(
        _history_stream(spark, data_dir)
    )


def stream_activity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each SIM's records into periods of continuous activity."""
    monitor = monitors.ActivityPeriods(Workspace(spark).path)
    return monitor.catch_up(_history_stream(spark, data_dir))


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per account, bill cycle and spending threshold reached."""
    return monitors.SpendAlerts(Workspace(spark).path).catch_up(
        _history_stream(spark, data_dir)
    )


def stream_sim_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SIM's latest location, device and plan."""
    return monitors.SimLastSeen(Workspace(spark).path).catch_up(
        _history_stream(spark, data_dir)
    )
