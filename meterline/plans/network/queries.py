"""Queries for gateway and cell load, SIM mobility and device changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import gateways, mobility, radio, sketches
from meterline.plans.inputs import read_accepted_history
from meterline.sources.tables import read_table
from meterline.storage import Workspace


def session_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct data sessions and flag those that are incomplete or have gaps."""
    return gateways.assemble_sessions(read_accepted_history(spark, data_dir))


def gateway_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per gateway and day."""
    return gateways.peak_concurrency(read_accepted_history(spark, data_dir))


def gateway_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's traffic in bytes per 15-minute interval."""
    return gateways.load_curve(read_accepted_history(spark, data_dir))


def gateway_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each gateway's hourly traffic as an outage, a surge or normal."""
    return gateways.traffic_anomalies(read_accepted_history(spark, data_dir))


def cell_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest hour per radio cell and day."""
    return radio.cell_busy_hours(read_accepted_history(spark, data_dir))


def region_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home network traffic by day, region and radio technology."""
    sites = read_table(spark, data_dir, "radio_sites")
    return radio.region_daily_traffic(read_accepted_history(spark, data_dir), sites)


def top_numbers_per_tracking_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten phone numbers by usage in each tracking area."""
    return radio.top_numbers_per_area(read_accepted_history(spark, data_dir))


def station_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SIM transitions between base stations."""
    return mobility.station_transitions(read_accepted_history(spark, data_dir))


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SIMs that commute between each pair of base stations."""
    return mobility.commuter_flows(read_accepted_history(spark, data_dir))


def sim_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each SIM's device history as validity intervals."""
    return mobility.device_history(read_accepted_history(spark, data_dir))


def sim_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SIMs connected through shared devices to detect SIM farms."""
    return mobility.device_groups(read_accepted_history(spark, data_dir))


def approx_active_sims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SIMs per tracking area and day, with rollups, from persisted sketches."""
    sim_sketches = sketches.build_active_sim_sketches(
        read_accepted_history(spark, data_dir)
    )
    return sketches.estimate_active_sims(Workspace(spark).keep(sim_sketches))


def approx_throughput_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, median and high download speeds per radio technology and traffic type."""
    return sketches.throughput_quantiles(read_accepted_history(spark, data_dir))


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hosts that appear in at least 1% of records."""
    return sketches.heavy_hosts(read_accepted_history(spark, data_dir))
