"""Audit queries for data rejected or lost on load, and for missing, duplicate or late files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.layout import MANDATORY_FIELDS, RECORD_KEY
from meterline.operators import quality, records
from meterline.plans.inputs import (
    read_accepted_history,
    read_archived_lines,
    read_history,
)
from meterline.sources.archive import parse_records
from meterline.sources.tables import read_table


def unclassified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are neither accepted nor rejected, with their mandatory fields."""
    unclassified = records.unclassified_records(read_history(spark, data_dir))
    return unclassified.select(
        "raw_filename", *RECORD_KEY, *MANDATORY_FIELDS, "first_unreadable"
    )


def mandatory_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each mandatory field is null, empty, unparsable or the rejection cause."""
    return quality.mandatory_field_counts(read_history(spark, data_dir))


def radio_node_from_eci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every location, including the eNodeB and cell that the load leaves null."""
    return quality.decoded_locations(read_accepted_history(spark, data_dir))


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in an accepted record that is silently cast to null."""
    return quality.cast_losses(read_history(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 417 fields against their declared types."""
    return quality.field_profile(read_history(spark, data_dir))


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's missing and unparsable rates in newly landed files with the history."""
    landed = parse_records(read_archived_lines(spark, data_dir))
    return quality.field_drift(read_history(spark, data_dir), landed)


def reject_causes_by_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise invalid records and their charges by gateway, day and cause."""
    return quality.reject_causes_by_gateway(read_history(spark, data_dir))
