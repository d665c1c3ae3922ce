"""Queries that apply each ingestion rule in isolation to show its effect on historical records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import layout
from meterline.functions import derived, validation
from meterline.functions.casts import is_missing
from meterline.operators import records
from meterline.plans.inputs import LOAD_TIME, read_history


def _select_typed_fields(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    columns = records.typed_columns(
        *dict.fromkeys(("cdr_id", *names)), load_time=LOAD_TIME
    )
    return read_history(spark, data_dir).selectExpr(*columns)


def cast_decimal20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast identifiers, amounts and volumes to 20-digit decimals."""
    return _select_typed_fields(spark, data_dir, *layout.get_fields_by_type(layout.D20))


def cast_decimal10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast codes and counters to 10-digit decimals."""
    return _select_typed_fields(spark, data_dir, *layout.get_fields_by_type(layout.D10))


def cast_decimal3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the record version to a 3-digit decimal."""
    return _select_typed_fields(spark, data_dir, *layout.get_fields_by_type(layout.D3))


def cast_bigint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast phone numbers and SIM, device and brand IDs to 64-bit integers."""
    return _select_typed_fields(
        spark, data_dir, *layout.get_fields_by_type(layout.LONG)
    )


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fields declared as ``INT`` to 32-bit integers."""
    return _select_typed_fields(spark, data_dir, *layout.get_fields_by_type(layout.INT))


def cast_tinyint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast flags and categories to 8-bit integers."""
    return _select_typed_fields(
        spark, data_dir, *layout.get_fields_by_type(layout.BYTE)
    )


def parse_compact_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ten yyyyMMddHHmmss fields as timestamps."""
    return _select_typed_fields(
        spark, data_dir, *layout.get_fields_by_type(layout.TIME)
    )


def string_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the string fields that are stored unchanged."""
    transformed = ("fu_charging_offer_id", "filename")
    unchanged = [
        name
        for name in layout.get_fields_by_type(layout.TEXT)
        if name not in transformed
    ]
    return _select_typed_fields(spark, data_dir, *unchanged)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty charging offer IDs to null; no other string field has this rule."""
    return _select_typed_fields(spark, data_dir, "fu_charging_offer_id")


def session_main_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the gateway name from the start of each session ID."""
    return _select_typed_fields(spark, data_dir, "session_id", "main_node")


def session_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three serial numbers from each session ID."""
    serial_fields = [name for name in layout.SESSION_PARTS if name != "main_node"]
    return _select_typed_fields(spark, data_dir, "session_id", *serial_fields)


def tracking_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tracking area and its components from the first half of each location."""
    return _select_typed_fields(spark, data_dir, "calling_cell_id", *layout.AREA_PARTS)


def cell_global_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cell global identity and its components from the second half of each location."""
    return _select_typed_fields(spark, data_dir, "calling_cell_id", *layout.CELL_PARTS)


def radio_node_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split short numeric locations into base station and cell IDs."""
    return _select_typed_fields(spark, data_dir, "calling_cell_id", *layout.RADIO_PARTS)


def imei_text_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IMEI as a number and as a string that preserves leading zeros."""
    return _select_typed_fields(spark, data_dir, "imei", "imei_str")


def billing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's month partition in the customer's local time."""
    return _select_typed_fields(spark, data_dir, "billing_month")


def event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's hour partition in the customer's local time."""
    return _select_typed_fields(spark, data_dir, "event_hour")


def load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three load-time audit columns for each record."""
    return _select_typed_fields(
        spark, data_dir, *layout.LOAD_AUDIT_COLUMNS, "load_error_date"
    )


def basename_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the basenames of each record's delivered file and upstream gateway export file."""
    return read_history(spark, data_dir).selectExpr(
        *records.typed_columns("cdr_id", "filename"),
        f"{derived.UPSTREAM_FILENAME_EXPR} AS upstream_name",
    )


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all 417 fields to their target types, preserving the feed's column order."""
    return _select_typed_fields(spark, data_dir, *layout.FIELDS)


def accepted_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every record onto the 436-column accepted schema, before validation."""
    return records.typed_records(read_history(spark, data_dir), LOAD_TIME)


def rejected_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every record onto the 421-column rejected schema, before validation."""
    return records.labelled_records(read_history(spark, data_dir), LOAD_TIME)


def error_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first missing mandatory field of each record, if any."""
    return rejected_projection(spark, data_dir).select("cdr_id", "error_type")


def billcycle_prefix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each bill cycle's prefix parses as a month number."""
    return read_history(spark, data_dir).selectExpr(
        "cdr_id",
        "start_time_of_billcycle",
        f"{validation.HAS_CYCLE_PREFIX} AS prefix_ok",
    )


def mandatory_blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the missing-value count for each mandatory field."""
    count_exprs = (
        f"count_if({is_missing(name)}) AS {name}" for name in layout.MANDATORY_FIELDS
    )
    return read_history(spark, data_dir).selectExpr(*count_exprs)


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records in their output schema."""
    return records.accepted_records(read_history(spark, data_dir), LOAD_TIME)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected records in their output schema."""
    return records.rejected_records(read_history(spark, data_dir), LOAD_TIME)


def unclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw records that are neither accepted nor rejected."""
    return records.unclassified_records(read_history(spark, data_dir))
