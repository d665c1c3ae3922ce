"""Data quality audits of raw records: validation failures and values lost in casting."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import clock, derived, validation
from meterline.functions.aggregates import totals
from meterline.functions.casts import (
    is_missing,
    is_unreadable,
    try_cast_text,
    cast_field,
)
from meterline.layout import D20, FIELDS, MANDATORY_FIELDS, TEXT, TIME
from meterline.operators.records import RADIO_SOURCES, typed_columns

_TYPED_FIELDS = {name: dtype for name, dtype in FIELDS.items() if dtype != TEXT}
_NUMBER_TYPES = [
    dtype for dtype in dict.fromkeys(_TYPED_FIELDS.values()) if dtype != TIME
]


def _string_array_sql(values) -> str:
    return "array({})".format(", ".join(f"'{value}'" for value in values))


def mandatory_field_counts(raw: DataFrame) -> DataFrame:
    """Count how often each mandatory field is null, empty, unparsable or the first one missing."""
    cycle_field = "start_time_of_billcycle"
    has_bad_prefix = (
        f"NOT {is_missing(cycle_field)} AND NOT {validation.HAS_CYCLE_PREFIX}"
    )
    field_structs = ", ".join(
        f"""named_struct(
            'field_name', '{field}',
            'priority', {priority},
            'null_rows', count_if({field} IS NULL),
            'empty_rows', count_if({field} = ''),
            'unreadable_rows', count_if({is_unreadable(field)}),
            'first_missing_rows', count_if({validation.FIRST_MISSING_FIELD} = '{field}'),
            'bad_prefix_rows', count_if({has_bad_prefix if field == cycle_field else "false"}))"""
        for priority, field in enumerate(MANDATORY_FIELDS, start=1)
    )
    return raw.selectExpr(f"array({field_structs}) AS fields").select(
        F.inline("fields")
    )


def cast_losses(raw: DataFrame) -> DataFrame:
    """Return one row, with the raw text, per value of an accepted record that casts to null."""
    # Cast in a separate projection to get codegen; inside the explode it would be interpreted.
    failed_casts = ", ".join(
        f"if({cast_field(field)} IS NULL, {field}, NULL)" for field in _TYPED_FIELDS
    )
    id_cols = ("raw_filename", "cdr_id")
    return (
        raw.filter(validation.IS_ACCEPTED)
        .selectExpr(*id_cols, f"array({failed_casts}) AS lost")
        .selectExpr(*id_cols, "posexplode_outer(lost) AS (position, raw_value)")
        .filter("raw_value != ''")
        .selectExpr(
            *id_cols,
            f"{_string_array_sql(_TYPED_FIELDS)}[position] AS field_name",
            f"{_string_array_sql(_TYPED_FIELDS.values())}[position] AS declared_type",
            "raw_value",
        )
    )


def field_profile(raw: DataFrame) -> DataFrame:
    """Profile each field of the feed: completeness, parse failures, maximum length and range.

    Values are unpivoted and aggregated by position within each task. This keeps the plan to a
    few aggregates instead of two thousand, and skips nulls, which make up most of a record.
    """
    declared_types = _string_array_sql(FIELDS.values())
    unpivoted = (
        raw.selectExpr(f"array({', '.join(FIELDS)}) AS fields")
        .selectExpr("posexplode_outer(fields) AS (position, text)")
        .filter("text IS NOT NULL")
        .withColumn("declared", F.expr(f"{declared_types}[position]"))
    )
    numeric_cases = " ".join(
        f"WHEN '{dtype}' THEN cast({try_cast_text('text', dtype)} AS {D20})"
        for dtype in _NUMBER_TYPES
    )
    parsed = unpivoted.selectExpr(
        "*",
        f"CASE declared {numeric_cases} END AS number",
        f"if(declared = '{TIME}', {try_cast_text('text', TIME)}, NULL) AS time",
    )
    stats = parsed.groupBy("position").agg(
        F.count_if(F.col("text") != "").alias("filled"),
        (F.count("number") + F.count("time")).alias("converted"),
        F.max(F.length("text")).alias("max_length"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )
    fields = raw.selectExpr("count(*) AS records").selectExpr(
        "records", f"posexplode({_string_array_sql(FIELDS)}) AS (position, field_name)"
    )
    parsable_count = f"if({declared_types}[position] = '{TEXT}', filled, converted)"
    return (
        fields.join(stats, "position", "left")
        .fillna(0, ["filled", "converted"])
        .selectExpr(
            "field_name",
            "position + 1 AS field_position",
            "records - filled AS missing_rows",
            f"filled - {parsable_count} AS unreadable_rows",
            f"{parsable_count} AS readable_rows",
            "max_length",
            "min_number",
            "max_number",
            "min_time",
            "max_time",
        )
    )


def field_drift(
    old: DataFrame, new: DataFrame, tolerance: Fraction = Fraction(3, 100)
) -> DataFrame:
    """Compare each field's missing and unparsable rates between two sets of raw records.

    A field has ``drifted`` if either rate changed by more than ``tolerance``, in exact arithmetic.
    """
    metrics = ("missing", "unreadable")

    def get_counts(raw: DataFrame, side: str) -> DataFrame:
        return field_profile(raw).selectExpr(
            "field_name",
            *(f"{metric}_rows AS {side}_{metric}" for metric in metrics),
            f"missing_rows + unreadable_rows + readable_rows AS {side}_records",
        )

    def multiply(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(17,0)") * F.col(right).cast("decimal(17,0)")

    def has_drifted(metric: str) -> Column:
        diff = F.abs(
            multiply(f"old_{metric}", "new_records")
            - multiply(f"new_{metric}", "old_records")
        )
        threshold = multiply("old_records", "new_records") * tolerance.numerator
        return diff * tolerance.denominator > threshold

    joined = get_counts(old, "old").join(get_counts(new, "new"), "field_name")
    return joined.select(
        "field_name",
        *(
            F.try_divide(f"{side}_{metric}", f"{side}_records").alias(
                f"{side}_{metric}"
            )
            for metric in metrics
            for side in ("old", "new")
        ),
        (has_drifted("missing") | has_drifted("unreadable")).alias("drifted"),
    )


def reject_causes_by_gateway(raw: DataFrame) -> DataFrame:
    """Return the count, charges and share of invalid records per gateway, local day and cause."""
    records = raw.selectExpr(
        *typed_columns("main_node", "debit_amount"),
        f"{clock.utc_date(cast_field('cust_local_start_date'))} AS local_day",
        f"""CASE {validation.VALIDATION_STATUS_EXPR}
            WHEN 'rejected' THEN coalesce({validation.FIRST_MISSING_FIELD}, 'billcycle_prefix')
            WHEN 'accepted' THEN NULL
            ELSE 'unclassified' END AS cause""",
    )
    causes = records.groupBy("main_node", "local_day", "cause").agg(
        F.count("*").alias("bad_rows"), *totals("debit_amount")
    )
    total_rows = F.sum("bad_rows").over(Window.partitionBy("main_node", "local_day"))
    return causes.withColumn("bad_share", F.col("bad_rows") / total_rows).filter(
        "cause IS NOT NULL"
    )


def decoded_locations(accepted: DataFrame) -> DataFrame:
    """Decode each distinct location into its components, deriving eNodeB and cell from the ECI."""
    with_location = accepted.filter(f"NOT {is_missing('calling_cell_id')}")
    locations = with_location.groupBy("calling_cell_id").agg(
        F.count("*").alias("record_count")
    )
    exprs = derived.LOCATION_EXPRS | derived.split_eci(RADIO_SOURCES["eci"])
    return locations.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
