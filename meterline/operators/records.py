"""Casting, enrichment and validation of raw records, shared by batch and streaming jobs.

Every output is one filter and one projection over the raw text, so no expression depends on a
column that another has already cast, and Catalyst prunes the columns a caller does not use.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import clock, derived, validation
from meterline.functions.casts import cast_field
from meterline.layout import (
    ACCEPTED,
    FIELDS,
    LOCAL_START_COL,
    MANDATORY_FIELDS,
    REJECTED,
)
from meterline.operators.packing import expose_fields, pack, unpack
from meterline.operators.placement import repartition_for_write

# A fixed datetime, the name of a per-row timestamp column, or None for the current time.
LoadTime = datetime | str | None

FILENAME_SOURCES = {
    "path": derived.base_name("raw_filename"),
    "whole-path": "raw_filename",
    "field": derived.UPSTREAM_FILENAME_EXPR,
}
RADIO_SOURCES = {
    "cell": derived.SHORT_ECI_EXPR,
    "eci": derived.eci_or_null(derived.LOCATION_EXPRS["eci"]),
    "either": derived.ECI_EXPR,
}


@dataclass(frozen=True)
class FieldCorrection:
    """A conditional override for parsing a field, as SQL expressions over the raw record.

    Where ``applies`` is true, the field is set to ``value``; other rows keep the existing cast.
    """

    field: str
    applies: str
    value: str

    def __post_init__(self) -> None:
        if self.field not in FIELDS or self.field in (
            *MANDATORY_FIELDS,
            LOCAL_START_COL,
            "filename",
        ):
            raise ValueError(
                f"{self.field} is no field, or decides where a record is stored"
            )


@dataclass(frozen=True)
class Enrichment:
    """Options for populating the derived columns.

    ``filename_source``: store the name of the delivered file (``path``), its path within the
    landing directory (``whole-path``), or the name of the gateway's export file, which is the
    record's last field (``field``).

    ``radio_source``: decode ``enodeb`` and ``cell_id`` from a short ``calling_cell_id``
    (``cell``), from the cell identity inside a full-length one (``eci``) or from ``either``.

    ``corrections``: per-field parsing overrides; later entries take precedence.
    """

    filename_source: str = "path"
    radio_source: str = "cell"
    corrections: tuple[FieldCorrection, ...] = ()

    def __post_init__(self) -> None:
        if self.filename_source not in FILENAME_SOURCES:
            raise ValueError(f"filename_source must be one of {list(FILENAME_SOURCES)}")
        if self.radio_source not in RADIO_SOURCES:
            raise ValueError(f"radio_source must be one of {list(RADIO_SOURCES)}")


DEFAULT_ENRICHMENT = Enrichment()


def _provenance_exprs(load_time: LoadTime, enrichment: Enrichment) -> dict[str, str]:
    filename_expr = {"filename": FILENAME_SOURCES[enrichment.filename_source]}
    if isinstance(load_time, str):
        return filename_expr | derived.build_load_audit_exprs(load_time)
    load_time = clock.resolve_datetime(load_time)
    # A timestamp literal is inlined in the generated code, so every micro-batch would recompile
    # and warm up the projection for all columns. A row-dependent string expression avoids this.
    micros = f"concat('{clock.to_micros(load_time)}', substr(ifnull(raw_filename, ''), 1, 0))"
    timestamp_expr = {
        "load_processing_timestamp": derived.to_processing_timestamp(
            f"timestamp_micros(bigint({micros}))"
        )
    }
    return (
        filename_expr
        | derived.build_load_audit_exprs(clock.timestamp_literal(load_time))
        | timestamp_expr
    )


def typed_columns(
    *names: str, load_time: LoadTime = None, enrichment: Enrichment = DEFAULT_ENRICHMENT
) -> list[str]:
    """Build ``selectExpr`` arguments that derive the named accepted columns from a raw record."""
    exprs = {
        **{field: cast_field(field) for field in FIELDS},
        "fu_charging_offer_id": "nullif(fu_charging_offer_id, '')",
        "imei_str": "imei",
        **derived.SESSION_EXPRS,
        **derived.LOCATION_EXPRS,
        **derived.split_eci(RADIO_SOURCES[enrichment.radio_source]),
        **derived.PERIOD_EXPRS,
        **_provenance_exprs(load_time, enrichment),
    }
    for correction in enrichment.corrections:
        value = f"try_cast({correction.value} AS {FIELDS[correction.field]})"
        exprs[correction.field] = (
            f"if({correction.applies}, {value}, {exprs[correction.field]})"
        )
    return [f"{exprs[name]} AS {name}" for name in names]


def typed_records(
    raw: DataFrame,
    load_time: LoadTime = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Project every record, valid or not, to the 436-column accepted schema."""
    columns = typed_columns(
        *ACCEPTED.columns, load_time=load_time, enrichment=enrichment
    )
    return raw.selectExpr(*columns)


def labelled_records(
    raw: DataFrame,
    load_time: LoadTime = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
    error_type: str = validation.FIRST_MISSING_FIELD,
) -> DataFrame:
    """Project every record to the 421-column rejected schema: raw text and the failing field."""
    exprs = {"error_type": error_type, **_provenance_exprs(load_time, enrichment)}
    return raw.selectExpr(
        *(f"{exprs.get(name, name)} AS {name}" for name in REJECTED.columns)
    )


def accepted_records(
    raw: DataFrame,
    load_time: LoadTime = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Cast and enrich the records whose six mandatory fields are parsable."""
    return typed_records(raw.filter(validation.IS_ACCEPTED), load_time, enrichment)


def rejected_records(
    raw: DataFrame,
    load_time: LoadTime = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Return the records that lack a mandatory field or a bill-cycle prefix, as raw text.

    ``error_type`` is null for a record that fails only the prefix check.
    """
    return labelled_records(raw.filter(validation.IS_REJECTED), load_time, enrichment)


def rejected_as_raw(rejected: DataFrame) -> DataFrame:
    """Convert stored rejected records back to the raw schema, using ``filename`` as the path."""
    return rejected.selectExpr(*FIELDS, "filename AS raw_filename")


def unclassified_records(raw: DataFrame) -> DataFrame:
    """Return records that are neither accepted nor rejected, with their first unparsable field."""
    unclassified = raw.filter(validation.IS_UNCLASSIFIED)
    return unclassified.withColumn(
        "first_unreadable", F.expr(validation.FIRST_UNPARSABLE_FIELD)
    )


def accepted_for_storage(
    raw: DataFrame,
    load_time: LoadTime = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Return ``accepted_records`` for plain or packed input, applying ``repartition_for_write``.

    The shuffle runs before casting because raw rows are half the size, and so that casting is
    spread over many tasks even when the input is a few large files.
    """
    valid = expose_fields(raw, [*MANDATORY_FIELDS, LOCAL_START_COL]).filter(
        validation.IS_ACCEPTED
    )
    by_hour = repartition_for_write(
        pack(valid, *typed_columns("event_hour")), ["event_hour"]
    )
    return typed_records(unpack(by_hour), load_time, enrichment)


def rejected_for_storage(
    raw: DataFrame,
    load_time: LoadTime = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Return ``rejected_records`` for plain or packed input, in evenly sized partitions."""
    return labelled_records(
        _filter_and_rebalance(raw, validation.IS_REJECTED), load_time, enrichment
    )


def unclassified_for_storage(
    raw: DataFrame,
    load_time: LoadTime = None,
    enrichment: Enrichment = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Return unclassified records in the rejected schema, labelled by first unparsable field."""
    unclassified = _filter_and_rebalance(raw, validation.IS_UNCLASSIFIED)
    return labelled_records(
        unclassified, load_time, enrichment, validation.FIRST_UNPARSABLE_FIELD
    )


# The transform applied before writing, by validation status.
STORAGE_TRANSFORMS = {
    "accepted": accepted_for_storage,
    "rejected": rejected_for_storage,
    "unclassified": unclassified_for_storage,
}


def _filter_and_rebalance(raw: DataFrame, condition: str) -> DataFrame:
    return unpack(
        expose_fields(raw, MANDATORY_FIELDS).filter(condition).hint("rebalance")
    )


def count_records_by_file(raw: DataFrame) -> DataFrame:
    """Count each file's records, in total and by validation status."""
    status_expr = f"{validation.VALIDATION_STATUS_EXPR} AS verdict"
    with_status = expose_fields(raw, MANDATORY_FIELDS).selectExpr(
        "raw_filename", status_expr
    )
    return with_status.groupBy("raw_filename").agg(
        F.count("*").alias("input_rows"),
        *(
            F.count_if(F.col("verdict") == status).alias(f"{status}_rows")
            for status in validation.VALIDATION_STATUSES
        ),
    )


def manifest_entries(raw: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Return one manifest row for each file with at least one record."""
    files = raw.select(F.col("raw_filename").alias("filename")).distinct()
    return files.withColumn("load_date", F.expr(clock.timestamp_literal(load_time)))
