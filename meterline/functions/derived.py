"""Spark SQL expressions for columns derived from raw records on load, keyed by column name."""

from __future__ import annotations

from meterline.functions import clock
from meterline.functions.casts import try_cast_text, cast_field
from meterline.layout import AREA_PARTS, CELL_PARTS, INT, TEXT

# Hours subtracted from the load time to get the processing timestamp. Hour keys are not offset.
PROCESSING_OFFSET_HOURS = 6

FULL_LOCATION_LENGTH = 32
CELLS_PER_ENODEB = 256
MAX_ECI = 2**28 - 1

# Position of each component in a full-length calling_cell_id: (1-based start, length).
_LOCATION_SPANS = {
    "tai": (1, 16),
    "mcc_tai": (1, 3),
    "mnc_tai": (4, 3),
    "tac": (7, 10),
    "ecgi": (17, 16),
    "mcc_ecgi": (17, 3),
    "mnc_ecgi": (20, 3),
    "eci": (25, 8),
}

# Session id format: ``gateway.domain;serial;serial-serial``.
SESSION_EXPRS = {
    "main_node": "substring_index(session_id, '.', 1)",
    "session_id_serial_1": "get(split(session_id, ';'), 1)",
    "session_id_serial_2": "get(split(session_id, ';'), 2)",
    "session_id_serial_3": "get(split(session_id, '-'), 1)",
}


# A failed cast throws inside the JVM, making it 100x slower than a successful one. Each
# calling_cell_id format would fail the other format's casts, so those casts are skipped.
def _extract_location_part(name: str, data_type: str) -> str:
    start, length = _LOCATION_SPANS[name]
    part = f"substr(calling_cell_id, {start}, {length})"
    return (
        part
        if data_type == TEXT
        else f"if({part} = '', NULL, {try_cast_text(part, data_type)})"
    )


LOCATION_EXPRS = {
    name: _extract_location_part(name, data_type)
    for name, data_type in (AREA_PARTS | CELL_PARTS).items()
}

# The short calling_cell_id format contains only the cell identity (ECI).
SHORT_ECI_EXPR = f"if(calling_cell_id RLIKE '[1-9][0-9]{{10}}', NULL, {try_cast_text('calling_cell_id', INT)})"


def _local_time_prefix(num_digits: int) -> str:
    prefix = try_cast_text(f"substr(cust_local_start_date, 1, {num_digits})", INT)
    return f"if({cast_field('cust_local_start_date')} IS NULL, NULL, {prefix})"


PERIOD_EXPRS = {
    "billing_month": _local_time_prefix(6),
    "event_hour": _local_time_prefix(10),
}


def eci_or_null(value: str) -> str:
    """Cast a value to int if it fits in a 28-bit ECI, yielding null otherwise."""
    return f"if({value} BETWEEN 0 AND {MAX_ECI}, try_cast({value} AS int), NULL)"


# The ECI from either calling_cell_id format.
ECI_EXPR = eci_or_null(f"coalesce({LOCATION_EXPRS['eci']}, {SHORT_ECI_EXPR})")
ENODEB_EXPR = f"int({ECI_EXPR} div {CELLS_PER_ENODEB})"


def split_eci(eci: str) -> dict[str, str]:
    """Split an ECI's seven hex digits into the eNodeB id (first five) and cell id (last two).

    Values that are negative or wider than 28 bits are truncated to their first seven hex digits.
    """
    truncated_eci = f"int(conv(substr(hex({eci}), 1, 7), 16, 10))"
    return {
        "enodeb": f"int({truncated_eci} div {CELLS_PER_ENODEB})",
        "cell_id": f"smallint({truncated_eci} % {CELLS_PER_ENODEB})",
    }


def to_processing_timestamp(load_time: str) -> str:
    """Derive the processing timestamp by subtracting the fixed offset from the load time."""
    offset_micros = PROCESSING_OFFSET_HOURS * clock.SECONDS_PER_HOUR * 1_000_000
    return f"timestamp_micros(unix_micros({load_time}) - {offset_micros}L)"


def build_load_audit_exprs(load_time: str) -> dict[str, str]:
    """Build the load-time audit columns from a timestamp expression."""
    return {
        "load_processing_timestamp": to_processing_timestamp(load_time),
        "load_processing_hour": clock.hour_key(load_time),
        "load_error_date": clock.hour_key(load_time),
    }


def base_name(path: str) -> str:
    """Extract the substring after the last ``/``, or the whole string if there is none."""
    return f"substring_index({path}, '/', -1)"


# The gateway's export file name, from the record's last field; empty if that field is not a path.
UPSTREAM_FILENAME_EXPR = f"if(NOT contains(filename, '/'), '', {base_name('filename')})"
