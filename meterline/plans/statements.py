"""Reference SQL for DuckDB, used to verify each query's result independently.

Each statement is stored next to its query's module, in a file named after the query. It is
written for clarity rather than scale, and may use the data directory's tables and these views:

- ``history``, ``landed``: raw records with their ``verdict``, ``error_type``, ``prefix_ok``
  and ``first_unreadable``, from ``cdr_records`` and from the input files of ``cdr_lines``
- ``typed``, ``landed_typed``: all of those records, cast and enriched
- ``accepted``, ``landed_accepted``: accepted records, retaining ``raw_filename``
- ``labelled``, ``landed_labelled``: all records with the columns of the rejected dataset
- ``feed_fields``: the name and position of each field
- ``history_values``, ``landed_values``: one row per record and field, raw and typed
- ``input_lines``, ``record_lines``, ``landed_raw``: the parsing steps from lines to raw records
- ``listing``, ``manifest``, ``register``, ``requests``: the other tables, with naive UTC timestamps
- ``typed_register``: the register with its subscriber fields cast to their declared types

``$typed(field)`` casts a raw field using the feed's rules, which are stricter than DuckDB's.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from meterline.layout import (
    D10,
    D20,
    FIELDS,
    INT,
    LONG,
    MANDATORY_FIELDS,
    SHORT,
    TEXT,
    TIME,
)

_INTEGER_PATTERN = r"\s*[+-]?[0-9]+\s*"
_DECIMAL_PATTERN = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_COMPACT_TIMESTAMP_PATTERN = r"[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


def _try_cast_sql(expr: str, data_type: str) -> str:
    if data_type == TEXT:
        return expr
    if data_type == TIME:
        format_check = f"regexp_full_match({expr}, '{_COMPACT_TIMESTAMP_PATTERN}') AND {expr} NOT LIKE '0000%'"
        return f"CASE WHEN {format_check} THEN try_strptime({expr}, '%Y%m%d%H%M%S') END"
    pattern = _DECIMAL_PATTERN if data_type.startswith("decimal") else _INTEGER_PATTERN
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {data_type}), NULL)"


def _first_failing_field_sql(failure_sql: Callable[[str], str]) -> str:
    return f"CASE {' '.join(f'WHEN {failure_sql(name)} THEN {name!r}' for name in MANDATORY_FIELDS)} END"


def _to_utc_sql(*columns: str) -> str:
    return ", ".join(f"make_timestamp(epoch_us({name})) AS {name}" for name in columns)


LOAD_STAMP = """
    TIMESTAMP '2024-03-10 21:15:00' AS load_processing_timestamp,
    2024031103 AS load_processing_hour"""

VALIDATED_RECORDS = f"""
    SELECT *,
        {_first_failing_field_sql(lambda name: f"coalesce({name}, '') = ''")} AS error_type,
        {_first_failing_field_sql(lambda name: f"{_try_cast_sql(name, FIELDS[name])} IS NULL")}
            AS first_unreadable,
        {_try_cast_sql("left(start_time_of_billcycle, 6)", INT)} IS NOT NULL AS prefix_ok,
        CASE WHEN error_type IS NOT NULL OR NOT prefix_ok THEN 'rejected'
             WHEN first_unreadable IS NULL THEN 'accepted'
             ELSE 'unclassified' END AS verdict
    FROM $records"""

_TYPED_FIELDS = ", ".join(
    f"{_try_cast_sql(f'r.{name}', data_type)} AS {name}"
    for name, data_type in FIELDS.items()
    if data_type != TEXT
)
_HEX_CELL = f"lpad(hex(({_try_cast_sql('calling_cell_id', INT)})::BIGINT), 7, '0')"
_LOCAL_START = _try_cast_sql("r.cust_local_start_date", TIME)

TYPED_RECORDS = f"""
    SELECT * EXCLUDE (error_type, first_unreadable, prefix_ok) REPLACE (
            {_TYPED_FIELDS},
            nullif(fu_charging_offer_id, '') AS fu_charging_offer_id,
            string_split(raw_filename, '/')[-1] AS filename),
        string_split(session_id, '.')[1] AS main_node,
        string_split(session_id, ';')[2] AS session_id_serial_1,
        string_split(session_id, ';')[3] AS session_id_serial_2,
        string_split(session_id, '-')[2] AS session_id_serial_3,
        calling_cell_id[1:16] AS tai,
        {_try_cast_sql("calling_cell_id[1:3]", SHORT)} AS mcc_tai,
        {_try_cast_sql("calling_cell_id[4:6]", SHORT)} AS mnc_tai,
        calling_cell_id[7:16] AS tac,
        calling_cell_id[17:32] AS ecgi,
        {_try_cast_sql("calling_cell_id[17:19]", SHORT)} AS mcc_ecgi,
        {_try_cast_sql("calling_cell_id[20:22]", SHORT)} AS mnc_ecgi,
        {_try_cast_sql("calling_cell_id[25:32]", D10)} AS eci,
        ('0x' || {_HEX_CELL}[1:5])::INT AS enodeb,
        ('0x' || {_HEX_CELL}[6:7])::SMALLINT AS cell_id,
        r.imei AS imei_str,
        strftime({_LOCAL_START}, '%Y%m')::INT AS billing_month,
        try_cast(strftime({_LOCAL_START}, '%Y%m%d%H') AS INT) AS event_hour,
        {LOAD_STAMP}
    FROM $records AS r"""

LABELLED_RECORDS = f"""
    SELECT * EXCLUDE (prefix_ok, raw_filename)
            REPLACE (string_split(raw_filename, '/')[-1] AS filename),
        {LOAD_STAMP},
        2024031103 AS load_error_date
    FROM $records"""

ACCEPTED_RECORDS = "SELECT * EXCLUDE (verdict) FROM $records WHERE verdict = 'accepted'"

_NUMBER_BY_TYPE = " ".join(
    f"WHEN '{data_type}' THEN ({_try_cast_sql('raw_value', data_type)})::{D20}"
    for data_type in dict.fromkeys(FIELDS.values())
    if data_type not in (TEXT, TIME)
)

FIELD_VALUES = f"""
    SELECT *,
        CASE declared_type {_NUMBER_BY_TYPE} END AS as_number,
        CASE declared_type WHEN '{TIME}' THEN {_try_cast_sql("raw_value", TIME)} END AS as_time,
        coalesce(raw_value, '') = '' AS is_missing,
        NOT is_missing AND declared_type != '{TEXT}' AND as_number IS NULL AND as_time IS NULL
            AS is_unreadable
    FROM (
        SELECT raw_filename, cdr_id, verdict,
            unnest(range(1, {len(FIELDS) + 1}))::INT AS field_position,
            unnest({list(FIELDS)}) AS field_name,
            unnest({list(FIELDS.values())}) AS declared_type,
            unnest([{", ".join(FIELDS)}]) AS raw_value
        FROM $records)"""

FEED_FIELDS = f"""
    SELECT unnest({list(FIELDS)}) AS field_name,
        unnest(range(1, {len(FIELDS) + 1}))::INT AS field_position"""

INPUT_LINES = r"""
    SELECT * FROM cdr_lines WHERE regexp_full_match(file_path, '[^/]+/[^/._][^/]*\.add')"""
RECORD_LINES = r"SELECT * FROM input_lines WHERE NOT regexp_full_match(line, '[\s\v]*')"

_FIELDS_BY_POSITION = ", ".join(
    f"""nullif(trim(pieces[{position}], '"'), '') AS {name}"""
    for position, name in enumerate(FIELDS, start=1)
)

PARSED_LINES = rf"""
    SELECT {_FIELDS_BY_POSITION}, file_path AS raw_filename
    FROM (
        SELECT file_path, regexp_extract_all(line || '|', '("[^"]*"|[^|]*)\|', 1) AS pieces
        FROM record_lines)"""

_TYPED_SUBSCRIBER = ", ".join(
    f"{_try_cast_sql(name, FIELDS[name])} AS {name}"
    for name in (
        "calling_party_imsi",
        "calling_party_number",
        "main_offering_id",
        "be_id",
    )
)

# In dependency order: a view may reference the views listed above it.
VIEWS = {
    "input_lines": INPUT_LINES,
    "record_lines": RECORD_LINES,
    "landed_raw": PARSED_LINES,
    "history": VALIDATED_RECORDS.replace("$records", "cdr_records"),
    "landed": VALIDATED_RECORDS.replace("$records", "landed_raw"),
    "typed": TYPED_RECORDS.replace("$records", "history"),
    "landed_typed": TYPED_RECORDS.replace("$records", "landed"),
    "accepted": ACCEPTED_RECORDS.replace("$records", "typed"),
    "landed_accepted": ACCEPTED_RECORDS.replace("$records", "landed_typed"),
    "labelled": LABELLED_RECORDS.replace("$records", "history"),
    "landed_labelled": LABELLED_RECORDS.replace("$records", "landed"),
    "feed_fields": FEED_FIELDS,
    "history_values": FIELD_VALUES.replace("$records", "history"),
    "landed_values": FIELD_VALUES.replace("$records", "landed"),
    "listing": f"SELECT * REPLACE ({_to_utc_sql('modified_at')}) FROM landing_files",
    "manifest": f"SELECT * REPLACE ({_to_utc_sql('load_date')}) FROM processed_files",
    "register": f"SELECT * REPLACE ({_to_utc_sql('valid_from', 'valid_to')}) FROM subscriptions",
    "typed_register": f"SELECT * REPLACE ({_TYPED_SUBSCRIBER}) FROM register",
    "requests": f"""
        SELECT * REPLACE ({_to_utc_sql("period_start", "period_end")},
            {_try_cast_sql("calling_party_number", LONG)} AS calling_party_number)
        FROM subscriber_requests""",
}

_FIELDS_AS_TEXT = (
    f"strftime({name}, '%Y%m%d%H%M%S')" if data_type == TIME else f"{name}::VARCHAR"
    for name, data_type in FIELDS.items()
)

# Macros for expressions that would take hundreds of lines to write out in a statement.
_SQL_MACROS = {
    "$raw_fields": f"[{', '.join(FIELDS)}]",
    "$typed_fields": f"[{', '.join(_FIELDS_AS_TEXT)}]",
    "$short_cell_number": _try_cast_sql("calling_cell_id", INT),
    "$mandatory_fields_are_readable": " AND ".join(
        f"{_try_cast_sql(name, FIELDS[name])} IS NOT NULL" for name in MANDATORY_FIELDS
    ),
}


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL with macros expanded, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    sql = sql_path.read_text(encoding="utf-8")
    for macro, expansion in _SQL_MACROS.items():
        sql = sql.replace(macro, expansion)
    return re.sub(
        r"\$typed\((\w+)\)",
        lambda match: _try_cast_sql(match[1], FIELDS[match[1]]),
        sql,
    )


def prepend_view_ctes(sql: str) -> str:
    """Make a statement self-contained by prepending the views it depends on as CTEs."""
    ctes: list[str] = []
    for name, view_sql in reversed(VIEWS.items()):
        if re.search(rf"\b(FROM|JOIN) {name}\b", " ".join([sql, *ctes])):
            ctes.insert(0, f"{name} AS NOT MATERIALIZED ({view_sql})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
