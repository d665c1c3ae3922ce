"""Builders for records and landed files. All subscribers, devices and hosts are synthetic."""

from __future__ import annotations

import itertools
import os
import time
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterline.layout import FEED, RAW

Record = dict[str, str | None]

RAW_SCHEMA = pa.schema([(name, pa.string()) for name in RAW.columns])

_VALID_RECORD = {
    "cdr_id": "1",
    "cdr_sub_id": "0",
    "re_rating_times": "0",
    "create_date": "20240301180500",
    "start_date": "20240301180000",
    "end_date": "20240301180100",
    "cust_local_start_date": "20240301120000",
    "start_time_of_billcycle": "20240301000000",
    "calling_party_imsi": "999010000000001",
    "calling_party_number": "999200000001",
    "main_offering_id": "7",
    "rating_group": "10",
    "be_id": "101",
    "roam_state": "0",
    "raw_filename": "20240301/a.add",
}
_ARRIVAL_TIMES = itertools.count(int(time.time()) - 86400)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_record(cdr_id: object = 1, **fields: object) -> Record:
    """Build a raw record from valid defaults, overridden by the given fields."""
    overrides = {"cdr_id": cdr_id, **fields}
    return _VALID_RECORD | {
        name: None if value is None else str(value) for name, value in overrides.items()
    }


def make_raw_table(records: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(records), RAW_SCHEMA)


def make_raw_df(spark: SparkSession, *records: Record) -> DataFrame:
    return spark.createDataFrame(make_raw_table(records))


def format_line(fields: Record) -> str:
    values = (fields.get(name) or "" for name in FEED.columns)
    return "|".join(f'"{value}"' if "|" in value else value for value in values)


def land(landing_dir: Path, path: str, *content: Record | str) -> None:
    """Atomically write records or literal lines to a file, with an mtime later than prior files."""
    file = landing_dir / path
    file.parent.mkdir(parents=True, exist_ok=True)
    temp_file = file.with_name(".unfinished")
    lines = (item if isinstance(item, str) else format_line(item) for item in content)
    temp_file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    os.utime(temp_file, (next(_ARRIVAL_TIMES),) * 2)
    temp_file.rename(file)
