"""Tests for the output of the export, month close and data release. All keys are synthetic."""

from __future__ import annotations

import csv
import hmac
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.jobs.export import export_by_brand
from meterline.jobs.month_close import Ledger, close_months
from meterline.operators.release import hmac_sha256
from meterline.plans.outbound import queries
from meterline.session import SECRET_SETTING
from meterline.sources.tables import SCHEMAS
from tests.compare import sql_rows, collect_sorted_tuples
from tests.feed import format_line, make_raw_df, make_record, utc

HOME_USAGE = """
    WITH located AS (
        SELECT *, coalesce(eci, if(regexp_full_match(calling_cell_id, ' *[+-]?[0-9]+ *'),
            try_cast(calling_cell_id AS INT), NULL))::BIGINT AS cell,
            if(cell BETWEEN 0 AND 268435455, cell // 256, NULL) AS station
        FROM accepted
        WHERE re_rating_times = 0 AND roam_state = 0 AND cust_local_start_date IS NOT NULL)
    SELECT calling_party_imsi, cust_local_start_date::DATE, event_hour, region_name, station,
        rating_group, total_flux
    FROM located LEFT JOIN radio_sites ON station::VARCHAR = radio_sites.enodeb"""


def test_export_writes_sorted_numbered_files_per_brand_with_control_totals(
    spark, tmp_path
):
    undated = make_record(9, start_date=None, url="é|b")
    duplicate = make_record(2, debit_amount=5)
    later = make_record(1, start_date="20240302000000", debit_amount="x")
    other_brand = make_record(3, be_id=" 102")
    unwritable = make_record(4, url='"')
    raw_df = make_raw_df(
        spark, later, duplicate, other_brand, duplicate, unwritable, undated
    )
    output_dir = tmp_path / "out"
    export_by_brand(raw_df, str(output_dir), lines_per_file=3)
    assert {
        str(file.relative_to(output_dir)): file.read_text()
        for file in output_dir.glob("*/*.add")
    } == {
        "brand_101/000001.add": f"{format_line(undated)}\n{format_line(duplicate)}\n{format_line(duplicate)}\n",
        "brand_101/000002.add": f"{format_line(later)}\n",
        "brand_102/000001.add": f"{format_line(other_brand)}\n",
    }
    control_files = (
        file.read_text().splitlines()
        for file in sorted(output_dir.glob("control/*.csv"))
    )
    entries = [entry for lines in control_files for entry in csv.DictReader(lines)]
    totals = [(entry["file_records"], entry["file_debit"]) for entry in entries]
    assert totals == [("3", "10"), ("1", "0"), ("1", "0")]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/set_aside"), "cdr_id"
    ) == [("4",)]
    with pytest.raises(FileExistsError):
        export_by_brand(raw_df, str(output_dir))


def test_closed_totals_are_immutable_and_adjustments_are_booked_once(spark, tmp_path):
    def make_charge(cdr_id, amount: int, filename: str, account_id: int = 1, **fields):
        fields |= {
            "debit_amount": amount,
            "raw_filename": filename,
            "default_acct_id": account_id,
        }
        return make_record(cdr_id, **fields)

    def run_month_close(as_of) -> list[tuple]:
        return collect_sorted_tuples(
            close_months(make_raw_df(spark, *records), landing_files_df, ledger, as_of)
        )

    arrivals = [
        ("on time", utc(2024, 4, 1, 11, 59), 1),
        ("late", utc(2024, 4, 1, 12), 1),
    ]
    landing_files_df = spark.createDataFrame(arrivals, SCHEMAS["landing_files"])
    ledger = Ledger(str(tmp_path))
    records = [
        make_charge(1, 10, "on time"),
        make_charge(2, 20, "on time"),
        make_charge(None, 7, "on time"),
    ]
    assert run_month_close(utc(2024, 4, 1)) == []
    assert run_month_close(utc(2024, 4, 2)) == [(202403, 1, 2, 30, 0, 0, 0, 30)]

    records += [
        make_charge(1, 10, "late"),
        make_charge(3, 5, "late"),
        make_charge(2, 26, "?", 2, re_rating_times=1),
    ]
    for _ in range(2):
        assert run_month_close(None) == [
            (202403, 1, 2, 30, 1, 5, -20, 15),
            (202403, 2, 0, 0, 0, 0, 26, 26),
        ]
    datasets = (ledger.closed, ledger.bookings, ledger.set_aside)
    assert [dataset.read(spark).count() for dataset in datasets] == [1, 2, 1]


def test_release_matches_reference_k_anonymity_generalisation(spark, data_dir, setting):
    expected = []
    remaining_rows = sql_rows(HOME_USAGE, data_dir)
    for level, (location_index, time_index) in enumerate([(4, 2), (4, 1), (3, 1)], 1):
        groups = defaultdict(list)
        for row in remaining_rows:
            groups[row[location_index], row[time_index]].append(row)
        remaining_rows = []
        for rows in groups.values():
            if len({imsi for imsi, *_ in rows}) < 5:
                remaining_rows += rows
                continue
            for imsi, day, hour, region, station, *usage in rows:
                pseudonym = hmac.new(
                    b"made-up key", f"{imsi} {day}".encode(), "sha256"
                ).hexdigest()
                generalised = (
                    hour if level == 1 else None,
                    region,
                    station if level < 3 else None,
                )
                expected.append((pseudonym, level, day, *generalised, *usage))
    setting(SECRET_SETTING, "made-up key")
    released_df = queries.pseudonymised_usage_release(spark, data_dir)
    assert Counter(collect_sorted_tuples(released_df)) == Counter(expected)
    assert remaining_rows and {row[1] for row in expected} >= {2, 3}


def test_hmac_with_long_key_matches_standard_library(spark):
    digest = spark.range(1).select(hmac_sha256(F.lit("é"), "k" * 65)).first()[0]
    assert digest == hmac.new(b"k" * 65, "é".encode(), "sha256").hexdigest()
