"""Tests for the load rules on hand-picked synthetic values, many deliberately malformed."""

from __future__ import annotations

import pytest

from meterline.functions import validation
from meterline.layout import MANDATORY_FIELDS
from meterline.operators import records
from meterline.operators.packing import pack, unpack
from meterline.operators.records import Enrichment
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.feed import make_raw_df, make_raw_table, make_record, utc


def parse_field_values(spark, field: str, raw_values, *columns: str, **options) -> dict:
    """Map each raw value of ``field`` to its parsed result in the given accepted columns."""
    raw_df = make_raw_df(
        spark, *(make_record(**{field: raw_value}) for raw_value in raw_values)
    )
    typed_rows = (
        raw_df.selectExpr(*records.typed_columns(*columns, **options))
        .toArrow()
        .to_pylist()
    )
    parsed_values = (
        tuple(row.values()) if len(columns) > 1 else row[columns[0]]
        for row in typed_rows
    )
    return dict(zip(raw_values, parsed_values))


@pytest.mark.parametrize(
    ("field", "readable", "unreadable"),
    [
        (
            "be_id",
            {" 12 ": 12, "+7": 7, "-0": 0, f"{2**63 - 1}": 2**63 - 1},
            ["12.0", f"{2**63}"],
        ),
        ("bill_cycle_id", {"2147483647": 2**31 - 1}, ["2147483648", "1e3"]),
        ("pay_type", {"-128": -128, "\t\x0b5\x0c\r\n": 5}, ["128"]),
        (
            "total_flux",
            {"12.5": 13, "-12.5": -13, "1e3": 1000, "9" * 20: 10**20 - 1},
            ["1e20"],
        ),
        ("rating_group", {"9" * 10: 10**10 - 1}, ["9999999999.5"]),
        ("re_rating_times", {"999": 999}, ["1000", "NaN"]),
        (
            "start_date",
            {
                "20240229235959": utc(2024, 2, 29, 23, 59, 59),
                "19700101000000": utc(1970, 1, 1),
            },
            [
                "20230229000000",
                "20240301240000",
                "20240301120000x",
                " 2024030112000",
                "202403",
            ],
        ),
    ],
)
def test_casting_returns_value_or_null_without_raising(
    spark, field, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None, "", " ", "n/a", "\\N"])
    expected |= dict.fromkeys(["12\x1a", "\x0112", "12\x7f", "\x00 12"])
    assert parse_field_values(spark, field, expected, field) == expected


def test_empty_string_becomes_null_only_for_charging_offer(spark):
    offer_column = "fu_charging_offer_id"
    assert parse_field_values(spark, offer_column, ["", " "], offer_column) == {
        "": None,
        " ": " ",
    }
    assert parse_field_values(spark, "apn", ["", " "], "apn") == {"": "", " ": " "}


def test_parses_session_id_components(spark):
    expected = {
        "gw01.core.example;1709;1105-5": ("gw01", "1709", "1105-5", "5"),
        "a-b;;": ("a-b;;", "", "", "b;;"),
        "": ("", None, None, None),
        None: (None, None, None, None),
    }
    serial_columns = (f"session_id_serial_{n}" for n in "123")
    assert (
        parse_field_values(spark, "session_id", expected, "main_node", *serial_columns)
        == expected
    )


FULL_LOCATION = "999001" + "0000004711" + "998002" + "00" + "27447297"


def test_parses_location_components(spark):
    expected = {
        FULL_LOCATION: (FULL_LOCATION[:16], 999, 1, "0000004711", 998, 2, 27447297),
        "12345": ("12345", 123, 45, "", None, None, None),
    }
    columns = ("tai", "mcc_tai", "mnc_tai", "tac", "mcc_ecgi", "mnc_ecgi", "eci")
    assert parse_field_values(spark, "calling_cell_id", expected, *columns) == expected


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "cell",
            {
                "27447297": (107216, 1),
                FULL_LOCATION: (None, None),
                "0" * 31 + "5": (0, 5),
            },
        ),
        ("cell", {"-1": (0xFFFFF, 0xFF), f"{0x12345678}": (0x12345, 0x67)}),
        ("eci", {"27447297": (None, None), FULL_LOCATION: (107216, 1)}),
        (
            "either",
            {"27447297": (107216, 1), FULL_LOCATION: (107216, 1), "-1": (None, None)},
        ),
    ],
)
def test_derives_enodeb_and_cell_id(spark, source, expected):
    enrichment = Enrichment(radio_source=source)
    actual = parse_field_values(
        spark, "calling_cell_id", expected, "enodeb", "cell_id", enrichment=enrichment
    )
    assert actual == expected


def test_imei_string_preserves_leading_zeros(spark):
    assert parse_field_values(spark, "imei", ["0012"], "imei", "imei_str") == {
        "0012": (12, "0012")
    }


def test_partition_columns_use_local_time(spark):
    expected = {"20240229235959": (202402, 2024022923), "20240230000000": (None, None)}
    actual = parse_field_values(
        spark, "cust_local_start_date", expected, "billing_month", "event_hour"
    )
    assert actual == expected


def test_time_offset_applies_only_to_load_timestamp(spark):
    audit_columns = (
        "load_processing_timestamp",
        "load_processing_hour",
        "load_error_date",
    )
    actual = parse_field_values(
        spark, "apn", ["a"], *audit_columns, load_time=utc(2024, 3, 11, 3, 15)
    )
    assert actual == {"a": (utc(2024, 3, 10, 21, 15), 2024031103, 2024031103)}


def test_filename_can_be_derived_from_last_field(spark):
    expected = {"/export/x.unl": "x.unl", "x.unl": "", None: None}
    enrichment = Enrichment(filename_source="field")
    assert (
        parse_field_values(
            spark, "filename", expected, "filename", enrichment=enrichment
        )
        == expected
    )
    assert set(
        parse_field_values(spark, "filename", expected, "filename").values()
    ) == {"a.add"}


def test_invalid_enrichment_option_raises():
    with pytest.raises(ValueError, match="radio_source"):
        Enrichment(radio_source="tower")


def test_validation_status_and_first_missing_field(spark):
    cases = [
        ({}, "accepted", None),
        ({"cust_local_start_date": "soon"}, "accepted", None),
        ({"start_time_of_billcycle": "March"}, "rejected", None),
        ({"calling_party_imsi": "n/a", "be_id": None}, "rejected", "be_id"),
        ({"calling_party_imsi": " "}, "unclassified", None),
        ({"start_time_of_billcycle": "202403"}, "unclassified", None),
        *(
            (dict.fromkeys(MANDATORY_FIELDS[index:], ""), "rejected", field)
            for index, field in enumerate(MANDATORY_FIELDS)
        ),
    ]
    raw_df = make_raw_df(
        spark, *(make_record(n, **fields) for n, (fields, _, _) in enumerate(cases))
    )
    actual = collect_sorted_tuples(
        raw_df,
        "int(cdr_id)",
        validation.VALIDATION_STATUS_EXPR,
        validation.FIRST_MISSING_FIELD,
    )
    assert actual == [(n, status, field) for n, (_, status, field) in enumerate(cases)]


def test_pack_unpack_round_trip(spark):
    rows = [make_record(apn="", url="é😀"), {"raw_filename": "a/b.add"}]
    assert_same_rows(
        unpack(pack(pack(make_raw_df(spark, *rows)))), make_raw_table(rows)
    )
