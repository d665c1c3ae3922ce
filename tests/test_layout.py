from collections import Counter

from meterline import layout
from meterline.layout import ACCEPTED, FEED, FIELDS, REJECTED


def test_feed_schema_has_expected_field_counts_by_type():
    assert Counter(FIELDS.values()) == {
        layout.D20: 232,
        layout.D10: 105,
        layout.D3: 1,
        layout.TIME: 10,
        layout.LONG: 7,
        layout.BYTE: 6,
        layout.INT: 2,
        layout.TEXT: 54,
    }


def test_raw_column_order_matches_sample(spark, sample_dir):
    assert (
        spark.read.parquet(f"{sample_dir}/cdr_records.parquet").columns
        == layout.RAW.columns
    )


def test_accepted_column_order_is_stable():
    columns = ACCEPTED.columns
    assert len(columns) == 436
    assert columns[25:30] == [
        "session_id",
        "main_node",
        *(f"session_id_serial_{n}" for n in "123"),
    ]
    location_columns = "calling_cell_id tai mcc_tai mnc_tai tac ecgi mcc_ecgi mnc_ecgi eci enodeb cell_id"
    assert columns[361:372] == location_columns.split()
    assert columns[-9:] == [
        "filename",
        "load_processing_timestamp",
        "load_processing_hour",
        "fu_bonus_offer_id",
        "filler",
        "imei_str",
        "be_id",
        "billing_month",
        "event_hour",
    ]


def test_rejected_column_order_is_stable():
    assert REJECTED.columns == [
        *FEED.columns[:414],
        "filename",
        "load_processing_timestamp",
        "load_processing_hour",
        "error_type",
        "fu_bonus_offer_id",
        "filler",
        "load_error_date",
    ]
