"""Schemas for the charging-record feed and its derived datasets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

TEXT = "string"
TIME = "timestamp"
D20 = "decimal(20,0)"
D10 = "decimal(10,0)"
D3 = "decimal(3,0)"
LONG = "bigint"
INT = "int"
SHORT = "smallint"
BYTE = "tinyint"

# Fields 1-51 of the feed, in feed order, with their declared types.
_HEADER_FIELDS = {
    "cdr_id": D20,
    "cdr_sub_id": D20,
    "cdr_type": TEXT,
    "split_cdr_reason": TEXT,
    "cdr_batch_id": D20,
    "src_rec_line_no": D10,
    "src_cdr_id": D20,
    "src_cdr_no": D20,
    "status": TEXT,
    "re_rating_times": D3,
    "create_date": TIME,
    "start_date": TIME,
    "end_date": TIME,
    "cust_local_start_date": TIME,
    "cust_local_end_date": TIME,
    "std_evt_type_id": D10,
    "evt_source_category": TEXT,
    "obj_type": TEXT,
    "obj_id": D20,
    "owner_cust_id": D20,
    "default_acct_id": D20,
    "pri_identity": LONG,
    "bill_cycle_id": INT,
    "service_category": BYTE,
    "usage_service_type": BYTE,
    "session_id": TEXT,
    "result_code": D10,
    "result_reason": TEXT,
    "be_id": LONG,
    "hot_seq": D10,
    "cp_id": D10,
    "recipient_number": LONG,
    "usage_measure_id": D10,
    "actual_usage": D20,
    "rate_usage": D20,
    "service_unit_type": D20,
    "usage_measure_id_2": D10,
    "actual_usage_2": D20,
    "rate_usage_2": D20,
    "service_unit_type_2": D10,
    "debit_amount": D20,
    "reserved_1": D20,
    "debit_from_prepaid": D20,
    "debit_from_advance_prepaid": D20,
    "debit_from_postpaid": D20,
    "debit_from_advance_postpaid": D20,
    "debit_from_credit_postpaid": D20,
    "total_tax": D20,
    "free_unit_amount_of_times": D20,
    "free_unit_amount_of_duration": D20,
    "free_unit_amount_of_flux": D20,
}

SLOT_NUMBERS = range(1, 11)

# Fields 52-351: each family repeats its fields once per slot, suffixed with the slot number.
_SLOT_FAMILIES = {
    "acct": {
        "acct_id": D20,
        "acct_balance_id": D20,
        "balance_type": D20,
        "cur_balance": D20,
        "chg_balance": D20,
        "currency_id": D10,
        "oper_type_acct": D10,
    },
    "fu": {
        "fu_own_type": TEXT,
        "fu_own_id": D20,
        "free_unit_id": D20,
        "free_unit_type": D20,
        "cur_amount": D20,
        "chg_amount": D20,
        "fu_measure_id": D10,
        "oper_type_fu": D10,
    },
    "ba": {
        "acct_id_ba": D20,
        "acct_balance_id_ba": D20,
        "balance_type_ba": D20,
        "bonus_amount_ba": D20,
        "current_balance_ba": D20,
        "currency_id_ba": D10,
        "oper_type_ba": D10,
    },
    "bfu": {
        "fu_own_type_bfu": TEXT,
        "fu_own_id_bfu": D20,
        "free_unit_type_bfu": D20,
        "free_unit_id_bfu": D20,
        "bonus_amount_bfu": D20,
        "current_amount_bfu": D20,
        "fu_measure_id_bfu": D10,
        "oper_type_bfu": D10,
    },
}

# Fields 352-417, in feed order, with their declared types.
_SERVICE_FIELDS = {
    "calling_party_number": LONG,
    "apn": TEXT,
    "url": TEXT,
    "calling_party_imsi": LONG,
    "access_network_address": TEXT,
    "ggsn_address": TEXT,
    "calling_roam_info": INT,
    "calling_cell_id": TEXT,
    "timestamp_of_sgsn": TIME,
    "timezone_of_sgsn": D10,
    "bearer_capability": TEXT,
    "charging_time": TIME,
    "total_flux": D20,
    "up_flux": D20,
    "down_flux": D20,
    "elapse_duration": D10,
    "imei": LONG,
    "service_id": TEXT,
    "sp_id": TEXT,
    "category_id": TEXT,
    "content_id": TEXT,
    "qos": TEXT,
    "bearer_protocol_type": D10,
    "start_timestamp": TIME,
    "stop_timestamp": TIME,
    "charging_id": TEXT,
    "transition_id": TEXT,
    "service_level": D10,
    "brand_id": D20,
    "main_offering_id": D20,
    "charging_party_number": LONG,
    "pay_type": BYTE,
    "charging_type": BYTE,
    "roam_state": BYTE,
    "calling_home_country_code": D10,
    "calling_home_area_number": D10,
    "calling_home_network_code": D10,
    "calling_roam_country_code": D10,
    "calling_roam_area_number": D10,
    "calling_roam_network_code": D10,
    "service_type": TEXT,
    "calling_network_type": TEXT,
    "calling_vpn_top_group_number": TEXT,
    "calling_vpn_group_number": TEXT,
    "online_charging_flag": BYTE,
    "start_time_of_billcycle": TIME,
    "last_effect_offering": D20,
    "dt_discount": D10,
    "rating_group": D10,
    "home_zone_id": D10,
    "special_zone_id": D10,
    "data_zone_id": D10,
    "main_balance_info": TEXT,
    "chg_balance_info": TEXT,
    "chg_free_unit_info": TEXT,
    "user_state": TEXT,
    "group_pay_flag": D10,
    "rat_type": D10,
    "charge_party_indicator": TEXT,
    "roaming_zone_id": TEXT,
    "primary_offer_chg_amt": D20,
    "reserved_2": D20,
    "fu_charging_offer_id": TEXT,
    "fu_bonus_offer_id": TEXT,
    "filler": TEXT,
    "filename": TEXT,
}

# All 417 fields by position: name -> declared type.
FIELDS: dict[str, str] = {
    **_HEADER_FIELDS,
    **{
        f"{prefix}_{slot}": dtype
        for family in _SLOT_FAMILIES.values()
        for slot in SLOT_NUMBERS
        for prefix, dtype in family.items()
    },
    **_SERVICE_FIELDS,
}

# Fields required for a record to be accepted; the first missing one is reported as the error.
MANDATORY_FIELDS = (
    "start_time_of_billcycle",
    "calling_party_imsi",
    "calling_party_number",
    "main_offering_id",
    "rating_group",
    "be_id",
)

IMSI_COL = "calling_party_imsi"
PHONE_NUMBER_COL = "calling_party_number"
# The customer's local start time, used to partition accepted records.
LOCAL_START_COL = "cust_local_start_date"

RECORD_KEY = ("cdr_id", "cdr_sub_id")
VERSION_KEY = (*RECORD_KEY, "re_rating_times")

SESSION_PARTS = {
    "main_node": TEXT,
    "session_id_serial_1": TEXT,
    "session_id_serial_2": TEXT,
    "session_id_serial_3": TEXT,
}
AREA_PARTS = {"tai": TEXT, "mcc_tai": SHORT, "mnc_tai": SHORT, "tac": TEXT}
CELL_PARTS = {"ecgi": TEXT, "mcc_ecgi": SHORT, "mnc_ecgi": SHORT, "eci": D10}
RADIO_PARTS = {"enodeb": INT, "cell_id": SHORT}
LOAD_AUDIT_COLUMNS = {"load_processing_timestamp": TIME, "load_processing_hour": INT}


def get_fields_by_type(dtype: str) -> list[str]:
    """Return the names of the feed fields with the given declared type, in feed order."""
    return [name for name, field_type in FIELDS.items() if field_type == dtype]


@dataclass(frozen=True)
class Layout:
    """A dataset's schema as ordered, typed columns; partition columns come last."""

    types: dict[str, str]
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @cached_property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


def _insert_columns_after(
    columns: dict[str, str], after: str, new_columns: dict[str, str]
) -> dict[str, str]:
    items = list(columns.items())
    insert_index = list(columns).index(after) + 1
    return dict([*items[:insert_index], *new_columns.items(), *items[insert_index:]])


def _with_trailing_columns(
    columns: dict[str, str], trailing_columns: dict[str, str]
) -> dict[str, str]:
    return {
        name: dtype for name, dtype in columns.items() if name not in trailing_columns
    } | trailing_columns


def _build_accepted_layout() -> Layout:
    columns = _insert_columns_after(FIELDS, "session_id", SESSION_PARTS)
    columns = _insert_columns_after(
        columns, "calling_cell_id", AREA_PARTS | CELL_PARTS | RADIO_PARTS
    )
    trailing_columns = {
        "filename": TEXT,
        **LOAD_AUDIT_COLUMNS,
        "fu_bonus_offer_id": TEXT,
        "filler": TEXT,
        "imei_str": TEXT,
        "be_id": LONG,
        "billing_month": INT,
        "event_hour": INT,
    }
    return Layout(
        _with_trailing_columns(columns, trailing_columns),
        ("billing_month", "event_hour"),
    )


def _build_rejected_layout() -> Layout:
    trailing_columns = {
        "filename": TEXT,
        **LOAD_AUDIT_COLUMNS,
        "error_type": TEXT,
        "fu_bonus_offer_id": TEXT,
        "filler": TEXT,
        "load_error_date": INT,
    }
    return Layout(
        _with_trailing_columns(FEED.types, trailing_columns), ("load_error_date",)
    )


# Source file schema: every field is a string.
FEED = Layout(dict.fromkeys(FIELDS, TEXT))
# Raw record schema: the feed fields plus the source file path.
RAW = Layout(FEED.types | {"raw_filename": TEXT})
# Catalog table inserts are positional, so the column order of these two must not change.
ACCEPTED = _build_accepted_layout()
REJECTED = _build_rejected_layout()
MANIFEST = Layout({"filename": TEXT, "load_date": TIME})
