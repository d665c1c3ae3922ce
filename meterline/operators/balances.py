"""Unpivot and reconcile a record's 40 slots: balance debits, free-unit usage and bonuses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import validation
from meterline.functions.aggregates import AMOUNT_TYPE, total
from meterline.functions.casts import cast_field
from meterline.layout import RECORD_KEY, SLOT_NUMBERS, VERSION_KEY
from meterline.operators.hot_keys import time_bucket, with_previous_row
from meterline.operators.records import typed_columns

SLOT_FAMILIES = ("acct", "fu", "ba", "bfu")

# A fleet's SIMs share one balance, which can therefore change thousands of times per second.
_BLOCK_SECONDS = 300

# Maps each ledger column to its source field in each of the four slot families.
_LEDGER_SOURCES = {
    "owner_id": ("acct_id", "fu_own_id", "acct_id_ba", "fu_own_id_bfu"),
    "item_id": (
        "acct_balance_id",
        "free_unit_id",
        "acct_balance_id_ba",
        "free_unit_id_bfu",
    ),
    "item_type": (
        "balance_type",
        "free_unit_type",
        "balance_type_ba",
        "free_unit_type_bfu",
    ),
    "amount": ("chg_balance", "chg_amount", "bonus_amount_ba", "bonus_amount_bfu"),
    "remaining": (
        "cur_balance",
        "cur_amount",
        "current_balance_ba",
        "current_amount_bfu",
    ),
    "unit_id": ("currency_id", "fu_measure_id", "currency_id_ba", "fu_measure_id_bfu"),
    "oper_type": ("oper_type_acct", "oper_type_fu", "oper_type_ba", "oper_type_bfu"),
}


def _ledger_entry_sql(family: str, slot: int, columns: Sequence[str]) -> str:
    def get_source_field(column: str) -> str:
        return f"{_LEDGER_SOURCES[column][SLOT_FAMILIES.index(family)]}_{slot}"

    fields_sql = "".join(
        f", '{column}', {get_source_field(column)}" for column in columns
    )
    entry_sql = f"named_struct('family', '{family}', 'slot_no', {slot}{fields_sql})"
    return f"if({get_source_field('item_id')} IS NULL, NULL, {entry_sql})"


def slot_ledger(
    accepted: DataFrame,
    record_cols: Sequence[str] = VERSION_KEY,
    families: Sequence[str] = SLOT_FAMILIES,
    ledger_cols: Sequence[str] = tuple(_LEDGER_SOURCES),
) -> DataFrame:
    """Unpivot records into one row per populated slot, retaining ``record_cols``.

    Only the slot fields needed for the selected ``families`` and ``ledger_cols`` are read.
    """
    slot_exprs = (
        _ledger_entry_sql(family, slot, ledger_cols)
        for family in families
        for slot in SLOT_NUMBERS
    )
    packed = accepted.selectExpr(
        *record_cols, f"array({', '.join(slot_exprs)}) AS slots"
    )
    # explode_outer stops Catalyst from building the array a second time to check its size.
    entries = packed.select(*record_cols, F.explode_outer("slots").alias("slot"))
    return entries.filter("slot IS NOT NULL").select(*record_cols, "slot.*")


def debit_mismatches(raw: DataFrame) -> DataFrame:
    """Return accepted records whose totals do not match their slots or payment split."""

    def amount_sql(field: str) -> str:
        return f"coalesce({cast_field(field)}, 0)"

    def sum_sql(fields: Iterable[str]) -> str:
        return f"cast({' + '.join(map(amount_sql, fields))} AS {AMOUNT_TYPE})"

    amounts = raw.filter(validation.IS_ACCEPTED).selectExpr(
        "raw_filename",
        *typed_columns(*VERSION_KEY),
        f"{amount_sql('debit_amount')} AS debit_amount",
        f"{sum_sql(f'chg_balance_{slot}' for slot in SLOT_NUMBERS)} AS slot_debit",
        f"{sum_sql(['debit_from_prepaid', 'debit_from_postpaid'])} AS split_debit",
        f"{amount_sql('free_unit_amount_of_flux')} AS free_flux",
        f"{sum_sql(f'chg_amount_{slot}' for slot in SLOT_NUMBERS)} AS slot_free_flux",
    )
    return amounts.filter(
        "slot_debit != debit_amount OR split_debit != debit_amount OR slot_free_flux != free_flux"
    )


def continuity_breaks(accepted: DataFrame) -> DataFrame:
    """Return ledger entries whose opening balance differs from the previous closing balance."""
    record_cols = ["end_date", *RECORD_KEY]
    ledger = slot_ledger(
        accepted.filter("re_rating_times = 0"),
        record_cols,
        ["acct"],
        ["item_id", "remaining", "amount"],
    )
    order_by = [*record_cols, "remaining", "amount"]
    entries = ledger.select("item_id", *order_by).dropna().distinct()
    lagged = with_previous_row(
        entries, ["item_id"], order_by, time_bucket("end_date", _BLOCK_SECONDS)
    )
    return lagged.filter("remaining + amount != previous.remaining").selectExpr(
        "item_id AS acct_balance_id",
        *record_cols,
        "previous.remaining AS previous_balance",
        f"cast(remaining + amount AS {AMOUNT_TYPE}) AS opening_balance",
        f"cast(remaining + amount - previous.remaining AS {AMOUNT_TYPE}) AS difference",
    )


def bundle_exhaustion(accepted: DataFrame) -> DataFrame:
    """Return each data bundle's usage, remaining allowance and exhaustion time."""
    record_cols = ["end_date", *RECORD_KEY]
    ledger_cols = ["item_id", "remaining", "amount"]
    ledger = slot_ledger(accepted, record_cols, ["fu"], ledger_cols)
    entries = (
        ledger.select(*record_cols, *ledger_cols)
        .filter("end_date IS NOT NULL")
        .distinct()
    )
    remaining = F.col("remaining")
    recency = F.when(remaining.isNotNull(), F.struct("end_date", -remaining))
    return entries.groupBy(F.col("item_id").alias("free_unit_id")).agg(
        F.count("*").alias("draw_count"),
        total("amount").alias("used_amount"),
        F.min("end_date").alias("first_use"),
        F.max_by(remaining, recency).alias("remaining"),
        F.min(F.when(remaining <= 0, F.col("end_date"))).alias("exhausted_at"),
    )
