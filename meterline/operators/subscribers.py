"""Joins of usage records with the subscriber register and subscriber requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.aggregates import sums, totals
from meterline.functions.casts import is_missing, cast_field
from meterline.functions.validation import IS_ACCEPTED
from meterline.layout import PHONE_NUMBER_COL, IMSI_COL, VERSION_KEY
from meterline.operators.hot_keys import skew_safe_semi_join
from meterline.operators.periods import (
    join_covering_periods,
    aggregate_covering_periods,
)
from meterline.operators.records import typed_columns

REGISTER_FIELDS = (IMSI_COL, PHONE_NUMBER_COL, "main_offering_id", "be_id")


def requested_periods(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests of the given kind, with the phone number cast as in accepted records."""
    periods = requests.filter(F.col("request_kind") == kind).selectExpr(
        "request_id",
        f"{cast_field(PHONE_NUMBER_COL)} AS {PHONE_NUMBER_COL}",
        "period_start AS since",
        "period_end AS until",
    )
    return periods.dropna(subset=[PHONE_NUMBER_COL])


def itemised_usage(accepted: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct record versions matching each itemisation request's number and period."""
    item_cols = [
        *VERSION_KEY,
        "start_date",
        "rating_group",
        "total_flux",
        "debit_amount",
    ]
    periods = requested_periods(requests, "itemise")
    usage = skew_safe_semi_join(
        accepted.select(PHONE_NUMBER_COL, *item_cols), periods, PHONE_NUMBER_COL
    ).distinct()
    usage = usage.withColumn("moment", F.col("start_date"))
    matches = join_covering_periods(usage, periods, [PHONE_NUMBER_COL])
    return usage.join(matches, [PHONE_NUMBER_COL, "moment"]).select(
        "request_id", *item_cols
    )


def timestamps_to_erase(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct pairs of phone number and ``moment`` covered by an erasure request.

    A null timestamp could fall in any period, so it matches every request for its number.
    """
    periods = requested_periods(requests, "erase")
    dated = aggregate_covering_periods(
        events, periods, [PHONE_NUMBER_COL], request_id=(F.min, "request_id")
    )
    undated = (
        events.select(PHONE_NUMBER_COL, "moment").filter("moment IS NULL").distinct()
    )
    return dated.drop("request_id").unionByName(
        undated.join(periods, PHONE_NUMBER_COL, "semi")
    )


def fill_from_register(raw: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Fill missing subscriber fields from the register as of each raw record's start time.

    Records are looked up by IMSI or, if that is missing, by phone number, unless the number
    belonged to several SIMs at the time. The most recently started subscription is used. Adds the
    columns ``subscription_id`` and ``now_accepted``.
    """
    join_keys = ["_by_sim", "_identity"]
    entry = F.struct("valid_from", "subscription_id", *REGISTER_FIELDS)
    periods = subscriptions.select(
        F.expr(
            f"stack(2, true, {IMSI_COL}, false, {PHONE_NUMBER_COL}) AS (_by_sim, _identity)"
        ),
        F.col("valid_from").alias("since"),
        F.col("valid_to").alias("until"),
        entry.alias("_entry"),
    ).filter("_identity != ''")
    keyed = raw.selectExpr(
        "*",
        f"NOT {is_missing(IMSI_COL)} AS _by_sim",
        f"if({is_missing(IMSI_COL)}, {PHONE_NUMBER_COL}, {IMSI_COL}) AS _identity",
        f"{cast_field('start_date')} AS moment",
    )
    matches = aggregate_covering_periods(
        keyed,
        periods,
        join_keys,
        _entry=(F.max, "_entry"),
        lowest_sim=(F.min, f"_entry.{IMSI_COL}"),
        highest_sim=(F.max, f"_entry.{IMSI_COL}"),
    )
    unambiguous = matches.filter("lowest_sim <=> highest_sim").select(
        *join_keys, "moment", "_entry"
    )
    fill_exprs = {
        field: f"if({is_missing(field)}, coalesce(_entry.{field}, {field}), {field}) AS {field}"
        for field in REGISTER_FIELDS
    }
    filled = keyed.join(unambiguous, [*join_keys, "moment"], "left").selectExpr(
        *(fill_exprs.get(name, name) for name in raw.columns),
        "_entry.subscription_id",
    )
    return filled.withColumn("now_accepted", F.expr(IS_ACCEPTED))


def register_mismatches(accepted: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Aggregate usage and charges that do not match the register, by SIM and ``finding``.

    Each record's original version is compared with its SIM's most recently started subscription
    active at the record's start time. The finding is ``unregistered`` if there is none; otherwise
    it names the first of phone number, plan and brand that differs from the register.
    """
    dated = accepted.filter("re_rating_times = 0 AND start_date IS NOT NULL")
    usage = dated.groupBy(*REGISTER_FIELDS, F.col("start_date").alias("moment")).agg(
        F.count("*").alias("record_count"), *totals("total_flux", "debit_amount")
    )
    register_exprs = ", ".join(typed_columns(*REGISTER_FIELDS))
    periods = subscriptions.selectExpr(
        *typed_columns(IMSI_COL),
        "valid_from AS since",
        "valid_to AS until",
        f"struct(valid_from, subscription_id, {register_exprs}) AS entry",
    )
    entries = aggregate_covering_periods(
        usage, periods, [IMSI_COL], entry=(F.max, "entry")
    )
    finding = F.when(F.col("entry").isNull(), "unregistered")
    for field in REGISTER_FIELDS[1:]:
        finding = finding.when(F.col(field) != F.col(f"entry.{field}"), field)
    with_findings = usage.join(entries, [IMSI_COL, "moment"], "left").withColumn(
        "finding", finding
    )
    return (
        with_findings.filter("finding IS NOT NULL")
        .groupBy(IMSI_COL, "finding")
        .agg(
            *sums("record_count"),
            *totals("total_flux", "debit_amount"),
            F.min("moment").alias("first_start"),
            F.max("moment").alias("last_start"),
        )
    )
