"""Billing queries for subscriber charges, partner settlement and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import balances, billing, records, subscribers
from meterline.plans.inputs import read_accepted_history, read_history
from meterline.sources.tables import read_table


def monthly_number_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly usage and charges per phone number, using each record's latest version."""
    return billing.monthly_number_charges(read_accepted_history(spark, data_dir))


def offering_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, traffic and SIM counts by brand, plan and rating group, with subtotals."""
    return billing.offering_revenue(read_accepted_history(spark, data_dir))


def rerating_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the credits and additional charges to post for re-rated records."""
    return billing.rerating_adjustments(read_accepted_history(spark, data_dir))


def roaming_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate roaming usage by visited network and month."""
    return billing.roaming_settlement(read_accepted_history(spark, data_dir))


def fair_use_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each phone number reached 1 GiB in its bill cycle, and its subsequent usage."""
    return billing.fair_use_crossings(read_accepted_history(spark, data_dir))


def itemised_usage_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract itemised usage for the phone numbers and periods requested by subscribers."""
    requests = read_table(spark, data_dir, "subscriber_requests")
    return subscribers.itemised_usage(read_accepted_history(spark, data_dir), requests)


def slot_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the 300 slot columns into one row per balance movement."""
    return balances.slot_ledger(records.accepted_records(read_history(spark, data_dir)))


def debit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose charge or free-byte totals do not match their components."""
    return balances.debit_mismatches(read_history(spark, data_dir))


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance discontinuities between consecutive records (top-ups, losses or errors)."""
    return balances.continuity_breaks(read_accepted_history(spark, data_dir))


def bundle_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usage and exhaustion time of each data bundle."""
    return balances.bundle_exhaustion(read_accepted_history(spark, data_dir))


def register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage by SIMs with no subscription, or with a mismatched phone number, plan or brand."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return subscribers.register_mismatches(
        read_accepted_history(spark, data_dir), subscriptions
    )
