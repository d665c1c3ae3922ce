"""Charge and revenue reports that avoid double-counting duplicates and superseded versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import clock
from meterline.functions.aggregates import AMOUNT_TYPE, sums, total, totals
from meterline.layout import RECORD_KEY, VERSION_KEY
from meterline.operators.hot_keys import null_safe_join, time_bucket, cumulative_window
from meterline.operators.versions import get_latest_versions

FAIR_USE_BYTES = 2**30

_BILL_CYCLE_KEYS = ("calling_party_number", "start_time_of_billcycle")
# A bill cycle's usage before and after the time range being searched.
_BEFORE_AFTER_COLUMNS = ("bytes_before", "records_after", "bytes_after")


def _record_totals(*names: str) -> list[Column]:
    """Build totals over ``get_latest_versions`` output, weighting each row by its record count."""
    return [total(F.col(name) * F.col("records")).alias(name) for name in names]


def monthly_number_charges(accepted: DataFrame) -> DataFrame:
    """Sum usage and charges per phone number and billing month, using latest record versions."""
    latest = get_latest_versions(
        accepted, "total_tax", "billing_month", "calling_party_number"
    )
    return latest.groupBy("billing_month", "calling_party_number").agg(
        F.sum("records").alias("record_count"),
        F.expr("sum(if(re_rating_times > 0, records, 0))").alias("rerated_count"),
        *_record_totals("total_flux", "debit_amount", "total_tax"),
    )


def offering_revenue(accepted: DataFrame) -> DataFrame:
    """Roll up revenue, traffic and SIM counts by brand, plan and rating group, with subtotals.

    ``depth`` is the number of dimensions that a row is grouped by.
    """
    dimensions = ("be_id", "main_offering_id", "rating_group")
    latest = get_latest_versions(accepted, *dimensions, "calling_party_imsi")
    # Pre-aggregate per SIM because rollup replicates its input once per grouping level.
    per_sim = latest.groupBy(*dimensions, "calling_party_imsi").agg(
        F.sum("records").alias("record_count"),
        *_record_totals("total_flux", "debit_amount"),
    )
    report = per_sim.rollup(*dimensions).agg(
        *sums("record_count"),
        F.count_distinct("calling_party_imsi").alias("sim_count"),
        *totals("total_flux", "debit_amount"),
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
    )
    return report.select("depth", *report.columns[:-1])


def rerating_adjustments(accepted: DataFrame) -> DataFrame:
    """Return the credit or additional charge resulting from each new version of a record."""
    priced = accepted.select(*VERSION_KEY, "create_date", "debit_amount").dropna(
        subset=[*VERSION_KEY, "debit_amount"]
    )
    versions = priced.groupBy(*VERSION_KEY).agg(
        F.max(F.struct("create_date", "debit_amount"))["debit_amount"].alias(
            "new_debit"
        )
    )
    # The version is a three-digit number, which bounds the size of each window partition.
    version_window = Window.partitionBy(*RECORD_KEY).orderBy("re_rating_times")
    lagged = versions.select(
        *VERSION_KEY,
        F.lag("re_rating_times").over(version_window).alias("previous_version"),
        F.lag("new_debit").over(version_window).alias("previous_debit"),
        "new_debit",
    )
    return lagged.filter("previous_version IS NOT NULL").withColumn(
        "adjustment", F.expr("new_debit - previous_debit").cast(AMOUNT_TYPE)
    )


def roaming_settlement(accepted: DataFrame) -> DataFrame:
    """Aggregate usage per visited network and billing month to reconcile partner invoices."""
    roaming_usage = accepted.filter("roam_state != 0").selectExpr(
        "billing_month",
        "calling_roam_country_code AS country_code",
        "calling_roam_network_code AS network_code",
        *RECORD_KEY,
        "calling_party_imsi",
        "session_id",
        "total_flux",
    )
    return (
        roaming_usage.distinct()
        .groupBy("billing_month", "country_code", "network_code")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("calling_party_imsi").alias("sim_count"),
            F.count_distinct(F.nullif("session_id", F.lit(""))).alias("session_count"),
            *totals("total_flux"),
        )
    )


def fair_use_crossings(
    accepted: DataFrame, limit_bytes: int = FAIR_USE_BYTES
) -> DataFrame:
    """Return when each number reached the fair-use limit in a bill cycle, and its later usage.

    Daily totals identify the day the limit was reached, which is then searched for the exact
    second. Window partitions hold at most one row per second of a day, even for a hot key.
    """
    usage = accepted.select(*RECORD_KEY, *_BILL_CYCLE_KEYS, "end_date", "total_flux")
    usage = usage.filter("end_date IS NOT NULL AND total_flux > 0").distinct()
    bucketed = usage.withColumn("day", time_bucket("end_date", clock.SECONDS_PER_DAY))
    crossing_days = _find_limit_crossing(
        bucketed.withColumns(dict.fromkeys(_BEFORE_AFTER_COLUMNS, F.lit(0))),
        "day",
        limit_bytes,
    )
    # A plain join would add a null filter to one side, preventing the two from sharing a scan.
    crossing_day_usage = null_safe_join(
        bucketed, crossing_days.drop("bytes"), [*_BILL_CYCLE_KEYS, "day"]
    )
    return _find_limit_crossing(crossing_day_usage, "end_date", limit_bytes).selectExpr(
        *_BILL_CYCLE_KEYS,
        "end_date AS crossed_at",
        "bytes_before + bytes AS bytes_at_crossing",
        "records_after",
        "bytes_after",
    )


def _find_limit_crossing(
    usage: DataFrame, time_col: str, limit_bytes: int
) -> DataFrame:
    """Find the time bucket in which each bill cycle reaches the limit.

    Each row holds the bucket's bytes and the usage before and after it.
    """
    per_bucket = usage.groupBy(*_BILL_CYCLE_KEYS, *_BEFORE_AFTER_COLUMNS, time_col).agg(
        F.count("*").alias("records"), total("total_flux").alias("bytes")
    )

    def running_total(metric: str) -> Column:
        return F.sum(metric).over(cumulative_window(_BILL_CYCLE_KEYS, [time_col]))

    def remaining_total(metric: str) -> Column:
        cycle_window = cumulative_window(
            _BILL_CYCLE_KEYS, [time_col], Window.unboundedFollowing
        )
        return F.sum(metric).over(cycle_window) - running_total(metric)

    before_after_cols = {
        "bytes_before": F.col("bytes_before") + running_total("bytes") - F.col("bytes"),
        "records_after": F.col("records_after") + remaining_total("records"),
        "bytes_after": F.col("bytes_after") + remaining_total("bytes"),
    }
    reaches_limit = (
        f"bytes_before < {limit_bytes} AND bytes_before + bytes >= {limit_bytes}"
    )
    return (
        per_bucket.withColumns(before_after_cols).filter(reaches_limit).drop("records")
    )
