"""Estimation of the effective price charged by each plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.radio import IS_HOME_USAGE
from meterline.storage import Workspace

MEGABYTE = 2**20


def fit_tariffs(
    accepted: DataFrame, abs_tol: float = 1.5, rel_tol: float = 0.25
) -> DataFrame:
    """Fit the least-squares price per paid megabyte of home usage for each plan and rating group.

    A record is off-tariff if its charge differs from the fitted charge by more than ``abs_tol``
    plus ``rel_tol`` times the fitted charge.
    """
    tariff_keys = ["main_offering_id", "rating_group"]
    paid_usage = (
        accepted.filter(f"{IS_HOME_USAGE} AND debit_amount >= 0")
        .selectExpr(
            *tariff_keys,
            f"double(rate_usage - free_unit_amount_of_flux) / {MEGABYTE} AS megabytes",
            "double(debit_amount) AS charge",
        )
        .filter("megabytes > 0")
    )
    slope = F.expr("sum(megabytes * charge) / sum(megabytes * megabytes)").alias(
        "price_per_mb"
    )
    # Materialise the prices so Spark knows their size and can avoid shuffling the usage records.
    prices = Workspace(accepted.sparkSession).keep(
        paid_usage.groupBy(*tariff_keys).agg(slope)
    )
    fitted_charge = F.col("price_per_mb") * F.col("megabytes")
    is_off_tariff = (
        F.abs(F.col("charge") - fitted_charge) > abs_tol + rel_tol * fitted_charge
    )
    return (
        paid_usage.join(prices, tariff_keys)
        .groupBy(*tariff_keys)
        .agg(
            F.count("*").alias("record_count"),
            F.max("price_per_mb").alias("price_per_mb"),
            F.count_if(is_off_tariff).alias("off_tariff_rows"),
        )
    )
