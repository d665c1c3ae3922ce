"""Queries that run each outbound job on the record history, writing to a scratch workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs.export import LINES_PER_FILE, export_by_brand
from meterline.jobs.month_close import Ledger, close_months
from meterline.operators.release import MIN_SIMS, pseudonymised_usage
from meterline.plans.inputs import read_accepted_history, read_history
from meterline.session import get_secret_key
from meterline.sources.tables import read_table
from meterline.storage import Workspace


def brand_feed_export(
    spark: SparkSession, data_dir: str, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Export numbered files per brand and return each line with its file's control totals."""
    export_path = Workspace(spark).new_path("export")
    return export_by_brand(read_history(spark, data_dir), export_path, lines_per_file)


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's charges at month close and the adjustments booked since."""
    ledger = Ledger(Workspace(spark).new_path("books"))
    listing_df = read_table(spark, data_dir, "landing_files")
    return close_months(read_history(spark, data_dir), listing_df, ledger)


def pseudonymised_usage_release(
    spark: SparkSession, data_dir: str, min_sims: int = MIN_SIMS
) -> DataFrame:
    """Write and return usage with daily pseudonyms, generalised to meet the ``min_sims`` threshold."""
    accepted_df = read_accepted_history(spark, data_dir)
    sites_df = read_table(spark, data_dir, "radio_sites")
    return Workspace(spark).keep(
        pseudonymised_usage(accepted_df, sites_df, get_secret_key(spark), min_sims)
    )
