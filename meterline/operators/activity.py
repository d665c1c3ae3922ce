"""Group each SIM's records into periods of continuous activity, separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import clock
from meterline.functions.aggregates import AMOUNT_TYPE, sums, totals
from meterline.layout import IMSI_COL
from meterline.operators.hot_keys import cumulative_window

MAX_GAP_SECONDS = 900


def record_periods(accepted: DataFrame) -> DataFrame:
    """Convert the first version of each record into a single-record activity period."""
    return accepted.filter("re_rating_times = 0 AND start_date <= end_date").selectExpr(
        IMSI_COL,
        "start_date AS period_start",
        "end_date AS period_end",
        "1L AS record_count",
        f"cast(total_flux AS {AMOUNT_TYPE}) AS total_flux",
    )


def merge_periods(
    periods: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge each SIM's periods that overlap or are at most ``max_gap_seconds`` apart.

    Periods that start in the same gap-sized time bucket always belong together, so they are
    pre-aggregated. The window then processes at most one row per SIM and bucket.
    """
    bucket = F.expr(clock.period_index("period_start", max_gap_seconds + 1))
    per_bucket = _merge_within_group(periods, bucket)
    max_previous_end = F.max(F.unix_seconds("period_end")).over(
        cumulative_window([IMSI_COL], ["period_start"], -1)
    )
    flagged = per_bucket.withColumn(
        "begins", F.unix_seconds("period_start") > max_previous_end + max_gap_seconds
    )
    period_no = F.count_if("begins").over(
        cumulative_window([IMSI_COL], ["period_start"])
    )
    return _merge_within_group(flagged, period_no)


def _merge_within_group(periods: DataFrame, group_key: Column) -> DataFrame:
    grouped = periods.withColumn("_group", group_key).groupBy(IMSI_COL, "_group")
    return grouped.agg(
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        *sums("record_count"),
        *totals("total_flux"),
    ).drop("_group")
