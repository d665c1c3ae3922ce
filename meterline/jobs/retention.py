"""Retention: replace the detail records of closed billing months with daily totals per number."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.concurrency import run_concurrently
from meterline.errors import RowCountMismatchError
from meterline.functions.aggregates import AMOUNT_TYPE, sums, totals
from meterline.jobs.edits import (
    Transaction,
    iter_file_groups,
    recover_transactions,
    recover_and_read,
)
from meterline.layout import INT, LONG, Layout
from meterline.operators.placement import repartition_for_write
from meterline.operators.radio import LOCAL_DAY
from meterline.sinks.datasets import Dataset, ParquetFolder
from meterline.storage import Workspace

_GROUP_KEY = ("local_day", "calling_party_number", "billing_month")
_DAILY_USAGE_LAYOUT = Layout(
    {
        "local_day": "date",
        "calling_party_number": LONG,
        "record_count": LONG,
        "total_flux": AMOUNT_TYPE,
        "debit_amount": AMOUNT_TYPE,
        "billing_month": INT,
    },
    ("billing_month",),
)


@dataclass(frozen=True)
class UsageSummary:
    """A directory of daily totals. Records arriving after their month expires add to the totals."""

    path: str

    @property
    def days(self) -> ParquetFolder:
        return ParquetFolder(self.path, _DAILY_USAGE_LAYOUT)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            self.days.read(spark).groupBy(*_GROUP_KEY).agg(*_build_usage_aggregates())
        )


def aggregate_daily_usage(accepted: DataFrame) -> DataFrame:
    """Sum records, bytes and charges per local day and number, including duplicates and all versions."""
    return _select_usage(accepted).groupBy(*_GROUP_KEY).agg(*_build_usage_aggregates())


def expire_months(
    spark: SparkSession,
    accepted: Dataset,
    summary: UsageSummary,
    first_retained_month: int,
) -> DataFrame:
    """Roll up months before ``first_retained_month`` (yyyyMM), verify the totals and delete the detail.

    Each file is deleted in the same transaction that adds it to the summary, so each record is
    counted exactly once across reruns and interruptions. Records with a null billing month never
    expire. Returns the full summary.
    """
    recover_transactions(spark, summary.days)
    expired = recover_and_read(spark, accepted).filter(
        F.col("billing_month") < first_retained_month
    )
    expired_files = Workspace(spark).keep(expired.select("stored_file").distinct())
    for group in iter_file_groups(accepted, expired_files):
        detail, txn = group.rows(), Transaction(spark)
        staged = txn.add(
            summary.days,
            repartition_for_write(
                aggregate_daily_usage(detail), _DAILY_USAGE_LAYOUT.partition_by
            ),
        )
        summary_totals, detail_totals = run_concurrently(
            spark,
            staged.read(spark).agg(*_build_usage_aggregates()).first,
            _select_usage(detail).agg(*_build_usage_aggregates()).first,
        )
        if summary_totals != detail_totals:
            raise RowCountMismatchError(
                f"the summary has {summary_totals}, but the detail has {detail_totals}"
            )
        txn.commit(replacing=group)
    return summary.read(spark)


def _select_usage(accepted: DataFrame) -> DataFrame:
    return accepted.selectExpr(
        LOCAL_DAY, *_GROUP_KEY[1:], "1L AS record_count", "total_flux", "debit_amount"
    )


def _build_usage_aggregates() -> list[Column]:
    return [*sums("record_count"), *totals("total_flux", "debit_amount")]
