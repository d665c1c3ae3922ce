"""Close billing months and book adjustments for late-arriving and re-rated records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import clock
from meterline.functions.aggregates import AMOUNT_TYPE, sums, totals
from meterline.functions.validation import IS_ACCEPTED
from meterline.jobs.edits import Transaction, recover_transactions
from meterline.jobs.side_output import append_missing_records
from meterline.layout import D20, INT, LONG, RAW, RECORD_KEY, Layout
from meterline.operators.placement import repartition_for_write
from meterline.operators.records import typed_columns
from meterline.sinks.datasets import ParquetFolder
from meterline.storage import Workspace

# A month's close includes files that arrive before this UTC hour on the first of the next month.
CUT_OFF_HOUR = 12

_ACCOUNT_KEY = ["billing_month", "default_acct_id"]
_MONTHLY_RECORD_KEY = ["billing_month", *RECORD_KEY]
_VERSION_COLUMNS = ["re_rating_times", "create_date", "debit_amount", "default_acct_id"]
_CLOSED_METRICS = {"closed_records": LONG, "closed_debit": AMOUNT_TYPE}
# Re-rating can also move a closed record to another account; ``moved_records`` is the net change.
_ADJUSTMENT_METRICS = {
    "late_records": LONG,
    "late_debit": AMOUNT_TYPE,
    "moved_records": LONG,
    "adjustment": AMOUNT_TYPE,
}


@dataclass(frozen=True)
class Ledger:
    """A directory of closed totals, subsequent adjustments and quarantined records."""

    path: str

    @property
    def closed(self) -> ParquetFolder:
        return ParquetFolder(
            f"{self.path}/closed", _build_account_layout(_CLOSED_METRICS)
        )

    @property
    def bookings(self) -> ParquetFolder:
        return ParquetFolder(
            f"{self.path}/bookings", _build_account_layout(_ADJUSTMENT_METRICS)
        )

    @property
    def set_aside(self) -> ParquetFolder:
        return ParquetFolder(f"{self.path}/set_aside", RAW)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the closed totals, adjustments and final charge per month and account."""
        entries = self.closed.read(spark).unionByName(self.bookings.read(spark), True)
        account_totals = _sum_by_account(entries, _CLOSED_METRICS | _ADJUSTMENT_METRICS)
        active_accounts = account_totals.filter(
            "closed_records > 0 OR late_records + moved_records > 0"
        )
        final_debit = F.expr("closed_debit + late_debit + adjustment")
        return active_accounts.drop("moved_records").withColumn(
            "final_debit", final_debit
        )


def close_months(
    raw: DataFrame,
    file_listing: DataFrame,
    ledger: Ledger,
    as_of: datetime | None = None,
) -> DataFrame:
    """Close the billing months of the accepted records in ``raw`` and update their adjustments.

    ``raw`` must contain all records for its months, and ``file_listing`` provides file arrival times.
    A month is closed using the latest version of each record received before the cut-off, and those
    totals are immutable. Each run books only outstanding adjustments, so the job is idempotent.
    Months with a cut-off after ``as_of`` stay open. Records with a null key or month are quarantined.
    """
    spark = raw.sparkSession
    workspace = Workspace(raw.sparkSession)
    for dataset in (ledger.closed, ledger.bookings):
        recover_transactions(spark, dataset)
    typed_struct = F.expr(
        f"struct({', '.join(typed_columns(*_MONTHLY_RECORD_KEY, *_VERSION_COLUMNS))})"
    )
    valid = raw.filter(IS_ACCEPTED).withColumn("typed", typed_struct)
    has_complete_key = F.expr(
        " AND ".join(f"typed.{name} IS NOT NULL" for name in _MONTHLY_RECORD_KEY)
    )
    append_missing_records(valid.filter(~has_complete_key), ledger.set_aside)

    next_month = (
        "add_months(make_date(billing_month div 100, billing_month % 100, 1), 1)"
    )
    cut_off_epoch_hours = f"24L * unix_date({next_month}) + {CUT_OFF_HOUR}"
    records = valid.filter(has_complete_key).select(
        "typed.*", F.col("raw_filename").alias("file_path")
    )
    records = records.withColumn(
        "cut_off",
        F.timestamp_seconds(F.expr(cut_off_epoch_hours) * clock.SECONDS_PER_HOUR),
    )
    if as_of:
        records = records.filter(f"cut_off <= {clock.timestamp_literal(as_of)}")
    account_totals = workspace.keep(
        _compute_account_totals(records.join(file_listing, "file_path", "left"))
    )

    months = account_totals.select("billing_month").distinct()
    closed = ledger.closed.read(spark).join(months, "billing_month", "semi")
    booked = ledger.bookings.read(spark).join(months, "billing_month", "semi")
    newly_closed = account_totals.join(
        closed.select("billing_month").distinct(), "billing_month", "anti"
    )
    newly_closed = newly_closed.select(ledger.closed.layout.columns)
    txn = Transaction(spark)
    txn.add(ledger.closed, repartition_for_write(newly_closed, ["billing_month"]))
    pending_adjustments = _compute_pending_adjustments(
        account_totals, closed.unionByName(newly_closed), booked
    )
    txn.add(
        ledger.bookings, repartition_for_write(pending_adjustments, ["billing_month"])
    )
    txn.commit()
    return ledger.read(spark)


def _compute_account_totals(df: DataFrame) -> DataFrame:
    """Sum the closed versions, and the final versions of late and closed records, per account."""
    version = F.struct(*_VERSION_COLUMNS)
    records = df.groupBy(_MONTHLY_RECORD_KEY).agg(
        F.max(F.when(F.expr("modified_at < cut_off"), version)).alias("closed"),
        F.max(version).alias("final"),
    )
    versions = records.selectExpr(
        "billing_month",
        "stack(2, 'closed', closed, if(closed IS NULL, 'late', 'kept'), final) AS (role, version)",
    ).filter("version IS NOT NULL")
    metric_types, metric_exprs = {}, []
    for role in ("closed", "late", "kept"):
        metric_types |= {f"{role}_records": LONG, f"{role}_debit": AMOUNT_TYPE}
        metric_exprs.append(f"if(role = '{role}', 1L, 0L) AS {role}_records")
        metric_exprs.append(
            f"if(role = '{role}', version.debit_amount, 0) AS {role}_debit"
        )
    entries = versions.selectExpr(
        "billing_month", "version.default_acct_id", *metric_exprs
    )
    return _sum_by_account(entries, metric_types)


def _compute_pending_adjustments(
    account_totals: DataFrame, closed: DataFrame, booked: DataFrame
) -> DataFrame:
    """Return the adjustments needed to reconcile closed totals plus bookings with final totals."""
    final_totals = account_totals.select(
        *_ACCOUNT_KEY, "late_records", "late_debit", "kept_records", "kept_debit"
    )
    negated_closed = closed.selectExpr(
        *_ACCOUNT_KEY, "0L", "0", "-closed_records", "-closed_debit"
    )
    negated_booked = booked.selectExpr(
        *_ACCOUNT_KEY, *(f"-{name}" for name in _ADJUSTMENT_METRICS)
    )
    entries = (
        final_totals.union(negated_closed)
        .union(negated_booked)
        .toDF(*_ACCOUNT_KEY, *_ADJUSTMENT_METRICS)
    )
    return _sum_by_account(entries, _ADJUSTMENT_METRICS).filter(
        " OR ".join(f"{name} != 0" for name in _ADJUSTMENT_METRICS)
    )


def _sum_by_account(entries: DataFrame, metric_types: dict[str, str]) -> DataFrame:
    agg_by_type = {LONG: sums, AMOUNT_TYPE: totals}
    return entries.groupBy(_ACCOUNT_KEY).agg(
        *(agg_by_type[dtype](name)[0] for name, dtype in metric_types.items())
    )


def _build_account_layout(metric_types: dict[str, str]) -> Layout:
    return Layout(
        {"default_acct_id": D20, **metric_types, "billing_month": INT},
        ("billing_month",),
    )
