"""Anomaly scoring that flags SIMs with unusually high usage signals as fraud leads."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.aggregates import total
from meterline.layout import RECORD_KEY, IMSI_COL
from meterline.models.segments import IS_NIGHT
from meterline.operators.hot_keys import with_group_aggregates
from meterline.operators.mobility import device_changes
from meterline.operators.radio import LOCAL_DAY, LOCAL_HOUR
from meterline.storage import Workspace

LEAD_SCORE_THRESHOLD = 3.5

# Shrink each share towards zero with this pseudocount of normal records, so that one night-time
# record is less anomalous than a hundred.
_PRIOR_RECORDS = 5
_SHRINKAGE_FACTOR = f"record_count / (record_count + {_PRIOR_RECORDS})"

# Each signal's SQL expression and minimum scale, which applies when SIMs barely differ.
_SIGNALS = {
    "volume": ("log1p(total_flux / active_days)", 0.5),
    "night_use": (f"night_share * {_SHRINKAGE_FACTOR}", 0.1),
    "free_traffic": (f"free_share * {_SHRINKAGE_FACTOR}", 0.1),
    "bundle_use": (f"bundle_share * {_SHRINKAGE_FACTOR}", 0.1),
    "device_changes": ("log1p(device_changes)", 0.5),
    "device_sharing": ("log1p(device_mates)", 0.5),
}
# Estimate the scale from the quantile at this many standard deviations of a normal distribution,
# so that a long-tailed signal does not dominate the others.
_REACH = 2


def behaviour_features(accepted: DataFrame) -> DataFrame:
    """Compute per-SIM features: data volume, night, free and bundle shares, and device usage.

    Duplicates and re-rated versions of a record count once. Traffic is free if it was neither
    charged nor deducted from a bundle, for example when tunnelled through a zero-rated host.
    ``device_mates`` is the maximum number of other SIMs seen on any one of the SIM's devices.
    """
    features = _traffic_features(accepted).join(
        _device_features(accepted), IMSI_COL, "left"
    )
    return features.fillna(0, ["device_changes", "device_mates"])


def _traffic_features(accepted: DataFrame) -> DataFrame:
    def share_of_bytes(bytes_expr: str) -> Column:
        return F.expr(f"double(sum({bytes_expr})) / greatest(sum(bytes), 1)")

    dedup_keys = [
        IMSI_COL,
        *RECORD_KEY,
        LOCAL_DAY,
        LOCAL_HOUR,
        "greatest(total_flux, 0) AS bytes",
    ]
    records = accepted.groupBy(*map(F.expr, dedup_keys)).agg(
        F.expr("greatest(max(debit_amount), 0) AS charge"),
        F.expr("greatest(max(free_unit_amount_of_flux), 0) AS drawn"),
    )
    return records.groupBy(IMSI_COL).agg(
        F.count("*").alias("record_count"),
        F.greatest(F.count_distinct("local_day"), F.lit(1)).alias("active_days"),
        total("bytes").alias("total_flux"),
        F.expr(f"count_if({IS_NIGHT}) / count(*)").alias("night_share"),
        share_of_bytes("if(charge = 0 AND drawn = 0, bytes, 0)").alias("free_share"),
        share_of_bytes("least(drawn, bytes)").alias("bundle_share"),
    )


def _device_features(accepted: DataFrame) -> DataFrame:
    sim_devices = (
        device_changes(accepted)
        .groupBy(IMSI_COL, "imei_str")
        .agg(F.sum("is_change").alias("stays"))
    )
    sim_devices = Workspace(accepted.sparkSession).keep(sim_devices)
    with_sim_counts = with_group_aggregates(
        sim_devices, ["imei_str"], IMSI_COL, sims=(F.sum, F.lit(1))
    )
    return with_sim_counts.groupBy(IMSI_COL).agg(
        (F.sum("stays") - 1).alias("device_changes"),
        (F.max("sims") - 1).alias("device_mates"),
    )


def misuse_scores(
    accepted: DataFrame, lead_score: float = LEAD_SCORE_THRESHOLD
) -> DataFrame:
    """Score each SIM for potential misuse.

    Returns ``behaviour_features`` plus a score per signal, ``misuse_score``, ``main_signal`` and
    ``is_lead``. Each signal score is a robust z-score relative to the median of all SIMs, clipped
    at zero. Quantiles are used so that outliers do not mask each other. The overall score is the
    L2 norm of the signal scores, and is 0 for a SIM with no signal above the median.
    """
    features = Workspace(accepted.sparkSession).keep(behaviour_features(accepted))
    signals = {name: F.expr(expr) for name, (expr, _) in _SIGNALS.items()}
    probabilities = [0.5, NormalDist().cdf(_REACH)]
    quantile_exprs = (
        F.percentile_approx(signal, probabilities).alias(name)
        for name, signal in signals.items()
    )
    quantiles = features.agg(*quantile_exprs).first()

    def score_signal(name: str) -> Column:
        median, upper = quantiles[name] or (0.0, 0.0)
        scale = max((upper - median) / _REACH, _SIGNALS[name][1])
        return F.greatest((signals[name] - median) / scale, F.lit(0.0))

    scored = features.withColumns(
        {f"{name}_score": score_signal(name) for name in _SIGNALS}
    )
    sum_of_squares = " + ".join(f"pow({name}_score, 2)" for name in _SIGNALS)
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in _SIGNALS
    )
    return scored.selectExpr(
        "*",
        f"sqrt({sum_of_squares}) AS misuse_score",
        f"if({sum_of_squares} > 0, greatest({score_structs}).name, NULL) AS main_signal",
    ).withColumn("is_lead", F.col("misuse_score") >= lead_score)
