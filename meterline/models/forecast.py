"""Day-ahead forecast of hourly load per tracking area.

The forecast for an hour is a weighted average of three estimates: its trailing seven-day mean, its
mean over all earlier days of the same type (weekday or weekend), and the area's daily load on such
days distributed by the network-wide hourly profile, which is more stable for low-traffic areas.
The blend weights are selected by a walk-forward backtest over all earlier days.

No day is excluded. Days are weighted by recency and by network-wide record count, so a day that
appears only in a few misdated records has little influence.
"""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.aggregates import sums
from meterline.operators.hot_keys import cumulative_window
from meterline.operators.radio import (
    HAS_TRACKING_AREA,
    IS_HOME_USAGE,
    LOCAL_DAY,
    LOCAL_HOUR,
)
from meterline.storage import Workspace

HALF_LIFE_DAYS = 14.0
_DAYS_PER_WEEK = 7
_WEIGHT_STEPS = 5

_ESTIMATE_COLUMNS = ("baseline_load", "like_days", "network_curve")
_WEIGHT_GRID = [
    tuple(step / _WEIGHT_STEPS for step in steps)
    for steps in product(range(_WEIGHT_STEPS, -1, -1), repeat=len(_ESTIMATE_COLUMNS))
    if sum(steps) == _WEIGHT_STEPS
]


def forecast_hourly_load(
    accepted: DataFrame, forecast_date: date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast hourly record counts on ``forecast_date`` for each tracking area seen before it.

    ``forecast_load`` is fitted on earlier days only, with weights that halve every
    ``half_life_days``. ``actual_load`` and ``baseline_load`` (the trailing seven-day mean) are
    included for evaluation.
    """
    usage = accepted.filter(f"{IS_HOME_USAGE} AND {HAS_TRACKING_AREA}")
    usage = usage.selectExpr("tai", LOCAL_DAY, LOCAL_HOUR)
    # Days are offsets from the forecast date, so earlier days are negative.
    dated_usage = usage.withColumn(
        "day", F.date_diff("local_day", F.lit(forecast_date))
    ).filter("day <= 0")
    hourly_groups = dated_usage.groupBy(
        "tai", "day", F.col("local_hour").alias("hour_of_day")
    )
    workspace = Workspace(accepted.sparkSession)
    loads = workspace.keep(hourly_groups.agg(F.count("*").alias("actual_load")))

    estimates = workspace.keep(
        _compute_estimates(loads, forecast_date.weekday(), half_life_days)
    )
    errors = (
        F.abs(_blend_estimates(weights) - F.col("actual_load"))
        for weights in _WEIGHT_GRID
    )
    # Give more weight to forecasts backed by more history, as they better reflect blend quality.
    sample_weight = F.col("weight") * F.col("earlier_weight")
    losses = (
        estimates.filter("day < 0")
        .agg(*(F.sum(sample_weight * error) for error in errors))
        .first()
    )
    _, best_weights = min(zip(losses, _WEIGHT_GRID), key=lambda trial: trial[0] or 0)
    return estimates.filter("day = 0").select(
        "tai",
        "hour_of_day",
        "actual_load",
        "baseline_load",
        _blend_estimates(best_weights).alias("forecast_load"),
    )


def _blend_estimates(weights: tuple[float, ...]) -> Column:
    return F.expr(
        " + ".join(
            f"{weight}D * {name}" for weight, name in zip(weights, _ESTIMATE_COLUMNS)
        )
    )


def _compute_estimates(
    loads: DataFrame, weekday: int, half_life_days: float
) -> DataFrame:
    """Compute each area's three hourly estimates for day 0 and every earlier day it has data."""
    area_days = (
        loads.filter("day < 0")
        .selectExpr("tai", "explode(array(day, 0)) AS day")
        .distinct()
    )
    hour_spine = area_days.selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
    hourly_loads = hour_spine.join(loads, hour_spine.columns, "left").fillna(
        0, ["actual_load"]
    )

    daily_totals = hourly_loads.groupBy("day").agg(*sums("actual_load"))
    day_weights = daily_totals.select(
        "day",
        (F.pmod(F.col("day") + weekday, _DAYS_PER_WEEK) >= 5).alias("is_weekend"),
        (F.col("actual_load") * F.pow(2.0, F.col("day") / half_life_days)).alias(
            "weight"
        ),
    ).withColumn(
        "earlier_weight",
        F.sum("weight").over(cumulative_window(["is_weekend"], ["day"], -1)),
    )

    week_window = (
        Window.partitionBy("tai", "hour_of_day")
        .orderBy("day")
        .rangeBetween(-_DAYS_PER_WEEK, -1)
    )
    day_type_window = cumulative_window(
        ["tai", "hour_of_day", "is_weekend"], ["day"], -1
    )
    baseline = (
        F.coalesce(F.sum("actual_load").over(week_window), F.lit(0)) / _DAYS_PER_WEEK
    )
    day_type_mean = F.try_divide(
        F.sum(F.expr("weight * actual_load")).over(day_type_window), "earlier_weight"
    )
    area_estimates = hourly_loads.join(day_weights, "day").withColumns(
        {"baseline_load": baseline, "like_days": F.coalesce(day_type_mean, baseline)}
    )

    network_profile = area_estimates.groupBy("day", "hour_of_day").agg(
        F.sum("like_days").alias("network")
    )
    area_day_window = Window.partitionBy("tai", "day")
    hourly_share = F.try_divide("network", F.sum("network").over(area_day_window))
    profile_estimate = F.coalesce(
        hourly_share * F.sum("like_days").over(area_day_window), F.lit(0.0)
    )
    return area_estimates.join(network_profile, ["day", "hour_of_day"]).withColumn(
        "network_curve", profile_estimate
    )
