"""Tariff fitting, segmentation, prediction, scoring and network planning on historical records."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meterline.models import (
    forecast,
    misuse,
    rating_groups,
    segments,
    tariffs,
    tracking_areas,
)
from meterline.plans.inputs import read_accepted_history, read_history

TEST_START = datetime(2024, 3, 5, tzinfo=timezone.utc)
FORECAST_DAY = date(2024, 3, 7)


def effective_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plan's effective price per megabyte and report outlier records."""
    return tariffs.fit_tariffs(read_accepted_history(spark, data_dir))


def sim_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SIMs into five segments by data usage frequency, volume, direction and timing."""
    return segments.usage_segments(read_accepted_history(spark, data_dir))


def sim_misuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each SIM for anomalies in volume, active hours, free traffic and device changes."""
    return misuse.misuse_scores(read_accepted_history(spark, data_dir))


def tracking_area_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup base stations into load-balanced tracking areas with few cross-area transitions."""
    return tracking_areas.replan_tracking_areas(read_accepted_history(spark, data_dir))


def rating_group_prediction(
    spark: SparkSession, data_dir: str, test_start: datetime = TEST_START
) -> DataFrame:
    """Predict rating groups for unlabelled records and for a held-out evaluation set."""
    return rating_groups.propose_rating_groups(
        read_history(spark, data_dir), test_start
    )


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast hourly load per tracking area for ``day``, based on the preceding days."""
    return forecast.forecast_hourly_load(read_accepted_history(spark, data_dir), day)
