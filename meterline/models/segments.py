"""SIM usage segmentation with k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.concurrency import run_concurrently
from meterline.operators.radio import LOCAL_HOUR
from meterline.storage import Workspace

FEATURES = ("log_records", "log_bytes", "upload_share", "night_share")
IS_NIGHT = "local_hour BETWEEN 0 AND 5"


def usage_features(accepted: DataFrame) -> DataFrame:
    """Compute per-SIM features: log record count, log data volume, upload share and night share."""
    usage = accepted.filter(
        "re_rating_times = 0 AND cust_local_start_date IS NOT NULL "
        "AND total_flux > 0 AND up_flux BETWEEN 0 AND total_flux"
    ).selectExpr("calling_party_imsi", "total_flux", "up_flux", LOCAL_HOUR)
    return usage.groupBy("calling_party_imsi").agg(
        F.expr("ln(count(*))").alias("log_records"),
        F.expr("ln(sum(total_flux))").alias("log_bytes"),
        F.expr("double(sum(up_flux)) / double(sum(total_flux))").alias("upload_share"),
        F.expr(f"count_if({IS_NIGHT}) / count(*)").alias("night_share"),
    )


def usage_segments(
    accepted: DataFrame, num_segments: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``usage_features`` with each SIM's ``segment``, numbered from light to heavy usage.

    Features are scaled by their standard deviation. K-means is fitted ``num_runs`` times, and the
    model with the lowest training cost is used.
    """
    features = Workspace(accepted.sparkSession).keep(usage_features(accepted))
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev(name)).alias(name)
        for name in FEATURES
    )
    stddevs = {
        name: stddev
        for name, stddev in zip(FEATURES, features.agg(*stddev_exprs).first())
        if stddev
    }
    if not stddevs:
        return features.withColumn("segment", F.lit(0))

    scaled = [F.col(name) / stddev for name, stddev in stddevs.items()]
    assembled = features.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = (
        KMeans(k=num_segments, tol=0.01, seed=seed + run) for run in range(num_runs)
    )
    models = run_concurrently(
        accepted.sparkSession,
        *(partial(kmeans.fit, assembled) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    sort_axis = list(stddevs).index("log_bytes") if "log_bytes" in stddevs else 0
    centroids = best_model.clusterCenters()
    clusters_by_volume = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][sort_axis]
    )
    segment = F.array_position(F.lit(clusters_by_volume), F.col("prediction")) - 1
    return best_model.transform(assembled).select(
        *features.columns, segment.cast("int").alias("segment")
    )
