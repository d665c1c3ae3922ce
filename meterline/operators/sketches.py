"""Approximate aggregates from bounded-size sketches, which each task builds before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.text import extract_url_host
from meterline.operators.radio import HAS_TRACKING_AREA, LOCAL_DAY

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The count error is below 3.5 / _MAX_TRACKED_HOSTS times the sketch's input row count.
_MAX_TRACKED_HOSTS = 8192
_HOST_SALT_BUCKETS = 64


def build_active_sim_sketches(accepted: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the active SIMs for each tracking area and local day."""
    usage = accepted.filter(
        f"{HAS_TRACKING_AREA} AND cust_local_start_date IS NOT NULL"
    )
    return (
        usage.selectExpr("tai", LOCAL_DAY, "calling_party_imsi")
        .groupBy("tai", "local_day")
        .agg(F.hll_sketch_agg("calling_party_imsi", _HLL_BITS).alias("sims"))
    )


def estimate_active_sims(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct SIMs by area and day, by area, by day and overall."""
    return sketches.cube("tai", "local_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sims")).alias("sim_estimate")
    )


def throughput_quantiles(accepted: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 download speeds in bit/s by radio technology and rating group."""
    speed = F.expr("8 * double(down_flux) / double(elapse_duration)")
    stats = (
        accepted.filter("down_flux > 0 AND elapse_duration > 0")
        .groupBy("rat_type", "rating_group")
        .agg(
            F.count("*").alias("record_count"),
            F.percentile_approx(
                speed, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("at"),
        )
    )
    quantiles = {name: F.col("at")[index] for index, name in enumerate(_QUANTILES)}
    return stats.withColumns(quantiles).drop("at")


def heavy_hosts(accepted: DataFrame, share: float = 0.01) -> DataFrame:
    """Find hosts that appear in at least ``share`` of the records, using frequent-item sketches.

    There are no false negatives, but a host that misses the threshold by less than 0.05% of the
    records may be a false positive. Hosts are hashed into buckets to avoid merging every task's
    sketch on a single reducer.
    """
    max_error = 3.5 / _MAX_TRACKED_HOSTS
    if not max_error < share <= 1:
        raise ValueError(f"share must be above {max_error:.5f} and at most 1")
    hosts = accepted.select(extract_url_host("url").alias("host"))
    buckets = hosts.groupBy(F.pmod(F.xxhash64("host"), F.lit(_HOST_SALT_BUCKETS))).agg(
        F.count("host").alias("rows"),
        F.expr(
            f"approx_top_k(host, {_MAX_TRACKED_HOSTS}, {_MAX_TRACKED_HOSTS}) "
            "FILTER (WHERE host IS NOT NULL)"
        ).alias("frequent"),
    )
    # A global heavy hitter is also one within its bucket, and a bucket has at most 1 / share of them.
    heavy_hitters = F.filter(
        "frequent", lambda host: host["count"] / F.col("rows") >= share
    )
    overall = buckets.agg(
        F.sum("rows").alias("total_rows"),
        F.flatten(F.collect_list(heavy_hitters)).alias("heavy"),
    )
    candidates = overall.select(
        F.inline("heavy").alias("host", "row_estimate"), "total_rows"
    )
    return candidates.filter(F.col("row_estimate") / F.col("total_rows") >= share)
