"""Traffic by cell, region and tracking area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import clock, derived
from meterline.functions.aggregates import total, totals

HAS_TRACKING_AREA = f"length(calling_cell_id) = {derived.FULL_LOCATION_LENGTH}"
# Usage on the operator's own network. Re-rated versions are excluded to avoid double counting.
IS_HOME_USAGE = "re_rating_times = 0 AND roam_state = 0"
LOCAL_DAY = f"{clock.utc_date('cust_local_start_date')} AS local_day"
LOCAL_HOUR = f"{clock.hour_of_day('cust_local_start_date')} AS local_hour"


def cell_busy_hours(accepted: DataFrame) -> DataFrame:
    """Return the peak hour by bytes and its active SIM count for each cell and local day."""
    usage = accepted.filter(f"{IS_HOME_USAGE} AND total_flux > 0").selectExpr(
        f"{derived.ECI_EXPR} AS cell",
        LOCAL_DAY,
        LOCAL_HOUR,
        "calling_party_imsi",
        "total_flux",
    )
    hourly = (
        usage.filter("cell IS NOT NULL AND local_day IS NOT NULL")
        .groupBy("cell", "local_day", "local_hour")
        .agg(
            total("total_flux").alias("bytes"),
            F.count_distinct("calling_party_imsi").alias("sims"),
        )
    )
    busiest_then_earliest = F.struct(
        "bytes", -F.col("local_hour"), "local_hour", "sims"
    )
    daily = hourly.groupBy("cell", "local_day").agg(
        total("bytes").alias("day_bytes"), F.max(busiest_then_earliest).alias("busy")
    )
    return daily.selectExpr(
        *(f"{expr} AS {name}" for name, expr in derived.split_eci("cell").items()),
        "local_day",
        "day_bytes",
        "busy.local_hour AS busy_hour",
        "busy.bytes AS busy_bytes",
        "busy.sims AS busy_sims",
    )


def region_daily_traffic(accepted: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate home traffic by local day, region and radio technology, including unlisted eNodeBs.

    An eNodeB ID has 20 bits, so ``sites`` is bounded; Spark auto-broadcasts it based on its size.
    """
    usage = accepted.filter(IS_HOME_USAGE).selectExpr(
        f"string({derived.ENODEB_EXPR}) AS station",
        LOCAL_DAY,
        "rat_type",
        "calling_party_imsi",
        "up_flux",
        "down_flux",
    )
    with_sites = usage.join(sites, F.col("station") == F.col("enodeb"), "left")
    return with_sites.groupBy("local_day", "region_name", "rat_type").agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("enodeb").isNull()).alias("unlisted_rows"),
        F.count_distinct("calling_party_imsi").alias("sim_count"),
        *totals("up_flux", "down_flux"),
    )


def top_numbers_per_area(accepted: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each tracking area's top phone numbers by traffic, with their share of its total.

    Spark applies the top-N limit within each task before ranking the whole area.
    """
    usage = accepted.filter(
        f"re_rating_times = 0 AND total_flux > 0 AND {HAS_TRACKING_AREA}"
    )
    number_totals = usage.groupBy("tai", "calling_party_number").agg(
        *totals("total_flux")
    )
    rank_window = Window.partitionBy("tai").orderBy(
        F.desc("total_flux"), "calling_party_number"
    )
    ranked = number_totals.withColumn("usage_rank", F.row_number().over(rank_window))
    area_totals = number_totals.groupBy("tai").agg(
        total("total_flux").alias("area_flux")
    )
    top_numbers = ranked.filter(F.col("usage_rank") <= top_n).join(area_totals, "tai")
    return top_numbers.selectExpr(
        "tai",
        "usage_rank",
        "calling_party_number",
        "total_flux",
        "double(total_flux) / double(area_flux) AS area_share",
    )
