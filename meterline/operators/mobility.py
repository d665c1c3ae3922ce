"""SIM mobility between base stations, and SIM-to-device associations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import clock, derived
from meterline.functions.text import is_valid_imei
from meterline.layout import IMSI_COL
from meterline.operators.components import connected_components
from meterline.operators.hot_keys import (
    time_bucket,
    with_group_aggregates,
    with_previous_row,
    with_running_total,
)
from meterline.operators.radio import LOCAL_DAY, LOCAL_HOUR
from meterline.storage import Workspace

_DEVICE_ORDER = ("start_date", "imei_str")


def station_transitions(
    accepted: DataFrame, max_gap_seconds: int = clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Count direct transitions and distinct SIMs for each ordered pair of base stations."""
    observations = accepted.filter("roam_state = 0").selectExpr(
        IMSI_COL, "start_date", f"{derived.ENODEB_EXPR} AS station"
    )
    deduplicated = observations.filter(
        "start_date IS NOT NULL AND station IS NOT NULL"
    ).distinct()
    lagged = with_previous_row(
        deduplicated, [IMSI_COL], ["start_date", "station"], time_bucket("start_date")
    )
    gap = F.expr(clock.seconds_between("previous.start_date", "start_date"))
    transitions = lagged.filter(
        (gap <= max_gap_seconds) & F.expr("station != previous.station")
    )
    pair_counts = transitions.groupBy(
        F.col("previous.station").alias("from_enodeb"),
        F.col("station").alias("to_enodeb"),
    ).agg(
        F.count("*").alias("move_count"), F.count_distinct(IMSI_COL).alias("sim_count")
    )
    # Each window partition holds only one row per neighbouring station.
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_enodeb"))
    return pair_counts.withColumn("out_share", F.col("move_count") / outgoing_total)


def device_changes(accepted: DataFrame) -> DataFrame:
    """Return distinct SIM-device observations; ``is_change`` is 1 where a device period starts."""
    observations = accepted.select(IMSI_COL, *_DEVICE_ORDER).filter(
        is_valid_imei("imei_str")
    )
    deduplicated = observations.filter("start_date IS NOT NULL").distinct()
    lagged = with_previous_row(
        deduplicated, [IMSI_COL], _DEVICE_ORDER, time_bucket("start_date")
    )
    is_change = "int(NOT imei_str <=> previous.imei_str) AS is_change"
    return lagged.selectExpr(IMSI_COL, *_DEVICE_ORDER, is_change)


def device_history(accepted: DataFrame) -> DataFrame:
    """Build each SIM's device history (SCD type 2), with one numbered row per device period."""
    changes = device_changes(accepted)
    bucket = time_bucket("start_date")
    numbered = with_running_total(
        changes, [IMSI_COL], _DEVICE_ORDER, bucket, "is_change", "period_no"
    )
    # Each device change also emits a row closing the previous period, which avoids another window.
    period_events = numbered.selectExpr(
        IMSI_COL,
        """stack(2,
            period_no, imei_str, start_date, NULL,
            is_change * (period_no - 1), NULL, NULL, start_date
        ) AS (period_no, imei_str, seen_at, ended_at)""",
    )
    return (
        period_events.filter("period_no > 0")
        .groupBy(IMSI_COL, F.col("period_no").cast("int").alias("period_no"))
        .agg(
            F.max("imei_str").alias("imei_str"),
            F.min("seen_at").alias("valid_from"),
            F.max("seen_at").alias("last_seen"),
            F.max("ended_at").alias("valid_to"),
            F.count("seen_at").alias("sighting_count"),
        )
    )


def device_groups(accepted: DataFrame) -> DataFrame:
    """Assign each SIM to its connected component of SIMs linked by shared devices.

    A device's SIMs are linked to the smallest of them (the anchor) rather than pairwise, so a
    device with n SIMs adds n - 1 edges, and a device with one adds none.
    """
    sim_devices = (
        accepted.select(IMSI_COL, "imei_str")
        .filter(is_valid_imei("imei_str"))
        .distinct()
    )
    with_anchor = with_group_aggregates(
        sim_devices, ["imei_str"], IMSI_COL, anchor=(F.min, IMSI_COL)
    )
    edges = Workspace(accepted.sparkSession).keep(
        with_anchor.selectExpr(f"{IMSI_COL} AS node", "anchor")
    )
    roots = connected_components(edges.withColumnRenamed("anchor", "other"))

    # Count each device only at its anchor SIM to avoid double-counting.
    sims = edges.groupBy("node").agg(
        F.count_if(F.expr("node = anchor")).alias("devices")
    )
    members = sims.join(roots, "node", "left").selectExpr(
        f"node AS {IMSI_COL}", "coalesce(root, node) AS group_imsi", "devices"
    )
    with_counts = with_group_aggregates(
        members,
        ["group_imsi"],
        IMSI_COL,
        sim_count=(F.sum, F.lit(1)),
        device_count=(F.sum, "devices"),
    )
    return with_counts.drop("devices")


def commuter_flows(accepted: DataFrame) -> DataFrame:
    """Count SIMs for each pair of home and work stations.

    A SIM's home station is where it was observed in the most hours from 20:00 to 06:59. Its work
    station uses 09:00 to 17:59, Monday to Friday. Ties go to the smallest station ID, and SIMs
    missing either are excluded. ``home_share`` is a flow's share of its home station's commuters.
    """
    observations = accepted.filter("roam_state = 0").selectExpr(
        IMSI_COL, f"{derived.ENODEB_EXPR} AS station", LOCAL_DAY, LOCAL_HOUR
    )
    hourly_visits = observations.dropna().distinct()
    station_hours = hourly_visits.groupBy(IMSI_COL, "station").agg(
        F.expr("count_if(local_hour NOT BETWEEN 7 AND 19) AS home"),
        F.expr(
            "count_if(local_hour BETWEEN 9 AND 17 AND weekday(local_day) < 5) AS work"
        ),
    )
    top_station_aggs = (
        F.expr(
            f"min_by(station, if({kind} > 0, struct(-{kind}, station), NULL)) AS {kind}_enodeb"
        )
        for kind in ("home", "work")
    )
    commuters = station_hours.groupBy(IMSI_COL).agg(*top_station_aggs).dropna()
    flows = commuters.groupBy("home_enodeb", "work_enodeb").agg(
        F.count("*").alias("sim_count")
    )
    home_total = F.sum("sim_count").over(Window.partitionBy("home_enodeb"))
    return flows.withColumn("home_share", F.col("sim_count") / home_total)
