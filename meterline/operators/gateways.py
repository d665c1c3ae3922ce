"""Session assembly and gateway load metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import clock
from meterline.functions.aggregates import totals
from meterline.functions.casts import is_missing
from meterline.functions.derived import SESSION_EXPRS
from meterline.operators.hot_keys import time_bucket, with_running_total

QUARTER_HOUR_SECONDS = 900
LOOKBACK_DAYS = 7

_HAS_SESSION = f"NOT {is_missing('session_id')}"


def assemble_sessions(accepted: DataFrame) -> DataFrame:
    """Aggregate partial records into sessions, counting missing ones and flagging closure."""
    sequenced = accepted.filter(f"{_HAS_SESSION} AND hot_seq >= 1")
    partial_records = sequenced.groupBy("session_id", "hot_seq").agg(
        F.max("total_flux").alias("total_flux"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.bool_or(F.expr(is_missing("split_cdr_reason"))).alias("closes"),
    )
    return partial_records.groupBy("session_id").agg(
        F.expr(SESSION_EXPRS["main_node"]).alias("main_node"),
        F.count("*").alias("piece_count"),
        (F.max("hot_seq").cast("bigint") - F.count("*")).alias("missing_pieces"),
        *totals("total_flux"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.expr("max(if(closes, hot_seq, NULL)) <=> max(hot_seq)").alias("is_closed"),
    )


def peak_concurrency(accepted: DataFrame) -> DataFrame:
    """Return the peak concurrent session count and its time for each gateway and UTC day.

    Concurrency is measured only when a session opens.
    """
    valid_records = accepted.filter(f"{_HAS_SESSION} AND start_date < end_date")
    sessions = valid_records.groupBy("session_id").agg(
        F.min("start_date").alias("opens"), F.max("end_date").alias("closes")
    )
    events = sessions.selectExpr(
        f"{SESSION_EXPRS['main_node']} AS main_node",
        "stack(2, opens, 1, closes, -1) AS (instant, step)",
    )
    deltas = events.groupBy("main_node", "instant").agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("opened")
    )
    day = time_bucket("instant", clock.SECONDS_PER_DAY)
    concurrency = with_running_total(
        deltas, ["main_node"], ["instant"], day, "change", "open_sessions"
    )
    highest_then_earliest = F.struct("open_sessions", -F.unix_seconds("instant"))
    return (
        concurrency.filter("opened > 0")
        .groupBy("main_node", F.expr(clock.utc_date("instant")).alias("utc_day"))
        .agg(
            F.sum("opened").alias("sessions_opened"),
            F.max("open_sessions").alias("peak_sessions"),
            F.max_by("instant", highest_then_earliest).alias("peak_at"),
        )
    )


def load_curve(accepted: DataFrame) -> DataFrame:
    """Return bytes per gateway and quarter hour, prorating each record over its duration.

    Records longer than a day are treated as clock errors and excluded.
    """
    intervals = accepted.filter("re_rating_times = 0 AND total_flux > 0").selectExpr(
        "main_node",
        "double(total_flux) AS bytes",
        "unix_seconds(start_date) AS since",
        "unix_seconds(end_date) AS until",
    )
    first_quarter = f"since - pmod(since, {QUARTER_HOUR_SECONDS})"
    quarter_hours = intervals.filter(
        f"until - since BETWEEN 1 AND {clock.SECONDS_PER_DAY}"
    ).withColumn(
        "quarter",
        F.expr(
            f"explode(sequence({first_quarter}, until - 1, {QUARTER_HOUR_SECONDS}))"
        ),
    )
    overlap = (
        f"least(until, quarter + {QUARTER_HOUR_SECONDS}) - greatest(since, quarter)"
    )
    return quarter_hours.groupBy(
        "main_node", F.timestamp_seconds("quarter").alias("quarter_start")
    ).agg(
        F.count("*").alias("record_count"),
        F.expr(f"sum(bytes * ({overlap}) / (until - since))").alias("byte_load"),
    )


def traffic_anomalies(accepted: DataFrame) -> DataFrame:
    """Compare hourly record counts per gateway with the same-hour median of the prior seven days.

    Each count is replicated to the same hour on the next seven days. This also creates rows for
    hours in which a gateway had no traffic, without a cross join of gateways and hours.
    """
    records = accepted.filter(f"{_HAS_SESSION} AND event_hour IS NOT NULL").selectExpr(
        "main_node",
        "event_hour",
        f"{clock.period_index('cust_local_start_date', clock.SECONDS_PER_HOUR)} AS hour",
    )
    # Apply the null filter implied by the join below, so both uses of the counts share one scan.
    counts = (
        records.filter("hour IS NOT NULL")
        .groupBy("main_node", "event_hour", "hour")
        .count()
    )
    replicated = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_DAYS)))
    )
    current_count, *prior_counts = (
        F.expr(f"sum(if(age = {age}, count, 0))") for age in range(LOOKBACK_DAYS + 1)
    )
    compared = replicated.groupBy(
        "main_node", F.expr("hour + 24 * age").alias("hour")
    ).agg(
        current_count.alias("observed"),
        F.sort_array(F.array(*prior_counts))[LOOKBACK_DAYS // 2].alias("expected"),
    )
    hours = counts.groupBy("hour").agg(
        F.max_by("event_hour", "count").alias("event_hour")
    )
    verdict = (
        F.when(F.expr("4 * observed <= expected"), "drop")
        .when(F.expr("observed >= 2 * expected"), "surge")
        .otherwise("normal")
    )
    return (
        compared.filter("expected > 0")
        .join(hours, "hour")
        .select(
            "main_node", "event_hour", "observed", "expected", verdict.alias("verdict")
        )
    )
