"""Usage data for external analysts, with daily pseudonyms and k-anonymity on time and location."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import derived
from meterline.layout import IMSI_COL
from meterline.operators.hot_keys import null_safe_join
from meterline.operators.radio import IS_HOME_USAGE, LOCAL_DAY
from meterline.storage import Workspace

MIN_SIMS = 5

# Generalisation levels for location and time, from finest to coarsest.
_RELEASE_LEVELS = (
    ("enodeb", "event_hour"),
    ("enodeb", "local_day"),
    ("region_name", "local_day"),
)
# Rows that match on these columns are in the same group at every level.
_QUASI_IDENTIFIERS = ("enodeb", "event_hour", "local_day")


def pseudonymised_usage(
    accepted: DataFrame, sites: DataFrame, key: str, min_sims: int = MIN_SIMS
) -> DataFrame:
    """Return home usage at the finest ``release_level`` with at least ``min_sims`` SIMs per group.

    Level 1 exposes eNodeB and hour, level 2 eNodeB and day, level 3 region and day. Each level
    counts only rows not released at a finer one, and rows left after all three are suppressed. A
    pseudonym is the HMAC of IMSI and day, so without ``key`` it cannot be traced to a SIM or linked
    across days. Query plans expose a form of the key, so treat Spark's event logs as equally secret.
    """
    workspace = Workspace(accepted.sparkSession)
    usage = accepted.filter(
        f"{IS_HOME_USAGE} AND cust_local_start_date IS NOT NULL"
    ).selectExpr(
        IMSI_COL,
        f"{derived.ENODEB_EXPR} AS enodeb",
        "event_hour",
        LOCAL_DAY,
        "rating_group",
        "total_flux",
    )
    regions = sites.selectExpr("enodeb AS station", "region_name")
    visits = usage.select(*_QUASI_IDENTIFIERS, IMSI_COL).distinct()
    remaining = workspace.keep(
        visits.join(regions, F.expr("string(enodeb) = station"), "left")
    )

    all_released = None
    for level, group_cols in enumerate(_RELEASE_LEVELS, 1):
        sim_counts = remaining.groupBy(*group_cols).agg(
            F.count_distinct(IMSI_COL).alias("sims")
        )
        # Materialise the eligible groups so that Spark can split skewed partitions in the joins.
        eligible = workspace.keep(sim_counts.filter(F.col("sims") >= min_sims))
        released = null_safe_join(remaining, eligible, group_cols, "semi").select(
            *_QUASI_IDENTIFIERS, "region_name"
        )
        released = released.distinct().withColumn("release_level", F.lit(level))
        all_released = (
            released if all_released is None else all_released.union(released)
        )
        remaining = null_safe_join(remaining, eligible, group_cols, "anti")

    return null_safe_join(
        usage, workspace.keep(all_released), _QUASI_IDENTIFIERS
    ).select(
        hmac_sha256(F.concat_ws(" ", IMSI_COL, "local_day"), key).alias("pseudonym"),
        "release_level",
        "local_day",
        F.expr("if(release_level = 1, event_hour, NULL) AS event_hour"),
        "region_name",
        F.expr("if(release_level < 3, enodeb, NULL) AS enodeb"),
        "rating_group",
        "total_flux",
    )


def hmac_sha256(message: Column, key: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of ``message``."""
    if not key:
        raise ValueError("pseudonyms need a secret key")
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )
