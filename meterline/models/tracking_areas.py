"""Partition base stations into load-balanced tracking areas with few border crossings.

The initial plan sorts stations by their current area and splits them into ranges of equal load.
Each refinement pass groups a few neighbouring areas into a district, then reassigns the district's
stations among its areas by simulated annealing. A transition out of a district crosses a border
regardless of the assignments within it, so districts are optimised in parallel. Each district
returns the best plan it has found, so a pass never makes the overall plan worse.

The passes operate on the station graph rather than on records, and station IDs have only 20 bits.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.concurrency import run_concurrently
from meterline.functions import derived
from meterline.functions.aggregates import sums
from meterline.operators.hot_keys import with_running_total
from meterline.operators.mobility import station_transitions
from meterline.operators.radio import HAS_TRACKING_AREA
from meterline.storage import Workspace

LOAD_TOLERANCE = 0.1

_AREAS_PER_DISTRICT = 6
# Average number of annealing attempts per station in each pass.
_SWEEPS = 600


def replan_tracking_areas(
    accepted: DataFrame,
    num_areas: int | None = None,
    tolerance: float = LOAD_TOLERANCE,
    num_passes: int = 6,
) -> DataFrame:
    """Return one row per home-network station with its assigned ``planned_area``.

    The primary objective is to keep each area's load within ``tolerance`` of the mean. If single
    stations are too busy for that, the plan gets as close as it can. ``num_areas`` defaults to the
    current number of tracking areas. ``record_count`` is the station's load. Of its ``move_count``
    outgoing transitions, ``current_crossings`` cross an area border today and
    ``planned_crossings`` would under the plan.
    """
    workspace = Workspace(accepted.sparkSession)
    stations, transitions = run_concurrently(
        accepted.sparkSession,
        lambda: workspace.keep(_station_loads(accepted)),
        lambda: workspace.keep(station_transitions(accepted)),
    )
    total_load, num_current_areas = stations.agg(
        *sums("record_count"), F.count_distinct("current_tai")
    ).first()
    num_areas = num_areas or max(num_current_areas, 1)
    mean_load = max(total_load, 1) / num_areas

    plan = workspace.keep(_split_by_equal_load(stations, mean_load, num_areas))
    edges = transitions.selectExpr(
        "stack(2, from_enodeb, to_enodeb, to_enodeb, from_enodeb) AS (enodeb, neighbour)",
        "move_count",
    )
    for pass_index in range(num_passes):
        plan = workspace.keep(
            _refine_plan(plan, edges, tolerance, pass_index), replacing=plan
        )
    return _with_crossings(
        stations.join(plan.select("enodeb", "area"), "enodeb"), transitions
    )


def _station_loads(accepted: DataFrame) -> DataFrame:
    """Return each station's load and most frequently reported tracking area."""
    observations = accepted.filter("roam_state = 0").selectExpr(
        f"{derived.ENODEB_EXPR} AS enodeb",
        f"if({HAS_TRACKING_AREA}, tai, NULL) AS tai",
        "re_rating_times = 0 AS is_usage",
    )
    per_station_tai = observations.filter("enodeb IS NOT NULL").groupBy("enodeb", "tai")
    per_station_tai = per_station_tai.agg(
        F.count("tai").alias("mentions"), F.count_if("is_usage").alias("record_count")
    )
    return per_station_tai.groupBy("enodeb").agg(
        F.max(F.struct("mentions", "tai"))["tai"].alias("current_tai"),
        *sums("record_count"),
    )


def _split_by_equal_load(
    stations: DataFrame, mean_load: float, num_areas: int
) -> DataFrame:
    order_by = ["current_tai", "enodeb"]
    bucket = F.col("current_tai")
    running_loads = with_running_total(
        stations, [], order_by, bucket, "record_count", "load_so_far"
    )
    area_index = F.floor((F.col("load_so_far") - F.col("record_count") / 2) / mean_load)
    area = F.least(area_index, F.lit(num_areas - 1)).cast("int")
    load = F.col("record_count") / mean_load
    return running_loads.select("enodeb", load.alias("load"), area.alias("area"))


def _assign_districts(plan: DataFrame, edges: DataFrame, rng: Random) -> DataFrame:
    """Assign each area a ``district``, grown from a random area and favouring busy borders."""
    neighbour_areas = plan.selectExpr("enodeb AS neighbour", "area AS other")
    area_edges = plan.join(edges.join(neighbour_areas, "neighbour"), "enodeb", "left")
    adjacency = defaultdict(Counter)
    # Safe to collect: one row per pair of adjacent areas, regardless of the record count.
    for area, other_area, move_count in (
        area_edges.groupBy("area", "other").agg(*sums("move_count")).collect()
    ):
        adjacency[area][other_area] = move_count

    districts = {}
    unassigned = (
        area
        for area in rng.sample(sorted(adjacency), len(adjacency))
        if area not in districts
    )
    for num_assigned in range(len(adjacency)):
        if num_assigned % _AREAS_PER_DISTRICT == 0:
            weights = Counter()
        frontier = sorted(area for area in weights if area not in districts)
        area = (
            rng.choices(frontier, [weights[a] for a in frontier])[0]
            if frontier
            else next(unassigned)
        )
        districts[area] = num_assigned // _AREAS_PER_DISTRICT
        weights += adjacency[area]
    columns = [
        pa.array(values, pa.int32()) for values in (districts, districts.values())
    ]
    return plan.sparkSession.createDataFrame(pa.table(columns, ["area", "district"]))


def _refine_plan(
    plan: DataFrame, edges: DataFrame, tolerance: float, seed: int
) -> DataFrame:
    """Run one simulated annealing pass. Loads are normalised by the mean area load."""

    def load_penalty(load: float) -> float:
        return max(abs(load - 1) - tolerance, 0)

    def anneal(stations: pa.Table, district_edges: pa.Table) -> pa.Table:
        stations, rng = stations.sort_by("enodeb"), Random(seed)
        station_ids, loads, assignments = (
            stations[name].to_pylist() for name in ("enodeb", "load", "area")
        )
        index_by_id = {station_id: i for i, station_id in enumerate(station_ids)}
        adjacency = [Counter() for _ in station_ids]
        area_loads = Counter()
        for edge in district_edges.to_pylist():
            if edge["neighbour"] in index_by_id:
                adjacency[index_by_id[edge["enodeb"]]][
                    index_by_id[edge["neighbour"]]
                ] += edge["move_count"]
        for area, load in zip(assignments, loads):
            area_loads[area] += load
        candidates = [[*sorted(neighbours), None] for neighbours in adjacency]
        areas = sorted(area_loads)
        num_attempts = _SWEEPS * len(station_ids)
        total_weight = sum(neighbours.total() for neighbours in adjacency) + 1

        # Both costs are relative to the input plan.
        imbalance = crossings = 0
        best_cost = (0, 0)
        best_assignments = list(assignments)
        for attempt in range(num_attempts):
            station = rng.randrange(len(station_ids))
            neighbour, load, source = (
                rng.choice(candidates[station]),
                loads[station],
                assignments[station],
            )
            target = rng.choice(areas) if neighbour is None else assignments[neighbour]
            if target == source:
                continue
            crossings_delta = sum(
                weight
                * ((assignments[other] == source) - (assignments[other] == target))
                for other, weight in adjacency[station].items()
            )
            imbalance_delta = load_penalty(area_loads[source] - load) + load_penalty(
                area_loads[target] + load
            )
            imbalance_delta -= load_penalty(area_loads[source]) + load_penalty(
                area_loads[target]
            )
            # Lower the temperature and raise the imbalance penalty so areas form, then converge.
            cooling = 30 ** (attempt / num_attempts)
            temperature = 0.3 * total_weight / len(station_ids) / cooling
            penalty_weight = 0.2 * total_weight / len(areas) * cooling
            if (
                crossings_delta + penalty_weight * imbalance_delta
                < -temperature * math.log(1 - rng.random())
            ):
                assignments[station] = target
                area_loads.update({source: -load, target: load})
                imbalance = imbalance + imbalance_delta
                crossings = crossings + crossings_delta
                if (round(imbalance, 9), crossings) < best_cost:
                    best_cost = (round(imbalance, 9), crossings)
                    best_assignments = list(assignments)
        planned_areas = pa.array(best_assignments, pa.int32())
        return stations.select(["enodeb", "load"]).append_column("area", planned_areas)

    district_stations = plan.join(_assign_districts(plan, edges, Random(seed)), "area")
    district_edges = edges.join(
        district_stations.selectExpr("enodeb", "district AS own_district"), "enodeb"
    )
    districts = district_stations.groupBy("district").cogroup(
        district_edges.groupBy("own_district")
    )
    return districts.applyInArrow(anneal, "enodeb int, load double, area int")


def _with_crossings(plan: DataFrame, transitions: DataFrame) -> DataFrame:
    destinations = plan.selectExpr(
        "enodeb AS to_enodeb", "current_tai AS to_tai", "area AS to_area"
    )
    outgoing = transitions.withColumnRenamed("from_enodeb", "enodeb").join(
        destinations, "to_enodeb"
    )
    crossings = plan.join(outgoing, "enodeb", "left").selectExpr(
        "enodeb",
        "current_tai",
        "area AS planned_area",
        "record_count",
        "move_count",
        "if(current_tai <=> to_tai, 0, move_count) AS current_crossings",
        "if(area = to_area, 0, move_count) AS planned_crossings",
    )
    return crossings.groupBy(*crossings.columns[:4]).agg(*sums(*crossings.columns[4:]))
