"""Tests comparing skew-safe operators with brute-force results on data with one hot key."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterline.operators import hot_keys, periods
from meterline.operators.components import connected_components
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.feed import utc

KEYS = [0, 0, 0, 1, 2, 3, None]


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    positions = rng.sample(range(-300, 300), 400)
    values = [
        (rng.choice(KEYS), position, rng.randint(-5, 5)) for position in positions
    ]
    return spark.createDataFrame(values, "key int, place int, value int")


@pytest.mark.parametrize("block_size", [1, 25, 1000])
def test_lag_and_running_total_match_window_across_blocks(rows, block_size):
    block = F.floor(F.col("place") / block_size)
    window = Window.partitionBy("key").orderBy("place")
    assert_same_rows(
        hot_keys.with_previous_row(rows, ["key"], ["place"], block),
        rows.withColumn("previous", F.lag(F.struct("place")).over(window)).toArrow(),
    )
    assert_same_rows(
        hot_keys.with_running_total(rows, ["key"], ["place"], block, "value", "total"),
        rows.withColumn("total", F.sum("value").over(window)).toArrow(),
    )


def test_group_aggregates_match_window_aggregates(rows):
    aggregates = {"total": (F.sum, "value"), "first": (F.min, "place")}
    window_columns = {
        name: agg(column).over(Window.partitionBy("key"))
        for name, (agg, column) in aggregates.items()
    }
    actual_df = hot_keys.with_group_aggregates(rows, ["key"], "place", **aggregates)
    assert_same_rows(actual_df, rows.withColumns(window_columns).toArrow())


def test_sorted_rows_are_numbered_without_extra_shuffle(rows, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    numbered_df = hot_keys.with_row_numbers(rows, "key", ["place"])
    numbered_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    expected_row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("place")).cast("long") - 1
    )
    assert_same_rows(
        numbered_df, rows.withColumn("row_number", expected_row_number).toArrow()
    )


def test_semi_join_distributes_hot_key_across_tasks(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    usage_df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS number", "id")
    keys_df = spark.createDataFrame([(0,), (0,), (4,), (None,)], "number long")
    rows_per_task = Counter(
        collect_sorted_tuples(
            hot_keys.skew_safe_semi_join(usage_df, keys_df, "number"),
            "spark_partition_id()",
        )
    )
    assert rows_per_task.total() == 1001 and max(rows_per_task.values()) < 300


@pytest.mark.parametrize("few", [0, 20, 1000])
def test_covering_periods_match_brute_force_range_join(spark, few):
    rng = Random(2)

    def random_timestamp():
        return rng.choice([utc(2024, 3, 1), utc(1970, 1, 1)]) + timedelta(
            0, rng.randint(-20, 20)
        )

    def random_bound():
        return rng.choice(
            [
                None,
                random_timestamp(),
                random_timestamp(),
                random_timestamp() + timedelta(microseconds=1),
            ]
        )

    events = [(rng.choice(KEYS), random_timestamp()) for _ in range(200)]
    intervals = [
        (rng.choice(KEYS), random_bound(), random_bound(), period_id)
        for period_id in range(100)
    ]
    expected = {
        (key, int(ts.timestamp()), period_id)
        for key, ts in events
        for period_key, start, end, period_id in intervals
        if key is not None
        and key == period_key
        and (start or ts) <= ts
        and (not end or ts < end)
    }
    args = (
        spark.createDataFrame([*events, (0, None)], "key int, moment timestamp"),
        spark.createDataFrame(
            intervals, "key int, since timestamp, until timestamp, number int"
        ),
        ["key"],
        few,
    )
    columns = ("key", "unix_seconds(moment)", "number")
    assert collect_sorted_tuples(
        periods.join_covering_periods(*args), *columns
    ) == sorted(expected)
    max_match_by_event = {match[:2]: match for match in sorted(expected)}
    aggregated_df = periods.aggregate_covering_periods(*args, number=(F.max, "number"))
    assert collect_sorted_tuples(aggregated_df, *columns) == list(
        max_match_by_event.values()
    )


def test_connected_components_of_long_chain_star_and_loop(spark):
    chain = Random(3).sample(range(100, 140), 40)
    star = [(99, leaf) for leaf in range(10, 60)]
    edges = [*zip(chain, chain[1:]), *star, (5, 5), (2, 1), (1, 2)]
    expected = [
        (2, 1),
        *((node, 10) for node in [*range(11, 60), 99]),
        *((node, 100) for node in range(101, 140)),
    ]
    edges_df = spark.createDataFrame(edges, "node long, other long")
    assert collect_sorted_tuples(connected_components(edges_df)) == expected
