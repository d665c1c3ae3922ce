"""Test sketches against exact results, and models against held-out or synthetic data."""

from __future__ import annotations

from datetime import timedelta
from itertools import permutations

import math

import numpy as np

from meterline.models import forecast, misuse, rating_groups, segments, tracking_areas
from meterline.operators.records import accepted_records
from meterline.plans.inputs import read_accepted_history
from meterline.plans.learning import queries as learning
from meterline.plans.network import queries as network
from tests.compare import assert_same_rows, run_sql, sql_rows, collect_sorted_tuples
from tests.feed import make_raw_df, make_record, utc

ACTIVE_SIMS = """
    SELECT tai, cust_local_start_date::DATE AS day, count(DISTINCT calling_party_imsi)
    FROM accepted
    WHERE length(calling_cell_id) = 32 AND cust_local_start_date IS NOT NULL
    GROUP BY CUBE (tai, day)"""
SORTED_SPEEDS = """
    SELECT rat_type, rating_group, list_sort(list(8 * down_flux::DOUBLE / elapse_duration::DOUBLE))
    FROM accepted WHERE down_flux > 0 AND elapse_duration > 0 GROUP BY ALL"""
HOST_COUNTS = """
    SELECT lower(regexp_split_to_array(regexp_replace(url, '^[A-Za-z]+://', ''), '[/:?#]')[1])
            AS host,
        count(*)
    FROM accepted WHERE host != '' GROUP BY ALL"""
SIM_FEATURES = """
    SELECT calling_party_imsi, ln(count(*)) AS log_records, ln(sum(total_flux)) AS log_bytes,
        sum(up_flux) / sum(total_flux) AS upload_share,
        avg((hour(cust_local_start_date) < 6)::INT) AS night_share
    FROM accepted
    WHERE re_rating_times = 0 AND cust_local_start_date IS NOT NULL AND total_flux > 0
        AND up_flux BETWEEN 0 AND total_flux
    GROUP BY ALL"""
APN_BASELINE = """
    WITH guesses AS (
        SELECT apn, rating_group AS guess FROM accepted WHERE start_date < '2024-03-05'
        GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY apn ORDER BY count(*) DESC, guess) = 1)
    SELECT count(*), count_if(guess = rating_group) / count(*)
    FROM accepted LEFT JOIN guesses USING (apn) WHERE start_date >= '2024-03-05'"""
HOURLY_LOADS = """
    WITH usage AS (
        SELECT tai, DATE '2024-03-07' - cust_local_start_date::DATE AS age,
            hour(cust_local_start_date) AS hour, unnest(range(24))::INT AS hour_of_day
        FROM accepted WHERE re_rating_times = 0 AND roam_state = 0 AND length(calling_cell_id) = 32)
    SELECT tai, hour_of_day, count(*) FILTER (hour = hour_of_day AND age = 0) AS actual_load,
        count(*) FILTER (hour = hour_of_day AND age BETWEEN 1 AND 7) / 7 AS baseline_load
    FROM usage GROUP BY ALL HAVING max(age) > 0"""


def test_active_sim_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        (tai, day): sim_count for tai, day, sim_count in sql_rows(ACTIVE_SIMS, data_dir)
    }
    estimates = collect_sorted_tuples(network.approx_active_sims(spark, data_dir))
    assert len(estimates) == len(exact)
    for tai, day, sim_count in estimates:
        assert abs(sim_count - exact[tai, day]) <= max(2, 0.05 * exact[tai, day])


def test_throughput_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = {
        (rat, group): speeds for rat, group, speeds in sql_rows(SORTED_SPEEDS, data_dir)
    }
    estimates = collect_sorted_tuples(
        network.approx_throughput_quantiles(spark, data_dir)
    )
    assert len(estimates) == len(exact)
    for rat, group, count, *quantiles in estimates:
        speeds = exact[rat, group]
        assert count == len(speeds)
        for probability, speed in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count) + 1, count)
            assert speeds[min_rank - 1] <= speed <= speeds[max_rank - 1]


def test_finds_all_heavy_hitters_and_excludes_infrequent_hosts(spark, data_dir):
    exact = dict(sql_rows(HOST_COUNTS, data_dir))
    total = sum(exact.values())
    estimates = collect_sorted_tuples(network.approx_heavy_hosts(spark, data_dir))
    heavy_hitters = {host for host, count in exact.items() if count >= 0.01 * total}
    assert heavy_hitters and heavy_hitters <= {host for host, _, _ in estimates}
    for host, estimate, row_count in estimates:
        assert row_count == total and exact[host] >= 0.009 * total
        assert abs(estimate - exact[host]) <= 0.001 * total


def test_segments_explain_at_least_half_of_the_variance(spark, sample_dir):
    result = learning.sim_usage_segments(spark, sample_dir).toArrow()
    assert_same_rows(result.drop_columns("segment"), run_sql(SIM_FEATURES, sample_dir))
    labels = result["segment"].to_numpy()
    points = np.column_stack([result[name] for name in segments.FEATURES])
    points = (points - points.mean(0)) / points.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_labels_are_ordered_by_volume_with_fewer_sims_than_segments(spark):
    records = [
        make_record(calling_party_imsi=n, total_flux=10**n, up_flux=0) for n in (1, 5)
    ]
    segments_df = segments.usage_segments(
        accepted_records(make_raw_df(spark, *records))
    )
    assert collect_sorted_tuples(segments_df, "calling_party_imsi", "segment") == [
        (1, 0),
        (5, 1),
    ]


def test_rating_group_model_beats_apn_baseline_on_holdout(spark, sample_dir):
    ((holdout_count, baseline_accuracy),) = sql_rows(APN_BASELINE, sample_dir)
    unlabelled = sql_rows(
        "SELECT 1 FROM history WHERE coalesce(rating_group, '') = ''", sample_dir
    )
    rows = learning.rating_group_prediction(spark, sample_dir).collect()
    assert len(rows) == holdout_count + len(unlabelled)
    assert all(row.predicted_group is not None for row in rows)
    assert (
        sum(row.actual_group == row.predicted_group for row in rows) / holdout_count
        >= baseline_accuracy + 0.15
    )


def test_predicts_known_group_for_unseen_values_and_null_without_training_data(spark):
    raw_df = make_raw_df(
        spark, make_record(apn="a"), make_record(apn="b", up_flux=-9, rating_group=None)
    )
    trained_df = rating_groups.propose_rating_groups(raw_df, utc(2025, 1, 1))
    assert collect_sorted_tuples(trained_df, "row_role", "predicted_group") == [
        ("repair", 10)
    ]
    untrained_df = rating_groups.propose_rating_groups(raw_df, utc(2020, 1, 1))
    assert collect_sorted_tuples(untrained_df, "row_role", "predicted_group") == [
        ("repair", None),
        ("test", None),
    ]


def test_forecast_is_competitive_with_weekly_mean_without_data_leakage(
    spark, sample_dir
):
    forecast_df = learning.hourly_load_forecast(spark, sample_dir)
    assert_same_rows(
        forecast_df.drop("forecast_load"), run_sql(HOURLY_LOADS, sample_dir)
    )
    error_exprs = (
        f"sum(abs({name}_load - actual_load))" for name in ("forecast", "baseline")
    )
    ((forecast_error, baseline_error, min_forecast),) = collect_sorted_tuples(
        forecast_df, *error_exprs, "min(forecast_load)"
    )
    assert forecast_error <= 1.1 * baseline_error + 10 and min_forecast >= 0

    history_df = read_accepted_history(spark, sample_dir).where(
        "event_hour < 2024030700"
    )
    history_only_forecast_df = forecast.forecast_hourly_load(
        history_df, learning.FORECAST_DAY
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual_load"),
        forecast_df.drop("actual_load").toArrow(),
    )


def test_load_from_two_months_ago_affects_forecast(spark):
    def make_hourly_records(days_ago: int, hour: int, count: int) -> list:
        start = f"{learning.FORECAST_DAY - timedelta(days_ago):%Y%m%d}{hour}0000"
        return [
            make_record(calling_cell_id="1" * 32, cust_local_start_date=start)
        ] * count

    def forecast_night_load(*records) -> float:
        accepted_df = accepted_records(make_raw_df(spark, *records))
        forecast_df = forecast.forecast_hourly_load(accepted_df, learning.FORECAST_DAY)
        return forecast_df.where("hour_of_day = 23").first().forecast_load

    weekly_records = [
        record
        for days_ago in (7, 14, 21)
        for record in make_hourly_records(days_ago, 12, 10)
    ]
    assert (
        forecast_night_load(*weekly_records)
        == 0
        < forecast_night_load(*weekly_records, *make_hourly_records(63, 23, 10))
        < 1
    )


def test_flags_synthetic_misuse_with_expected_main_signal(spark):
    def make_usage_record(sim: int, index: int, **overrides):
        defaults = {"total_flux": 1000 + sim, "debit_amount": 1, "imei": f"{sim:015}"}
        defaults |= {"calling_party_imsi": sim, "start_date": f"2024030118{index:02}00"}
        return make_record(sim * 100 + index, **defaults | overrides)

    records = [
        make_usage_record(sim, index) for sim in range(100, 400) for index in range(2)
    ]
    records += [make_usage_record(sim, 0, imei="9" * 15) for sim in range(10, 15)]
    for index in range(8):
        records.append(make_usage_record(1, index, total_flux=10**10))
        records.append(
            make_usage_record(2, index, cust_local_start_date="20240301030000")
        )
        records.append(make_usage_record(3, index, debit_amount=0))
        records.append(make_usage_record(4, index, imei=f"{900 + index:015}"))
        records.append(
            make_usage_record(5, index, debit_amount=0, free_unit_amount_of_flux=1005)
        )
    accepted_df = accepted_records(make_raw_df(spark, *records, *[records[0]] * 50))
    scores_df = misuse.misuse_scores(accepted_df, lead_score=2)
    assert scores_df.count() == 310
    assert collect_sorted_tuples(
        scores_df.where("is_lead"), "calling_party_imsi", "main_signal"
    ) == [
        (1, "volume"),
        (2, "night_use"),
        (3, "free_traffic"),
        (4, "device_changes"),
        (5, "bundle_use"),
        *((sim, "device_sharing") for sim in range(10, 15)),
    ]


def test_replanned_areas_balance_load_and_reduce_crossings(spark, sample_dir):
    plan = learning.tracking_area_replan(spark, sample_dir).toPandas()
    assert (
        plan.enodeb.is_unique
        and plan.planned_area.nunique() == plan.current_tai.nunique()
    )
    planned_load = plan.groupby("planned_area").record_count.sum()
    current_load = plan.groupby("current_tai").record_count.sum()
    assert planned_load.std() < current_load.std() / 2
    assert plan.planned_crossings.sum() < plan.current_crossings.sum()
    assert planned_load.between(
        0.9 * planned_load.mean(), 1.1 * planned_load.mean()
    ).all()


def test_replan_recovers_synthetic_clusters_within_load_tolerance(spark):
    """Use eight clusters of five base stations, with each current area spanning several clusters."""
    clusters = [range(start, start + 5) for start in range(0, 40, 5)]
    transitions = [pair for cluster in clusters for pair in permutations(cluster, 2)]
    transitions += [(cluster[0], (cluster[0] + 6) % 40) for cluster in clusters]
    records = [
        make_record(
            calling_party_imsi=sim,
            start_date=f"2024030118000{second}",
            calling_cell_id=f"{station % 8:016}{station * 256:016}",
        )
        for sim, transition in enumerate(transitions)
        for second, station in enumerate(transition)
    ]
    accepted_df = accepted_records(make_raw_df(spark, *records))
    plan = tracking_areas.replan_tracking_areas(accepted_df, tolerance=0.05).toPandas()
    assert plan.groupby("planned_area").record_count.sum().tolist() == [42] * 8
    assert (plan.current_crossings.sum(), plan.planned_crossings.sum()) == (168, 8)
