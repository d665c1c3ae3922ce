"""Tests that streaming monitors produce the same output after restarts and batch replays."""

from __future__ import annotations

import os
import re
import shutil
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterline.operators.activity import record_periods
from meterline.operators.records import accepted_records
from meterline.plans.monitoring import queries
from meterline.plans.statements import get_query_sql
from meterline.sinks.changelog import ChangeLog
from meterline.sinks.datasets import ParquetFolder
from meterline.sources.tables import read_table, stream_table
from meterline.streaming import monitors
from tests.compare import assert_same_rows, run_sql, sql_rows, collect_sorted_tuples
from tests.feed import make_raw_df, make_raw_table, make_record

OUTPUT_COLUMNS = ("raw_filename", "calling_party_number", "debit_amount", "total_flux")
KEYED_RECORDS = f"SELECT cdr_id, cdr_sub_id, re_rating_times, {', '.join(OUTPUT_COLUMNS)} FROM accepted"
EXPECTED_ALERTS = """
    SELECT * FROM (
        SELECT default_acct_id, start_time_of_billcycle, sum(debit_amount) AS final_spend,
            unnest([100000, 1000000, 10000000])::BIGINT AS threshold
        FROM (
            SELECT DISTINCT cdr_id, cdr_sub_id, default_acct_id, start_time_of_billcycle,
                debit_amount
            FROM accepted
            WHERE re_rating_times = 0 AND default_acct_id IS NOT NULL AND debit_amount > 0)
        GROUP BY 1, 2)
    WHERE final_spend >= threshold"""


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a monitor on half of the input files, then on the rest with mtimes backdated 30 days.

    ``crash_after`` names a method that completes and then raises once during the second run,
    forcing its batch to be replayed.
    """

    def run_with_restart(monitor: monitors.Monitor, crash_after: str | None = None):
        source_dir = tmp_path / "cdr_records.parquet"
        source_dir.mkdir()
        part_files = sorted(Path(awkward_dir, "cdr_records.parquet").iterdir())

        def process_files(new_files: list[Path]):
            for part_file in new_files:
                mtime = time.time() - (
                    30 * 86400 if part_file in part_files[1::2] else 0
                )
                os.utime(shutil.copy(part_file, source_dir), (mtime, mtime))
            return monitor.catch_up(
                stream_table(spark, str(tmp_path), "cdr_records", len(part_files))
            )

        assert not process_files(part_files[::2]).isEmpty()
        if not crash_after:
            return process_files(part_files[1::2])
        original_method = getattr(type(monitor), crash_after)

        def call_then_fail(*args) -> None:
            original_method(*args)
            raise OSError("made-up outage")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(type(monitor), crash_after, call_then_fail)
            process_files(part_files[1::2])
        return process_files([])

    return run_with_restart


@pytest.mark.parametrize(
    ("kind", "step", "query"),
    [
        (monitors.RejectRate, "_store", queries.stream_reject_rate),
        (monitors.SimLastSeen, "_store", queries.stream_sim_last_seen),
        (monitors.ActivityPeriods, "_merge", queries.stream_activity_periods),
    ],
)
def test_batch_replay_is_idempotent(
    interrupted, awkward_dir, tmp_path, kind, step, query
):
    result_df = interrupted(kind(f"{tmp_path}/monitor"), step)
    assert_same_rows(result_df, run_sql(get_query_sql(query), awkward_dir))


def test_hourly_usage_matches_batch_aggregation(
    spark, interrupted, awkward_dir, tmp_path
):
    monitor = monitors.HourlyUsage(f"{tmp_path}/monitor")
    expected_df = monitor.aggregate(read_table(spark, awkward_dir, "cdr_records"))
    assert_same_rows(interrupted(monitor, "_store"), expected_df.toArrow())


def test_small_files_are_read_in_one_micro_batch(spark, tmp_path):
    (tmp_path / "cdr_records.parquet").mkdir()
    file_count = spark.sparkContext.defaultParallelism + 1
    for cdr_id in range(file_count):
        pq.write_table(
            make_raw_table([make_record(cdr_id)]),
            tmp_path / f"cdr_records.parquet/{cdr_id}",
        )
    monitor = monitors.ActivityPeriods(f"{tmp_path}/monitor")
    periods_df = monitor.catch_up(stream_table(spark, str(tmp_path), "cdr_records"))
    assert collect_sorted_tuples(periods_df, "record_count") == [(file_count,)]
    assert [
        file.name for file in tmp_path.glob("monitor/checkpoint/commits/[0-9]*")
    ] == ["0"]


def test_stored_period_lookup_does_not_broadcast_sims(spark, tmp_path, capsys):
    monitor = monitors.ActivityPeriods(str(tmp_path))
    incoming_df = record_periods(accepted_records(make_raw_df(spark, make_record())))
    monitor._merge(incoming_df, 0)
    nearby_periods_df = monitor._stored_near(incoming_df, 1)
    assert len(nearby_periods_df.collect()) == 1
    nearby_periods_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def assert_expected_alerts(alerts_df, data_dir: str) -> None:
    assert_same_rows(
        alerts_df.drop("spend_at_alert"), run_sql(EXPECTED_ALERTS, data_dir)
    )
    assert alerts_df.filter(
        "spend_at_alert NOT BETWEEN threshold AND final_spend"
    ).isEmpty()


def test_alerts_are_raised_once_in_the_triggering_batch(
    interrupted, awkward_dir, tmp_path
):
    alerts_df = interrupted(monitors.SpendAlerts(f"{tmp_path}/monitor"), "_store")
    assert_expected_alerts(alerts_df, awkward_dir)
    assert not alerts_df.filter("spend_at_alert < final_spend").isEmpty()


def test_alerts_use_stored_spend_without_broadcast(
    spark, tmp_path, monkeypatch, capsys
):
    monitor = monitors.SpendAlerts(str(tmp_path), (10, 20))
    original_append = ParquetFolder.append

    def explain_and_append(folder, df) -> int:
        df.explain()
        return original_append(folder, df)

    monkeypatch.setattr(ParquetFolder, "append", explain_and_append)
    for batch_id, spend in enumerate((15, 25)):
        raw_df = make_raw_df(spark, make_record(default_acct_id=1, debit_amount=spend))
        monitor._store(monitor.aggregate(raw_df), batch_id)
    monitor.read(spark).explain()
    assert not re.findall("Broadcast|InMemoryTableScan", capsys.readouterr().out)
    columns = ("threshold", "spend_at_alert", "final_spend")
    assert collect_sorted_tuples(monitor.read(spark), *columns) == [
        (10, 15, 25),
        (20, 25, 25),
    ]


def assert_each_version_once(deduplicated_df, data_dir: str) -> None:
    keyed_rows = {
        row for row in sql_rows(KEYED_RECORDS, data_dir) if None not in row[:3]
    }
    actual = collect_sorted_tuples(
        deduplicated_df, "cdr_id", "cdr_sub_id", "re_rating_times", *OUTPUT_COLUMNS
    )
    assert set(actual) <= keyed_rows
    assert Counter(row[:3] for row in actual) == Counter(
        {row[:3] for row in keyed_rows}
    )


def test_duplicates_are_dropped_across_restarts(
    spark, interrupted, awkward_dir, tmp_path
):
    monitor = monitors.FirstDeliveries(f"{tmp_path}/monitor")
    assert_each_version_once(interrupted(monitor), awkward_dir)
    null_key_rows = [
        row for row in sql_rows(KEYED_RECORDS, awkward_dir) if None in row[:3]
    ]
    assert monitor.set_aside(spark).count() == len(null_key_rows) > 0


def test_hot_key_is_pre_deduplicated_and_state_has_one_row_per_key(spark, tmp_path):
    keys_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "if(id % 400 = 1, id, NULL) AS key"
    )
    keys_df.write.parquet(f"{tmp_path}/keys")
    stream_df = spark.readStream.schema("key long").parquet(f"{tmp_path}/keys")
    deduplicated_df = monitors.deduplicate_stream(stream_df, ["key"])
    writer = deduplicated_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 11 and state.customMetrics["numDroppedDuplicateRows"] <= 3
    )


def test_alerts_and_deduplication_on_sample_data(spark, sample_dir):
    assert_expected_alerts(queries.stream_spend_alerts(spark, sample_dir), sample_dir)
    assert_each_version_once(queries.stream_drop_repeats(spark, sample_dir), sample_dir)


def test_change_log_is_read_from_latest_snapshot(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key int, value int")

    change_log = ChangeLog(
        str(tmp_path), {"key": "int"}, {"value": "int"}, snapshot_every=2
    )
    change_log.write(0, make_df((1, 10), (2, 20), (None, 30)))
    for _ in range(2):
        change_log.write(1, make_df((1, 5)), deleted=make_df((1, 10), (2, 20)))
    change_log.write(2, make_df((3, 40)))
    assert collect_sorted_tuples(change_log.read(spark, before=1)) == [
        (None, 30),
        (1, 10),
        (2, 20),
    ]
    assert collect_sorted_tuples(change_log.read(spark)) == [
        (None, 30),
        (1, 5),
        (3, 40),
    ]
    assert change_log.read(
        spark, choose=lambda changes_df: changes_df.filter("batch_id = 0")
    ).isEmpty()
