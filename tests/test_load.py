"""Test batch and streaming loads: restarts, crash recovery, rate limits and catalog tables."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, replace
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from meterline.errors import RowCountMismatchError
from meterline.jobs.load import LoadReport, load_records
from meterline.jobs.replay import IdempotentLoader, load_new_files
from meterline.layout import ACCEPTED, REJECTED, Layout
from meterline.operators.records import accepted_for_storage, accepted_records
from meterline.plans.ingest import queries, stages
from meterline.sinks.datasets import NULL_PARTITION, Dataset, Outputs, ParquetFolder
from meterline.sources.landing import Landing
from meterline.sources.tables import read_table
from meterline.streaming.ingest import run_stream, start_load
from tests.compare import assert_same_rows, sql_rows, collect_sorted_tuples
from tests.feed import land, make_raw_df, make_record, utc

LOAD_TIME = utc(2024, 3, 11, 3, 15)
KILLED_TASK_DIR = "_temporary/0/task_202403110315_0001_m_000000"
# Three accepted records (two identical, one with a null partition key), one rejected, one unclassified.
MIXED_RECORDS = [
    make_record(1),
    make_record(1),
    make_record(2, cust_local_start_date=None),
    make_record(3, be_id=None),
    make_record(4, be_id="n/a"),
]


@dataclass
class FailingDataset:
    """Dataset wrapper whose n-th append writes only the rows matching a predicate, then raises."""

    dataset: Dataset
    failing_write: int
    stored: str

    def append(self, df) -> int:
        self.failing_write -= 1
        if self.failing_write:
            return self.dataset.append(df)
        self.dataset.append(df.filter(self.stored))
        raise OSError("made-up outage")


@pytest.fixture
def outputs(tmp_path) -> Outputs:
    unclassified_sink = ParquetFolder(str(tmp_path / "unclassified"), REJECTED)
    return replace(Outputs.under(str(tmp_path)), unclassified=unclassified_sink)


def ids(spark, dataset: Dataset) -> list[int]:
    return [
        cdr_id
        for (cdr_id,) in collect_sorted_tuples(dataset.read(spark), "int(cdr_id)")
    ]


def assert_mixed_records_loaded(spark, outputs: Outputs, *files: str) -> None:
    assert ids(spark, outputs.accepted) == sorted([1, 1, 2] * len(files))
    assert ids(spark, outputs.rejected) == [3] * len(files)
    assert ids(spark, outputs.unclassified) == [4] * len(files)
    assert collect_sorted_tuples(outputs.manifest.read(spark), "filename") == [
        (file,) for file in files
    ]


def test_batch_is_routed_partitioned_and_stamped_with_current_time(
    spark, outputs, tmp_path
):
    started_at = datetime.now(timezone.utc)
    assert load_records(make_raw_df(spark, *MIXED_RECORDS), outputs) == LoadReport(
        1, 5, 3, 1, 1
    )
    assert_mixed_records_loaded(spark, outputs, "20240301/a.add")
    hour_partitions = {
        path.name for path in tmp_path.glob("accepted/billing_month=*/*")
    }
    assert hour_partitions == {"event_hour=2024030112", f"event_hour={NULL_PARTITION}"}
    (loaded_at,) = outputs.manifest.read(spark).toArrow()["load_date"].to_pylist()
    assert started_at <= loaded_at <= datetime.now(timezone.utc)
    assert (tmp_path / f"rejected/load_error_date={loaded_at:%Y%m%d%H}").is_dir()


def test_empty_batch_writes_nothing(spark, outputs, tmp_path):
    assert load_records(make_raw_df(spark), outputs) == LoadReport(0, 0, 0, 0, 0)
    assert not list(tmp_path.iterdir())


def test_row_count_mismatch_prevents_manifest_write(spark, outputs):
    class NoOpDataset:
        def append(self, df) -> int:
            return 0

    with pytest.raises(RowCountMismatchError):
        load_records(
            make_raw_df(spark, *MIXED_RECORDS),
            Outputs(NoOpDataset(), NoOpDataset(), outputs.manifest),
        )
    assert outputs.manifest.read(spark).isEmpty()


def test_large_write_preserves_rows_and_splits_skewed_partitions(
    spark, awkward_dir, setting
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_df = read_table(spark, awkward_dir, "cdr_records")
    repartitioned_df = accepted_for_storage(raw_df, LOAD_TIME)
    assert_same_rows(repartitioned_df, accepted_records(raw_df, LOAD_TIME).toArrow())
    hour_partition_pairs = set(
        collect_sorted_tuples(repartitioned_df, "event_hour", "spark_partition_id()")
    )
    assert len(hour_partition_pairs) > len({hour for hour, _ in hour_partition_pairs})


def test_table_sink_appends_by_column_position(spark, new_table, tmp_path):
    renamed_columns = {
        f"own_{name}": data_type for name, data_type in ACCEPTED.types.items()
    }
    accepted_table = new_table(
        Layout(renamed_columns, ("own_billing_month", "own_event_hour"))
    )
    outputs = Outputs.route(
        accepted_table.name, new_table(REJECTED).name, f"{tmp_path}/m", "table"
    )
    load_records(make_raw_df(spark, make_record(1)), outputs)
    load_records(
        make_raw_df(spark, make_record(2, be_id=5), make_record(3, be_id="")), outputs
    )
    assert collect_sorted_tuples(
        accepted_table.read(spark), "own_cdr_id", "own_be_id"
    ) == [(1, 101), (2, 5)]
    assert ids(spark, outputs.rejected) == [3]
    assert not [name for name in spark.conf.getAll if "attempt.id" in name]


def test_running_stream_loads_new_files_regardless_of_mtime(spark, outputs, tmp_path):
    land(tmp_path / "in", "a/1.add", *MIXED_RECORDS)
    query = start_load(
        spark, Landing(f"{tmp_path}/in"), outputs, f"{tmp_path}/checkpoint"
    )
    try:
        query.processAllAvailable()
        land(tmp_path / "in", "a/blank.add", "")
        land(tmp_path, "b/1.add", *MIXED_RECORDS)
        os.utime(tmp_path / "b/1.add", (1, 1))
        (tmp_path / "b").rename(tmp_path / "in/b")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_mixed_records_loaded(spark, outputs, "a/1.add", "b/1.add")


@pytest.mark.parametrize(
    ("output", "stored", "load_time"),
    [
        ("accepted", "cdr_id = 2", LOAD_TIME),
        ("rejected", "cdr_id IS NULL", None),
        ("manifest", "true", LOAD_TIME),
    ],
)
def test_restart_after_write_failure_loads_rows_exactly_once(
    spark, outputs, tmp_path, output, stored, load_time
):
    """Both files have the same basename and content, so their rows are indistinguishable."""

    def run_load(sinks: Outputs) -> None:
        landing = Landing(f"{tmp_path}/in")
        checkpoint = f"{tmp_path}/checkpoint"
        options = {"load_time": load_time, "until_idle": True}
        start_load(spark, landing, sinks, checkpoint, **options).awaitTermination()

    land(tmp_path / "in", "a/1.add", *MIXED_RECORDS)
    land(tmp_path / "in", "b/1.add", *MIXED_RECORDS)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_load(
            replace(
                outputs, **{output: FailingDataset(getattr(outputs, output), 2, stored)}
            )
        )
    run_load(outputs)
    assert_mixed_records_loaded(spark, outputs, "a/1.add", "b/1.add")


@pytest.mark.parametrize(
    ("sink", "place"),
    [("parquet", KILLED_TASK_DIR), ("table", KILLED_TASK_DIR), ("table", "")],
    ids=[
        "folder before commit",
        "table before commit",
        "table before its partition is declared",
    ],
)
def test_orphan_files_from_killed_application_do_not_cause_duplicates(
    spark, new_table, tmp_path, sink, place
):
    parquet_outputs = Outputs.under(str(tmp_path))
    outputs = parquet_outputs
    if sink == "table":
        outputs = replace(
            parquet_outputs, accepted=new_table(location=parquet_outputs.accepted.path)
        )
    raw_df = make_raw_df(spark, *MIXED_RECORDS)
    orphan_dataset = ParquetFolder(f"{parquet_outputs.accepted.path}/{place}", ACCEPTED)
    failing_outputs = replace(
        outputs, accepted=FailingDataset(orphan_dataset, 1, "true")
    )
    with pytest.raises(OSError, match="made-up outage"):
        IdempotentLoader(failing_outputs, f"{tmp_path}/journal").load(raw_df)
    IdempotentLoader(outputs, f"{tmp_path}/journal").load(raw_df)
    assert ids(spark, outputs.accepted) == [1, 1, 2]


def test_retry_adds_only_missing_rows_to_partially_written_partition(
    spark, outputs, tmp_path
):
    raw_df = make_raw_df(spark, *MIXED_RECORDS, make_record(5), make_record(5))
    failing_outputs = replace(
        outputs, accepted=FailingDataset(outputs.accepted, 1, "cdr_id = 5")
    )
    with pytest.raises(OSError, match="made-up outage"):
        IdempotentLoader(failing_outputs, f"{tmp_path}/journal").load(raw_df)
    IdempotentLoader(outputs, f"{tmp_path}/journal").load(raw_df)
    assert ids(spark, outputs.accepted) == [1, 1, 2, 5, 5]


def test_manifest_based_load_recovers_from_crash_and_is_idempotent(
    spark, outputs, tmp_path
):
    landing = Landing(f"{tmp_path}/in")
    land(tmp_path / "in", "a/1.add", *MIXED_RECORDS)
    land(tmp_path / "in", "a/blank.add", " ")
    failing_outputs = replace(
        outputs, rejected=FailingDataset(outputs.rejected, 1, "cdr_id IS NULL")
    )
    with pytest.raises(OSError, match="made-up outage"):
        load_new_files(spark, landing, failing_outputs)
    land(tmp_path / "in", "b/1.add", *MIXED_RECORDS)
    load_records(make_raw_df(spark, *MIXED_RECORDS), outputs)
    assert load_new_files(spark, landing, outputs) == [LoadReport(1, 5, 3, 1, 1)] * 2
    assert load_new_files(spark, landing, outputs) == []
    assert_mixed_records_loaded(spark, outputs, "20240301/a.add", "a/1.add", "b/1.add")


def test_stream_loads_one_file_per_batch_and_logs_lifecycle_events(
    spark, tmp_path, caplog
):
    land(tmp_path / "in", "a/1.add", make_record(1))
    land(tmp_path / "in", "a/2.add", make_record(2), make_record(3))
    paths = (
        f"{tmp_path}/{name}"
        for name in ("checkpoint", "accepted", "rejected", "manifest")
    )
    with caplog.at_level(logging.INFO, "meterline"):
        progress = run_stream(
            spark, f"{tmp_path}/in", "/*/*.add", *paths, until_idle=True
        )
    assert progress.input_rows == {0: 1, 1: 2}
    for event in ("started", "finished batch 1: 2 rows", "ended"):
        assert f"Stream {progress.stream_id} {event}" in caplog.text
    assert caplog.text.count("Loaded 1 files") == 2


def test_progress_reports_count_each_file_in_one_batch(spark, awkward_dir):
    counts_by_file = dict(
        sql_rows(
            "SELECT file_path, count(*) FROM record_lines GROUP BY ALL", awkward_dir
        )
    )
    rows = queries.ingest_rate_limited_progress(spark, awkward_dir).collect()
    assert sorted((row.file_path, row.record_count) for row in rows) == sorted(
        counts_by_file.items()
    )
    for row in rows:
        record_counts = [
            other.record_count for other in rows if other.batch_id == row.batch_id
        ]
        assert (
            row.batch_id <= 3
            and len(record_counts) <= 2
            and sum(record_counts) == row.batch_input_rows
        )


def test_batches_respect_file_limit_and_sum_to_input_row_count(spark, awkward_dir):
    ((input_count,),) = sql_rows("SELECT count(*) FROM record_lines", awkward_dir)
    batches = stages.stream_rate_limit(spark, awkward_dir).collect()
    assert len(batches) == 3 and all(
        row.file_count <= row.file_limit for row in batches
    )
    assert sum(row.record_count for row in batches) == input_count
    progress_df = stages.stream_progress(spark, awkward_dir)
    assert collect_sorted_tuples(progress_df, "count(*)", "sum(input_rows)") == [
        (2, input_count)
    ]
