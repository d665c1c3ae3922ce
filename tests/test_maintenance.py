"""Tests for the stored output of maintenance jobs, including crash recovery and idempotency."""

from __future__ import annotations

import itertools
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterline.errors import ConcurrentModificationError, RowCountMismatchError
from meterline.jobs import compaction, edits, erasure, reload, repair, retention, upsert
from meterline.jobs.edits import (
    Transaction,
    delete_rows,
    iter_file_groups,
    get_archive_folder,
    recover_and_read,
)
from meterline.layout import (
    ACCEPTED,
    LOAD_AUDIT_COLUMNS,
    MANIFEST,
    RAW,
    REJECTED,
    Layout,
)
from meterline.operators.records import Enrichment, accepted_records, rejected_records
from meterline.operators.versions import deduplicate_deliveries, latest_raw_records
from meterline.plans.maintenance import queries
from meterline.sinks.datasets import CatalogTable, Outputs, ParquetFolder
from meterline.sources.landing import Landing
from meterline.sources.tables import SCHEMAS, read_table
from meterline.storage import Folder, Workspace, escape_glob
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.feed import land, make_raw_df, make_record, utc

LOAD_TIME = utc(2024, 3, 11)
FEBRUARY = {"cust_local_start_date": "20240228100000"}
LATER = {"cust_local_start_date": "20240301130000"}
UNDATED = {"cust_local_start_date": None}


def append_records(spark, table, *records, load_time=LOAD_TIME) -> None:
    table.append(accepted_records(make_raw_df(spark, *records), load_time).coalesce(1))


def files(spark, table, condition: str = "true") -> set[str]:
    rows = collect_sorted_tuples(
        table.read(spark).filter(condition), "_metadata.file_name", "event_hour"
    )
    return {f"{hour}/{name}" for name, hour in rows}


def at_hour(hour: int) -> dict[str, str]:
    return {"cust_local_start_date": f"20240301{hour:02}0000"}


def outage(*_arguments):
    raise OSError("made-up outage")


def read_column_from_disk(folder: str, column: str) -> list:
    """Return a column's sorted values from all Parquet files under a folder, even hidden ones."""
    paths = Path(folder.removeprefix("file:")).rglob("part-*.parquet")
    columns = (
        pq.ParquetFile(path).read([column]).to_pydict().get(column, [])
        for path in paths
    )
    return sorted(value for values in columns for value in values)


@pytest.fixture
def table(new_table):
    return new_table()


@pytest.fixture
def folder(tmp_path):
    return ParquetFolder(str(tmp_path / "odd [1] 100%41"), ACCEPTED)


@pytest.fixture
def assert_holds(spark, new_table):
    """Assert a dataset's CDR IDs when read directly, as plain Parquet and through a new table."""

    def assert_ids(dataset, *expected_ids: int) -> None:
        path = dataset.folder(spark).path
        parquet_df = spark.read.parquet(escape_glob(path))
        catalog_table = new_table(dataset.layout, path)
        for df in (dataset.read(spark), parquet_df, catalog_table.read(spark)):
            assert collect_sorted_tuples(df, "int(cdr_id)") == [
                (cdr_id,) for cdr_id in expected_ids
            ]

    return assert_ids


@pytest.fixture
def on_write(monkeypatch):
    """Run a callback on each accepted DataFrame just before it is written; collect the results."""

    def register_callback(callback) -> list:
        results = []
        original_write = DataFrameWriter.parquet

        def write_with_callback(writer, path, **options) -> None:
            if writer._df.columns == ACCEPTED.columns:
                results.append(callback(writer._df))
            original_write(writer, path, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_callback)
        return results

    return register_callback


@pytest.fixture
def crash(monkeypatch):
    """Run a job and fail its n-th file move. A transaction's first move creates its journal."""

    def run_with_failure(failing_move: int, job, *args) -> None:
        move_counter = itertools.count(1)
        original_move = Folder.take_in
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up outage"
        ):
            patch.setattr(
                Folder,
                "take_in",
                lambda *a: (
                    outage if next(move_counter) == failing_move else original_move
                )(*a),
            )
            job(*args)

    return run_with_failure


@pytest.mark.parametrize(
    "failing_move", [1, 3, 5, 8], ids=["journal", "add", "retire", "close"]
)
def test_compaction_merges_small_files_and_recovers_from_crash(
    spark, table, crash, assert_holds, failing_move
):
    append_records(
        spark, table, make_record(1), make_record(2, **UNDATED), make_record(3, **LATER)
    )
    append_records(spark, table, make_record(1), make_record(4, **UNDATED))
    expected = table.read(spark).toArrow()
    already_compact_files = files(spark, table, "cdr_id = 3")
    crash(failing_move, compaction.compact, spark, table)
    assert len(files(spark, table)) == {1: 5, 3: 6, 5: 4, 8: 3}[failing_move]

    for _ in range(2):
        compaction.compact(spark, table)
        assert_same_rows(table.read(spark), expected)
        assert len(files(spark, table)) == 3 and already_compact_files < files(
            spark, table
        )
    assert_holds(table, 1, 1, 2, 3, 4)
    assert read_column_from_disk(table.folder(spark).path, "cdr_id") == [1, 1, 2, 3, 4]


def test_large_partition_compacts_to_multiple_files_and_accepts_appends(spark, folder):
    assert compaction.compact(spark, folder).isEmpty()
    folder.append(
        accepted_records(make_raw_df(spark, *[make_record()] * 40)).repartition(4)
    )
    original_files = files(spark, folder)
    partition_bytes = compaction.compact(spark, folder, target_bytes=1000).first().bytes
    assert files(spark, folder) == original_files
    compaction.compact(spark, folder, target_bytes=partition_bytes // 2 + 1)
    assert len(files(spark, folder)) == 2
    append_records(spark, folder, make_record())
    assert folder.read(spark).count() == 41


def test_skewed_partition_is_compacted_by_dedicated_task(spark, folder, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    hourly_records = [make_record(hour, **at_hour(hour)) for hour in range(10)]
    for _ in range(2):
        append_records(spark, folder, *hourly_records, *[make_record(99)] * 20)
    compaction.compact(spark, folder)
    written_rows = collect_sorted_tuples(
        folder.read(spark), "cdr_id = 99", "left(_metadata.file_name, 10)"
    )
    skewed_tasks = {task for is_skewed, task in written_rows if is_skewed}
    other_tasks = {task for is_skewed, task in written_rows if not is_skewed}
    assert (
        len(files(spark, folder)) == 11
        and len(written_rows) == 60
        and skewed_tasks.isdisjoint(other_tasks)
    )


def test_compacting_streamed_load_preserves_totals(spark, awkward_dir):
    report_df = queries.accepted_compaction(spark, awkward_dir)
    totals_sql = """
        SELECT billing_month, event_hour, count(*) AS record_count,
            coalesce(sum(total_flux), 0) AS total_flux,
            coalesce(sum(debit_amount), 0) AS debit_amount, 1::BIGINT AS files_after
        FROM landed_accepted GROUP BY ALL"""
    assert_same_rows(report_df.drop("files_before"), run_sql(totals_sql, awkward_dir))
    assert not report_df.filter("files_before > 1").isEmpty()


def test_transaction_fails_on_row_count_mismatch_or_concurrent_modification(
    spark, folder
):
    append_records(spark, folder, make_record(1), make_record(2))
    (file_group,) = iter_file_groups(folder, recover_and_read(spark, folder))
    with pytest.raises(RowCountMismatchError):
        Transaction(spark).add(
            folder, file_group.rows().filter("cdr_id = 1"), expected_rows=2
        )
    transaction = Transaction(spark)
    transaction.add(folder, file_group.rows().filter("cdr_id = 1"))
    compaction.compact(spark, folder)
    with pytest.raises(ConcurrentModificationError):
        transaction.commit(replacing=file_group)
    assert read_column_from_disk(folder.path, "cdr_id") == [1, 2]


@pytest.mark.parametrize(("broadcast_keys", "files_per_edit"), [(0, 10), (10, 1)])
def test_deletes_persist_and_unaffected_files_are_not_rewritten(
    spark, new_table, monkeypatch, broadcast_keys, files_per_edit
):
    prefixed_types = {
        f"own_{name}": data_type for name, data_type in ACCEPTED.types.items()
    }
    prefixed_table = new_table(
        Layout(prefixed_types, ("own_billing_month", "own_event_hour"))
    )
    table = CatalogTable(prefixed_table.name, ACCEPTED)
    append_records(
        spark,
        table,
        make_record(1),
        make_record(1),
        make_record(2),
        make_record(3, **UNDATED),
    )
    append_records(spark, table, make_record(4))
    unaffected_files = files(spark, table, "cdr_id = 4")
    deletes_df = recover_and_read(spark, table).filter("cdr_id IN (1, 3)")
    deletes_df = deletes_df.selectExpr(
        "stored_file", "cdr_id AS row_key", "1L AS row_count"
    )
    monkeypatch.setattr(edits, "FILES_PER_EDIT", files_per_edit)
    delete_rows(
        table, Workspace(spark).keep(deletes_df), F.col("cdr_id"), broadcast_keys
    )
    assert collect_sorted_tuples(spark.table(table.name), "own_cdr_id") == [(2,), (4,)]
    append_records(spark, table, make_record(5, **UNDATED))
    assert collect_sorted_tuples(table.read(spark), "cdr_id") == [(2,), (4,), (5,)]
    assert unaffected_files < files(spark, table)
    assert read_column_from_disk(
        get_archive_folder(spark, table).path, "own_cdr_id"
    ) == [1, 1, 2, 3]


def test_retention_counts_each_record_once_across_crashes_and_late_rows(
    spark, table, tmp_path, crash, assert_holds
):
    def run_retention() -> list[tuple]:
        report_df = retention.expire_months(spark, table, summary, 202403)
        return collect_sorted_tuples(
            report_df, "string(local_day)", "record_count", "total_flux", "debit_amount"
        )

    summary = retention.UsageSummary(str(tmp_path / "summary"))
    expired_record = make_record(1, total_flux=5, debit_amount=2, **FEBRUARY)
    append_records(
        spark,
        table,
        expired_record,
        expired_record,
        make_record(2),
        make_record(3, **UNDATED),
    )
    retained_files = files(spark, table, "cdr_id > 1")
    crash(1, run_retention)
    # The second run aborts the first run's transaction, then fails to remove the detail files.
    crash(5, run_retention)
    assert (
        collect_sorted_tuples(summary.read(spark), "record_count") == [(2,)]
        and table.read(spark).count() == 4
    )
    assert run_retention() == [("2024-02-28", 2, 10, 4)]
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 2

    append_records(spark, table, expired_record)
    assert_holds(table, 1, 2, 3)
    for _ in range(2):
        assert run_retention() == [("2024-02-28", 3, 15, 6)]
        assert files(spark, table) == retained_files


def test_erasure_preserves_other_rows_and_is_idempotent(spark, new_table):
    def make_rejected_df(*overrides: dict):
        raw_df = make_raw_df(
            spark, *(make_record(be_id=None, **fields) for fields in overrides)
        )
        return rejected_records(raw_df, LOAD_TIME)

    table = new_table(REJECTED)
    erased = [
        {"calling_party_number": "+5"},
        {"calling_party_number": 5, "start_date": "?"},
    ]
    retained = [
        {"calling_party_number": 5, "start_date": "20240302000000"},
        {"url": "x"},
    ]
    table.append(make_rejected_df(*erased, *retained))
    request = (1, "erase", " 5", None, utc(2024, 3, 2))
    requests_df = spark.createDataFrame([request], SCHEMAS["subscriber_requests"])
    assert collect_sorted_tuples(erasure.erase_subscribers(table, requests_df)) == [
        (2024030112, 2, 2)
    ]
    assert_same_rows(table.read(spark), make_rejected_df(*retained).toArrow())
    assert collect_sorted_tuples(erasure.erase_subscribers(table, requests_df)) == [
        (2024030112, 0, 2)
    ]
    assert read_column_from_disk(table.folder(spark).path, "start_date") == [
        "20240301180000",
        "20240302000000",
    ]


def test_erasure_rewrites_full_rows_with_small_splits_and_batches(
    spark, folder, on_write
):
    append_records(
        spark, folder, make_record(1, calling_party_number=5), make_record(2)
    )
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.parquet.columnarReaderBatchSize",
    )
    conf_values = on_write(lambda _: [spark.conf.get(key) for key in conf_keys])
    request = (1, "erase", "5", None, None)
    requests_df = spark.createDataFrame([request], SCHEMAS["subscriber_requests"])
    assert collect_sorted_tuples(erasure.erase_subscribers(folder, requests_df)) == [
        (2024030112, 1, 1)
    ]
    assert conf_values == [["16m", "256"]] and not any(
        spark.conf.get(key, None) for key in conf_keys
    )


def test_upsert_replaces_full_rows_and_is_idempotent(
    spark, table, tmp_path, monkeypatch
):
    quarantine = ParquetFolder(str(tmp_path / "aside"), RAW)
    append_records(
        spark,
        table,
        make_record(1, url="old"),
        make_record(2, re_rating_times=2, url="old"),
    )
    rerated = make_record(1, re_rating_times=1, url="new", **LATER)
    stale = make_record(2, re_rating_times=1, url="stale")
    raw_df = make_raw_df(
        spark, rerated, rerated, stale, make_record(3, url="new"), make_record(None)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(upsert, "delete_rows", outage)
        upsert.upsert_records(raw_df, table, quarantine)

    upsert.upsert_records(raw_df, table, quarantine)
    assert collect_sorted_tuples(
        table.read(spark), "cdr_id", "url", "event_hour % 100"
    ) == [
        (1, "new", 13),
        (2, "old", 12),
        (3, "new", 12),
    ]
    files_after_upsert = files(spark, table)
    assert upsert.upsert_records(raw_df, table, quarantine).isEmpty()
    assert (
        files(spark, table) == files_after_upsert
        and quarantine.read(spark).count() == 1
    )


def test_upsert_reads_only_new_files_and_rewrites_only_matched_files(
    spark, folder, tmp_path, monkeypatch, assert_holds
):
    def run_upsert() -> list[tuple]:
        return collect_sorted_tuples(
            upsert.upsert_files(spark, Landing(f"{tmp_path}/in"), folder, quarantine)
        )

    quarantine = ParquetFolder(str(tmp_path / "aside"), RAW)
    for cdr_id in (1, 2, 3):
        append_records(spark, folder, make_record(cdr_id))
    unaffected_files = files(spark, folder, "cdr_id != 2")
    land(
        tmp_path / "in",
        "a/1.add",
        make_record(2, re_rating_times=1),
        make_record(None, url="x"),
    )
    assert run_upsert() == [(2, 0, "updated")] and unaffected_files < files(
        spark, folder
    )
    with monkeypatch.context() as patch:
        patch.setattr(Landing, "read_files", outage)
        assert run_upsert() == []

    # Redeliver the same path with different null-key records.
    land(tmp_path / "in", "a/1.add", *(make_record(None, url=url) for url in "xxy"))
    assert run_upsert() == [] and collect_sorted_tuples(
        quarantine.read(spark), "url"
    ) == [("x",), ("x",), ("y",)]
    assert_holds(folder, 1, 2, 3)


def test_upsert_shuffles_full_rows_once_without_caching(
    spark, folder, tmp_path, setting, on_write, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    land(
        tmp_path / "in",
        "a/1.add",
        make_record(1),
        make_record(1, re_rating_times=1, **LATER),
        make_record(2),
    )
    on_write(lambda df: df.explain())
    quarantine = ParquetFolder(str(tmp_path / "aside"), RAW)
    upsert.upsert_files(spark, Landing(f"{tmp_path}/in"), folder, quarantine)
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "InMemoryTableScan" not in plan
    assert collect_sorted_tuples(folder.read(spark), "cdr_id", "re_rating_times") == [
        (1, 1),
        (2, 0),
    ]


def test_upsert_deduplicates_hot_key_to_one_row(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        upsert, "latest_raw_records", partial(latest_raw_records, task_rows=3)
    )
    hot_key_records = [make_record(1, debit_amount=amount % 4) for amount in range(12)]
    raw_df = make_raw_df(
        spark,
        *hot_key_records,
        make_record(2),
        *[make_record(3, create_date=None, **UNDATED)] * 2,
    )
    upsert.upsert_records(raw_df, folder, ParquetFolder(str(tmp_path / "aside"), RAW))
    assert collect_sorted_tuples(folder.read(spark), "cdr_id", "debit_amount") == [
        (1, 3),
        (2, None),
        (3, None),
    ]


def test_deduplication_shuffles_once_and_is_independent_of_task_size(
    spark, awkward_dir, capsys
):
    raw_df = read_table(spark, awkward_dir, "cdr_records")
    deduplicated_df = deduplicate_deliveries(raw_df)
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert deduplicated_df.filter("copy_count > 20").count() == 1
    assert_same_rows(
        deduplicate_deliveries(raw_df, task_rows=20), deduplicated_df.toArrow()
    )


def test_deduplication_respects_row_limit_per_task(spark):
    records = [make_record(cdr_id, **at_hour(cdr_id % 24)) for cdr_id in range(120)]
    deduplicated_df = deduplicate_deliveries(make_raw_df(spark, *records), task_rows=5)
    rows_per_task = Counter(
        collect_sorted_tuples(deduplicated_df, "spark_partition_id()")
    )
    assert rows_per_task.total() == 120 and max(rows_per_task.values()) == 5


def test_deduplication_keeps_record_from_first_file(spark, table):
    duplicates = [
        make_record(1, raw_filename=path) for path in ("b/2.add", "a/1.add", "b/2.add")
    ]
    repair.load_deduplicated(
        make_raw_df(spark, *duplicates, make_record(1, apn="")), table
    )
    assert collect_sorted_tuples(table.read(spark), "apn", "filename") == [
        (None, "1.add"),
        ("", "a.add"),
    ]


@pytest.mark.parametrize("failing_move", [1, 3])
def test_recovered_rejects_move_once_and_others_are_unchanged(
    spark, tmp_path, crash, failing_move
):
    subscription = (1, "555", "999010000000001", "9", "102", utc(2024, 1, 1), None)
    subscriptions_df = spark.createDataFrame([subscription], SCHEMAS["subscriptions"])
    raw_df = make_raw_df(
        spark,
        make_record(1, be_id=""),
        make_record(2, be_id="", rating_group=None),
        make_record(3),
    )
    outputs = Outputs.under(str(tmp_path))
    outputs.rejected.append(rejected_records(raw_df).coalesce(1))
    args = outputs.rejected, subscriptions_df, outputs.accepted
    crash(failing_move, repair.recover_rejects, *args)
    columns = ("int(cdr_id)", "string(be_id)", "int(main_offering_id)")
    for _ in range(2):
        repair.recover_rejects(*args)
        assert collect_sorted_tuples(outputs.accepted.read(spark), *columns) == [
            (1, "102", 7)
        ]
        assert collect_sorted_tuples(outputs.rejected.read(spark), *columns) == [
            (2, "", 7)
        ]


def test_repair_stores_duplicated_and_missing_files_exactly_once(
    spark, table, tmp_path, assert_holds
):
    """Another file shares the duplicate load's basename and load time, so their rows look alike."""
    duplicated = make_record(1, raw_filename="a/x.add")
    same_basename = make_record(2, raw_filename="b/x.add")
    loaded_once = make_record(3, raw_filename="a/y.add", **LATER)
    missing = make_record(4, raw_filename="a/z.add")
    first_load = utc(2024, 3, 2)
    second_load = utc(2024, 3, 3)
    append_records(
        spark, table, duplicated, duplicated, loaded_once, load_time=first_load
    )
    append_records(
        spark, table, duplicated, duplicated, same_basename, load_time=second_load
    )
    loads = [
        ("a/x.add", first_load),
        ("a/y.add", first_load),
        ("a/x.add", second_load),
        ("b/x.add", second_load),
    ]
    manifest_df = spark.createDataFrame(loads, MANIFEST.ddl)
    raw_df = make_raw_df(
        spark, duplicated, duplicated, same_basename, loaded_once, missing
    )
    corrected_manifest = ParquetFolder(str(tmp_path / "manifest"), MANIFEST)
    unaffected_files = files(spark, table, "cdr_id = 3")
    for run_index in range(2):
        report_df = repair.repair_duplicate_loads(
            table, manifest_df, raw_df, corrected_manifest, LOAD_TIME
        )
        if not run_index:
            # Rows before, removed, added and after: two duplicates removed, one missing row added.
            assert collect_sorted_tuples(report_df) == [
                (2024030112, 5, 2, 1, 4),
                (2024030113, 1, 0, 0, 1),
            ]
        assert_holds(table, 1, 1, 2, 3, 4)
        assert collect_sorted_tuples(
            corrected_manifest.read(spark), "count(*)", "count(DISTINCT filename)"
        ) == [(4, 4)]
    assert unaffected_files < files(spark, table)


def test_missing_files_are_loaded_without_shuffling_other_records(
    spark, folder, tmp_path, setting, on_write, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    append_records(spark, folder, make_record(1))
    raw_df = make_raw_df(spark, make_record(1), make_record(2, raw_filename="a/z.add"))
    manifest_df = spark.createDataFrame(
        [(make_record()["raw_filename"], LOAD_TIME)], MANIFEST.ddl
    )
    on_write(lambda df: df.explain())
    repair.repair_duplicate_loads(
        folder, manifest_df, raw_df, ParquetFolder(f"{tmp_path}/list", MANIFEST)
    )
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(raw_filename" not in plan
    assert collect_sorted_tuples(folder.read(spark), "cdr_id") == [(1,), (2,)]


def test_reload_matches_initial_load_with_correction_applied(spark, folder, crash):
    affected = make_record(1, timezone_of_sgsn="UTC-06", raw_filename="a/x.add")
    same_basename = make_record(2, raw_filename="b/x.add")
    same_partition = make_record(3, timezone_of_sgsn=60)
    records = [
        affected,
        affected,
        same_basename,
        same_partition,
        make_record(4, **LATER),
    ]
    append_records(spark, folder, *records)
    raw_df = make_raw_df(spark, *records)
    unaffected_files = files(spark, folder, "cdr_id = 4")
    args = raw_df, folder, queries.TIMEZONE_HOURS_CORRECTION, utc(2024, 3, 12)
    crash(5, reload.reload_corrected, *args)
    for _ in range(2):
        assert collect_sorted_tuples(reload.reload_corrected(*args)) == [("x.add",)]
    stored_df = folder.read(spark)
    assert collect_sorted_tuples(
        stored_df, "cdr_id", "timezone_of_sgsn", "load_processing_hour"
    ) == [
        *[(1, -360, 2024031200)] * 2,
        (2, None, 2024031200),
        (3, 60, 2024031100),
        (4, None, 2024031100),
    ]
    initial_load_df = accepted_records(
        raw_df, enrichment=Enrichment(corrections=(queries.TIMEZONE_HOURS_CORRECTION,))
    )
    assert_same_rows(
        stored_df.drop(*LOAD_AUDIT_COLUMNS),
        initial_load_df.drop(*LOAD_AUDIT_COLUMNS).toArrow(),
    )
    assert unaffected_files < files(spark, folder)


def test_reload_writes_full_rows_without_sorting(spark, folder, table, on_write):
    records = [
        make_record(1, timezone_of_sgsn="UTC-06", raw_filename="a/x.add"),
        make_record(2),
    ]
    append_records(spark, folder, *records)
    explain_sql = f"EXPLAIN INSERT INTO {table.name} SELECT * FROM {table.name}"
    sort_flags = on_write(lambda _: "Sort [" in spark.sql(explain_sql).first().plan)
    reload.reload_corrected(
        make_raw_df(spark, *records), folder, queries.TIMEZONE_HOURS_CORRECTION
    )
    assert (
        sort_flags == [False, False] and "Sort [" in spark.sql(explain_sql).first().plan
    )
    assert collect_sorted_tuples(folder.read(spark), "cdr_id", "timezone_of_sgsn") == [
        (1, -360),
        (2, None),
    ]
