from __future__ import annotations

import pytest

from meterline.cli import main, build_parser
from meterline.jobs.load import load_records
from meterline.plans.catalogue import QUERIES
from meterline.sinks.datasets import Outputs
from meterline.sources.tables import SCHEMAS
from meterline.streaming.monitors import HourlyUsage
from tests.compare import collect_sorted_tuples
from tests.feed import land, make_raw_df, make_record, utc


def test_stream_parses_seven_positional_arguments_with_defaults():
    names = (
        "input pattern checkpoint accepted rejected manifest files_per_batch".split()
    )
    defaults = [
        "input",
        "/*/*.add",
        "chk-point-dir",
        "output",
        "outputErr",
        "processed",
        1,
    ]
    for argv, expected in (([], defaults), ([*"abcdef", "7"], [*"abcdef", 7])):
        args = build_parser().parse_args(["stream", *argv])
        assert [getattr(args, name) for name in names] == expected


def test_stream_load_new_and_backfill_share_outputs(spark, tmp_path, caplog):
    input_dir, checkpoint, *outputs = (
        f"{tmp_path}/{name}" for name in ("in", "c", "a", "r", "m")
    )
    land(tmp_path / "in", "a/1.add", make_record(1))
    main(
        [
            "--log-level=DEBUG",
            "stream",
            input_dir,
            "/*/*.add",
            checkpoint,
            *outputs,
            "--until-idle",
        ]
    )
    assert '"inputRowsPerSecond"' in caplog.text
    land(tmp_path / "in", "a/2.add", make_record(2))
    main(["load-new", input_dir, "/*/*.add", *outputs])
    make_raw_df(spark, make_record(3)).write.parquet(f"{tmp_path}/history")
    for _ in range(2):
        options = [
            "--load-time",
            "2024-03-11T03:15",
            "--journal",
            f"{tmp_path}/journal",
        ]
        main(["backfill", f"{tmp_path}/history", *outputs, *options])
    accepted_rows = collect_sorted_tuples(
        spark.read.parquet(outputs[0]), "cdr_id", "load_processing_hour = 2024031103"
    )
    assert accepted_rows == [(1, False), (2, False), (3, True)]

    main(["watch", "hourly-usage", f"{tmp_path}/usage", input_dir, "--until-idle"])
    assert collect_sorted_tuples(
        HourlyUsage(f"{tmp_path}/usage").read(spark), "record_count"
    ) == [(2,)]


@pytest.mark.parametrize("sink", ["parquet", "table"])
def test_maintenance_commands_remove_expired_and_erased_rows(
    spark, tmp_path, capsys, sink
):
    expired_record = make_record(2, cust_local_start_date="20240201000000")
    land(
        tmp_path / "in",
        "a/1.add",
        make_record(1),
        expired_record,
        make_record(3, calling_party_number=5),
    )
    request = (1, "erase", "5", None, None)
    requests_df = spark.createDataFrame([request], SCHEMAS["subscriber_requests"])
    requests_df.write.parquet(f"{tmp_path}/requests")
    main(["create-table", "current_records", f"{tmp_path}/table"])
    dataset_args = [
        "--sink",
        sink,
        "current_records" if sink == "table" else f"{tmp_path}/table",
    ]
    try:
        main(["merge", *dataset_args, f"{tmp_path}/aside", f"{tmp_path}/in"])
        main(["compact", *dataset_args])
        main(["expire", *dataset_args, f"{tmp_path}/summary", "202403"])
        main(["erase", *dataset_args, f"{tmp_path}/requests"])
        assert sink != "table" or collect_sorted_tuples(
            spark.table("current_records"), "cdr_id"
        ) == [(1,)]
    finally:
        spark.sql("DROP TABLE current_records")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/table"), "cdr_id") == [
        (1,)
    ]
    assert capsys.readouterr().out.count(f"{tmp_path}/table.retired") == 2


def test_recovers_rejected_records_using_subscriptions(spark, tmp_path):
    outputs = Outputs.under(str(tmp_path))
    load_records(
        make_raw_df(
            spark, make_record(1, be_id=None), make_record(2, rating_group=None)
        ),
        outputs,
    )
    subscription = (
        1,
        None,
        make_record()["calling_party_imsi"],
        None,
        "102",
        utc(2024, 1, 1),
        None,
    )
    spark.createDataFrame([subscription], SCHEMAS["subscriptions"]).write.parquet(
        f"{tmp_path}/register"
    )
    output_dirs = (outputs.accepted.path, outputs.rejected.path)
    for _ in range(2):
        main(["recover", f"{tmp_path}/register", *output_dirs])
    assert collect_sorted_tuples(outputs.accepted.read(spark), "be_id", "filename") == [
        (102, "a.add")
    ]
    assert collect_sorted_tuples(outputs.rejected.read(spark), "error_type") == [
        ("rating_group",)
    ]


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    main(
        [
            "query",
            "mandatory_field_counts",
            awkward_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 6
