"""Test reading landing zone files, using synthetic lines, some of them deliberately malformed."""

from __future__ import annotations

import pytest

from meterline.sources.archive import parse_records, restore_files
from meterline.sources.landing import Landing
from meterline.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.feed import land


def test_ragged_lines_are_padded_or_truncated_without_casting(spark, tmp_path):
    oversized_line = "|".join(["4", "x", "y", *["z"] * 30_000])
    land(
        tmp_path, "a/x.add", '1|"b|c"| 12 ', "", " \t", '2|""|\\N', "#3", oversized_line
    )
    rows = collect_sorted_tuples(
        Landing(str(tmp_path)).read(spark), "cdr_id", "cdr_sub_id", "cdr_type", "filler"
    )
    assert rows == [
        ("#3", None, None, None),
        ("1", "b|c", " 12 ", None),
        ("2", None, "\\N", None),
        ("4", "x", "y", "z"),
    ]


def test_all_readers_parse_control_character_and_oversized_lines(spark, tmp_path):
    lines = [
        "\x1a",
        "\x00",
        "\x01 \x02",
        "1" + "|" * 300_000,
        '"2"' + "|z" * 300_000,
        '3|"open',
    ]
    land(tmp_path / "in", "a/x.add", *lines)
    landing = Landing(f"{tmp_path}/in")
    columns = ("cdr_id", "cdr_sub_id", "filename")
    expected = [(line, None, None) for line in sorted(lines[:3])]
    expected += [("1", None, None), ("2", "z", "z"), ("3", '"open', None)]
    assert collect_sorted_tuples(landing.read(spark), *columns) == expected

    archive_rows = [("a/x.add", line_no, line) for line_no, line in enumerate(lines, 1)]
    parsed_df = parse_records(spark.createDataFrame(archive_rows, SCHEMAS["cdr_lines"]))
    assert collect_sorted_tuples(parsed_df, *columns) == expected

    streamed_rows = []
    writer = landing.stream(spark).select(*columns).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_sorted_tuples(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert streamed_rows == expected


def test_filters_files_by_glob_pattern(spark, tmp_path):
    for path in ("a/1.add", "top.add", "a/b/2.add", "a/3.ADD", "a/_4.add", "a/5.unl"):
        land(tmp_path, path, "1")
    assert collect_sorted_tuples(
        Landing(str(tmp_path)).read(spark), "raw_filename"
    ) == [("a/1.add",)]
    unl_landing = Landing(f"{tmp_path}/", "*/*.unl")
    assert collect_sorted_tuples(
        unl_landing.listing(spark), "file_path", "size_bytes"
    ) == [("a/5.unl", 2)]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert Landing(str(tmp_path)).read(spark).isEmpty()
    assert Landing(str(tmp_path)).listing(spark).isEmpty()


def test_stream_reads_paths_with_special_characters_once(spark, tmp_path):
    input_dir = tmp_path / "in [1]"
    paths = ["a/[x].add", "a/plain.add", "day=1/{y} +%41.add"]
    for path in paths:
        land(input_dir, path, "1")
    streamed_rows = []
    writer = (
        Landing(str(input_dir)).stream(spark, 10).select("raw_filename").writeStream
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_sorted_tuples(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert streamed_rows == [(path,) for path in paths]


def test_parsed_archive_matches_restored_files(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "cdr_lines")
    restored_df = restore_files(lines_df, str(tmp_path)).read(spark)
    assert_same_rows(parse_records(lines_df), restored_df.toArrow())


@pytest.mark.parametrize(
    ("path", "error"), [("a/x.add", FileExistsError), ("../x", ValueError)]
)
def test_restore_rejects_overwrite_and_path_traversal(spark, tmp_path, path, error):
    land(tmp_path, "a/x.add", "kept")
    with pytest.raises(error):
        restore_files(
            spark.createDataFrame([(path, 1, "1")], SCHEMAS["cdr_lines"]), str(tmp_path)
        )
    assert (tmp_path / "a/x.add").read_text() == "kept\n"


def test_restores_complete_files_across_range_partition_boundaries(spark, tmp_path):
    lines_df = spark.range(0, 30, numPartitions=3).selectExpr(
        "concat('a/', id div 4, '.add') AS file_path",
        "id AS line_no",
        "string(id) AS line",
    )
    restore_files(lines_df, str(tmp_path), in_ranges=True)
    assert {
        file.name: file.read_text().split() for file in tmp_path.glob("a/*.add")
    } == {
        f"{file_no}.add": [
            str(line_no) for line_no in range(30) if line_no // 4 == file_no
        ]
        for file_no in range(8)
    }
