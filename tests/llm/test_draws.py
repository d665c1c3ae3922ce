from __future__ import annotations

from collections import Counter

from meterline.llm.draws import with_salted_hash


def test_duplicate_rows_get_distinct_hashes_independent_of_partitioning(spark):
    rows = (
        [(1, 1, {"a": 1})] * 30
        + [(None, None, None)] * 7
        + [(2, None, {}), (None, 2, {})]
    )
    input_df = spark.createDataFrame(
        rows, "draw long, count long, `the.row` map<string, int>"
    )
    rows_by_hash, repartitioned_rows_by_hash = (
        {
            row_hash: repr(tuple(row))
            for row, row_hash in with_salted_hash(df, 7).select("row", "draw").collect()
        }
        for df in (input_df.coalesce(1), input_df.repartition(3))
    )
    assert (
        Counter(rows_by_hash.values()) == Counter(map(repr, rows))
        and rows_by_hash == repartitioned_rows_by_hash
    )
