"""Compare each query that has a SQL equivalent against DuckDB's result, row by row."""

from __future__ import annotations

import pytest

from meterline.plans.catalogue import JOBS, QUERIES, REPORTS
from meterline.plans.statements import get_query_sql, prepend_view_ctes
from tests.compare import assert_same_rows, connect, run_sql


def query_names_with_sql(queries: dict) -> list[str]:
    return [name for name, query in queries.items() if get_query_sql(query)]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    expected = run_sql(get_query_sql(QUERIES[name]), data_dir)
    assert expected.num_rows, "the data gives this query nothing to find"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", query_names_with_sql(REPORTS))
def test_report_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", query_names_with_sql(REPORTS))
def test_report_matches_sql_on_edge_cases_in_non_utc_timezone_without_auto_broadcast(
    spark, awkward_dir, setting, name
):
    setting("spark.sql.session.timeZone", "Asia/Kathmandu")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", query_names_with_sql(JOBS))
def test_job_matches_sql_on_edge_cases_in_non_utc_timezone(
    spark, awkward_dir, setting, name
):
    setting("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", ["accepted_rows", "rejected_rows", "field_profile"])
def test_type_casting_does_not_depend_on_ansi_mode(spark, awkward_dir, setting, name):
    setting("spark.sql.ansi.enabled", "false")
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", ["register_mismatches", "stream_hourly_usage"])
def test_sql_with_view_ctes_requires_only_base_tables(awkward_dir, name):
    query_sql = get_query_sql(QUERIES[name])
    actual = connect(awkward_dir).sql(prepend_view_ctes(query_sql)).to_arrow_table()
    assert_same_rows(actual, run_sql(query_sql, awkward_dir))
