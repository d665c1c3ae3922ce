"""Tests for query plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from meterline.layout import ACCEPTED
from meterline.operators import billing, gateways, mobility
from meterline.plans.audits import queries as audits
from meterline.plans.billing import queries as billing_queries
from meterline.plans.catalogue import discover_queries
from meterline.plans.inputs import read_accepted_history, read_history_for_storage
from meterline.plans.network import queries as network
from meterline.sinks.datasets import ParquetFolder
from tests.compare import assert_same_rows

OPERATORS = [
    billing.monthly_number_charges,
    gateways.peak_concurrency,
    mobility.device_history,
]


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "query", discover_queries(audits, billing_queries, network).values()
)
def test_reports_avoid_cartesian_joins_broadcasts_and_python_udfs(
    spark, awkward_dir, setting, plan_of, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.findall(
        "Cartesian|Broadcast|Python|Pandas", plan_of(query(spark, awkward_dir))
    )


def test_casting_and_validation_do_not_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(read_accepted_history(spark, sample_dir))


@pytest.mark.parametrize("operator", OPERATORS)
def test_operators_prune_unused_columns(spark, sample_dir, plan_of, operator):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(operator(read_accepted_history(spark, sample_dir)))
    )
    assert read_schemas and all(
        schema.count(":string") <= 14 for schema in read_schemas
    )


def test_operators_give_same_results_on_stored_records_and_prune_partitions(
    spark, awkward_dir, tmp_path, plan_of
):
    source_df = read_accepted_history(spark, awkward_dir)
    folder = ParquetFolder(str(tmp_path), ACCEPTED)
    folder.append(read_history_for_storage(spark, awkward_dir))
    stored_df = folder.read(spark)
    for operator in OPERATORS:
        assert_same_rows(operator(stored_df), operator(source_df).toArrow())
    march_df = billing.monthly_number_charges(stored_df.where("billing_month = 202403"))
    assert re.search(
        r"PartitionFilters: .*billing_month#\d+ = 202403", plan_of(march_df)
    )
