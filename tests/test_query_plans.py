"""Test the physical plan properties that jobs need in order to scale to large data."""

import re

import pytest

from starloom.sources.staging import LandedStaging
from tests.support import QUERIES

pytestmark = pytest.mark.usefixtures("like_a_cluster")

# Queries that run as a single plan over the landing tables and whose output grows with the input.
ROW_LEVEL_QUERIES = (
    "conform_sales",
    "customer_order_statistics",
    "dim_order_totals",
    "document_orders_populated",
    "fx_asof_conversion",
    "fx_exact_conversion",
    "fx_pair_conversion",
    "header_total_check",
    "late_arriving_dimensions",
    "target_attainment",
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ROW_LEVEL_QUERIES)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, odd_folder, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, odd_folder), capsys)
    assert not re.findall("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_only_daily_rates_are_always_broadcast(spark, odd_folder, capsys):
    plan = get_query_plan(
        QUERIES["currency_conversion_audit"](spark, odd_folder), capsys
    )
    (broadcast_input,) = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    assert re.findall(r"(\w+)#", broadcast_input) == ["order_date", "rate"]


def test_target_summary_pushes_down_base_year_filter_and_prunes_columns(
    spark, odd_folder, capsys
):
    plan = get_query_plan(QUERIES["target_summary"](spark, odd_folder), capsys)
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in plan
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 4


def test_source_system_filter_prunes_scans_of_other_sources(landing, capsys):
    plan = get_query_plan(
        LandedStaging(landing).sales.filter("source_system = 'MySQL'"), capsys
    )
    assert "doc_orders" not in plan and "graph_edges" not in plan


def test_sales_scan_prunes_order_document_descriptions(landing, capsys):
    assert "descripcion" not in get_query_plan(LandedStaging(landing).sales, capsys)
