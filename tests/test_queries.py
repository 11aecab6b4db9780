"""Compare each query that has reference SQL with that SQL, on sample and edge-case data."""

import pytest

from tests.support import (
    QUERIES,
    assert_same_rows,
    get_expected_rows,
    one_warehouse,
    submit_checks,
)

# These use approximations, random noise or a trained model; dedicated tests check their bounds.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_counts",
    "approx_frequent_itemsets",
    "approx_order_value_quantiles",
    "basket_completion_model",
    "scenario_targets",
}
QUERIES_WITH_SQL = sorted(set(QUERIES) - QUERIES_WITHOUT_SQL)

# Jobs that must produce the same tables when rerun against the same warehouse.
IDEMPOTENT_QUERIES = {
    "dim_customer_priority_merge",
    "dim_product_priority_merge",
    "extract_document_source",
    "extract_graph_source",
    "extract_relational_sources",
    "extract_rest_source",
    "legacy_star_migration",
    "order_key_tracking",
    "rate_history_load",
    "warehouse_full_rebuild",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_folder, sample_folder):
    def compare_with_sql(data: str, name: str) -> None:
        folder = {"odd": odd_folder, "sample": sample_folder}[data]
        query = QUERIES[name]
        expected = get_expected_rows(folder, name)
        if data == "odd" and name in IDEMPOTENT_QUERIES:
            with one_warehouse(spark):
                assert_same_rows(query(spark, folder), expected)
                assert_same_rows(query(spark, folder), expected)
        else:
            assert_same_rows(query(spark, folder), expected)

    yield from submit_checks(request, compare_with_sql)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["odd", "sample"])
def test_query_matches_reference_sql(request, comparisons, data, name):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_expected_result_is_not_empty_on_edge_case_data(odd_folder, name):
    assert get_expected_rows(odd_folder, name).num_rows > 0


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
