"""Test that loads shuffle few rows and columns and send no unbounded table through the driver."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from starloom import Landing
from starloom.operators import joins
from starloom.plans import ledger, queries
from starloom.plans.promotion import promote
from starloom.plans.rebuild import rebuild_star
from starloom.quality import verification
from starloom.session import materialize
from starloom.sources import documents, relational
from starloom.sources.staging import LandedStaging
from starloom.star import facts
from tests.support import write_landing_file, create_df, collect_tuples


def get_exchange_columns(df, node_type: str = "Exchange") -> list[set[str]]:
    """Return the input columns of each `node_type` node (shuffles by default) in the plan of `df`."""
    sql_utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(rf"\) {node_type}\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def count_shuffles_with_columns(shuffles: list[set[str]], *column_names: str) -> int:
    return sum(columns.issuperset(column_names) for columns in shuffles)


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_shuffles_no_extra_columns(spark):
    joined_df = joins.lookup(
        spark.range(9), spark.range(5).selectExpr("id", "-id AS value"), "id"
    )
    assert sorted(map(len, get_exchange_columns(joined_df))) == [1, 2]


def test_hot_keys_are_joined_without_a_shuffle(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 2 = 0, nullif(id % 6, 4), id) AS key", "id"
    )
    lookup_df = spark.range(9_000).selectExpr(
        "nullif(id % 8000, 2) AS key", "id AS value"
    )
    (hot_df, broadcast_df), (remaining_df, _) = joins.split_hot_keys(
        df, lookup_df, "key"
    )
    assert remaining_df.filter("id % 2 = 0").isEmpty() and not remaining_df.isEmpty()
    assert not get_exchange_columns(joins.lookup(hot_df, broadcast_df, "key"))
    expected = collect_tuples(df.join(lookup_df, "key", "left"))
    assert collect_tuples(joins.skew_aware_lookup(df, lookup_df, "key")) == expected


@pytest.fixture
def written_shuffles(like_a_cluster, monkeypatch) -> list[set[str]]:
    """Record the columns of every shuffle in the plans of DataFrames written during the test."""
    shuffles = []

    def record_shuffles(write_method):
        def wrapper(writer, *args, **kwargs):
            shuffles.extend(get_exchange_columns(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, record_shuffles(getattr(DataFrameWriter, name))
        )
    return shuffles


def test_promote_shuffles_lines_without_email_or_code(
    landing, warehouse, written_shuffles
):
    promote(warehouse, LandedStaging(landing))
    assert count_shuffles_with_columns(written_shuffles, "line_key", "customer_key")
    assert not count_shuffles_with_columns(written_shuffles, "line_key", "email")
    assert not count_shuffles_with_columns(written_shuffles, "line_key", "code")


def test_rebuild_computes_usd_amounts_after_joins(landing, warehouse, written_shuffles):
    rebuild_star(warehouse, LandedStaging(landing))
    assert (
        count_shuffles_with_columns(written_shuffles, "line_key", "line_total_usd") == 1
    )


def test_parity_rebuilds_share_validated_lines(spark, odd_folder, monkeypatch):
    drafts = []
    monkeypatch.setattr(queries, "draft_star", lambda *_: object())
    monkeypatch.setattr(queries, "rebuild_star", lambda *args: drafts.append(args[4]))
    queries.warehouse_parity_rebuild(spark, odd_folder)
    first, second = drafts
    assert first is second is not None


@pytest.mark.usefixtures("like_a_cluster")
def test_flatten_details_shuffles_one_price_column_and_no_order_columns(landing):
    shuffles = get_exchange_columns(
        relational.flatten_details(landing, ["MySQL"], keep_text=True)
    )
    assert count_shuffles_with_columns(shuffles, "detail_id", "price_text")
    assert not count_shuffles_with_columns(shuffles, "detail_id", "unit_price")
    assert not count_shuffles_with_columns(shuffles, "detail_id", "customer_key")


def test_top_conversions_joins_dimensions_only_for_top_n_candidates(
    spark, warehouse, monkeypatch
):
    constant_columns = (
        "customer_key",
        "product_number",
        "time_id",
        "channel_id",
        "rate_id",
        "quantity",
    )
    sales_df = spark.range(100).selectExpr(
        *(f"1 AS {name}" for name in constant_columns),
        *(
            "id AS line_key",
            "id AS order_id",
            "'MySQL' AS source_system",
            "'CRC' AS currency",
        ),
        *("id DIV 5 AS unit_price_usd", "id DIV 5 AS line_total_usd"),
        *("'2024-01-02' AS loaded_at", "'2024-01' AS sale_month"),
    )
    rate_schema = "rate_id long, rate_date date, from_currency string, to_currency string, rate int"
    with warehouse.transaction() as tx:
        tx.replace(
            fact_sales=sales_df,
            dim_order=sales_df.selectExpr(
                "order_id", "200 - order_id AS order_key", "1 AS total_usd"
            ),
            dim_exchange_rate=create_df(
                spark, rate_schema, [(1, date(2024, 1, 1), "CRC", "USD", 500)]
            ),
        )
    candidate_counts = []

    def spy_described_facts(source_warehouse, df):
        candidate_counts.append(df.count())
        return facts.described_facts(source_warehouse, df)

    monkeypatch.setattr(verification, "described_facts", spy_described_facts)
    top_df = verification.top_conversions_by_price(warehouse, limit=2)
    assert collect_tuples(top_df, "rank_no", "order_key") == [(1, "101"), (2, "102")]
    assert candidate_counts == [5]


def test_tables_and_intermediate_results_are_written_with_zstd(spark, warehouse):
    entries_df = materialize(spark.range(9).selectExpr("md5(string(id)) AS entry"))
    with warehouse.transaction() as tx:
        tx.replace(load_ledger=entries_df)
    for df in (entries_df, warehouse.read("load_ledger")):
        assert {name.split(".")[-2] for name in df.inputFiles()} == {"zstd"}


def test_range_load_does_not_broadcast_orders_customers_or_products(landing):
    headers_df = materialize(landing.orders(*ledger.HEADER_COLUMNS))
    validated_df = ledger._validate_details(
        landing, headers_df, landing.table("exchange_rates")
    )
    assert get_exchange_columns(validated_df, "BroadcastExchange") == [
        {"order_date", "rate"}
    ]


def test_documents_are_deduplicated_before_explode_and_keep_distinct_lines(
    spark, tmp_path
):
    a, b, c = (
        {"producto_id": key, "cantidad": 1, "precio_unit": Decimal(2)} for key in "abc"
    )
    orders = [("x", [a, a]), ("x", [a, a]), ("y", [a, b]), ("y", [a, c]), ("z", None)]
    write_landing_file(
        tmp_path,
        "doc_orders",
        [{"order_key": key, "items": items} for key, items in orders],
    )
    lines_df = documents.sales_lines(Landing(spark, str(tmp_path)))
    assert count_shuffles_with_columns(
        get_exchange_columns(lines_df), "order_key", "client_id"
    )
    expected = [("x-0", "a"), ("x-1", "a"), ("y-0", "a"), ("y-1", "b"), ("y-1", "c")]
    assert collect_tuples(lines_df, "line_key", "product_key") == expected
