"""Test surrogate key stability in dimensions and star schema validation."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.errors import DataError
from starloom.star import channels, facts, orders, products
from starloom.storage.schemas import TABLES
from tests.support import create_df, collect_tuples


def test_service_codes_are_generated_sequentially_until_exhausted(
    spark, warehouse, caplog
):
    rows = [
        (1, None, "Envío"),
        (2, " ", "envío "),
        (3, None, "Montaje"),
        (4, " s9998", "Regalo"),
    ]
    catalogue_df = create_df(
        spark, "product_id bigint, sku string, name string", rows
    ).selectExpr(
        "*",
        "'SUPABASE' AS source_system",
        "'key' AS source_key",
        "'Servicios' AS category",
    )
    first_run_df = products.get_or_create_products(warehouse, catalogue_df)
    assert collect_tuples(first_run_df, "product_id", "code", "outcome") == [
        (1, "S9999", "generated"),
        (2, "S9999", "by_name"),
        (3, None, "exhausted"),
        (4, "S9998", "created"),
    ]
    assert "service codes are exhausted" in caplog.text
    products.get_or_create_products(warehouse, catalogue_df)
    assert collect_tuples(
        warehouse.read("dim_product"), "product_number", "code", "category_id"
    ) == [
        (1, "S9998", 1),
        (2, "S9999", 1),
    ]


def test_upsert_orders_preserves_id_and_updates_total(spark, warehouse):
    def load_orders(run_no: int, **totals: int) -> None:
        rows = [("MySQL", key, Decimal(usd)) for key, usd in totals.items()]
        schema = "source_system string, order_key string, total_usd decimal(38,2)"
        orders.upsert_orders(warehouse, create_df(spark, schema, rows), run_no)

    load_orders(1, m=10, z=20)
    load_orders(2, a=5, m=11)
    assert collect_tuples(
        warehouse.read("dim_order"), "order_id", "order_key", "total_usd"
    ) == [
        (1, "m", 11),
        (2, "z", 20),
        (3, "a", 5),
    ]


def test_validation_fails_on_duplicate_dimension_key_or_orphaned_fact(spark, warehouse):
    channels_df = channels.build_seed_channels(spark)
    with pytest.raises(
        DataError, match="has 2 dimension rows"
    ), warehouse.transaction() as tx:
        tx.replace(dim_channel=channels_df.union(channels_df))
        facts.validate_star_schema(tx)
    with pytest.raises(
        DataError, match="has 0 dimension rows"
    ), warehouse.transaction() as tx:
        constant_columns = dict.fromkeys(TABLES["fact_sales"].schema.names, F.lit(1))
        tx.replace(
            fact_sales=spark.range(1).withColumns(
                {**constant_columns, "loaded_at": tx.stamp}
            )
        )
        facts.validate_star_schema(tx)
