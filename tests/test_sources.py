"""Test source extracts, the mapping file and the demo store. All test data is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starloom import Landing
from starloom.errors import DataError
from starloom.operators.constraints import find_violations
from starloom.quality import checks
from starloom.sources.demo import generate_demo_tables
from starloom.sources.landing import cast_order_details, cast_orders
from starloom.sources.staging import extract_stores
from starloom.star import code_map
from tests.support import write_landing_file, create_df, collect_tuples


def test_extract_quarantines_invalid_details_and_keeps_staging_on_corrupt_input(
    spark, tmp_path, warehouse
):
    store = {"source_system": "MySQL"}
    write_landing_file(
        tmp_path, "store_products", [{**store, "product_id": 1, "source_key": "A"}]
    )
    dates = enumerate(("2024-05-06 10:00:00", "06/05/2024"), 1)
    orders = [
        {**store, "order_id": order_id, "ordered_at": ordered_at}
        for order_id, ordered_at in dates
    ]
    write_landing_file(tmp_path, "store_orders", orders)
    fields = "detail_id", "order_id", "product_id", "unit_price"
    details = [
        (1, 1, 1, "5"),
        (2, 9, 1, "5"),
        (3, 1, None, "5"),
        (4, 1, 1, "5,5"),
        (5, 2, 1, "5"),
    ]
    write_landing_file(
        tmp_path,
        "store_order_details",
        [store | dict(zip(fields, d)) for d in details * 2],
    )
    extract_stores(warehouse, Landing(spark, str(tmp_path)), "MySQL")

    (tmp_path / "store_orders.parquet" / "cut.parquet").write_bytes(
        b"not a whole Parquet file"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        extract_stores(warehouse, Landing(spark, str(tmp_path)), "MySQL")

    staged_df = warehouse.read("staging_sales").filter("staged_at IS NOT NULL")
    assert collect_tuples(staged_df, "detail_id") == [(1,), (4,), (5,)]
    assert collect_tuples(
        warehouse.read("staging_quarantine"), "detail_id", "reason"
    ) == [
        (2, "unknown_order"),
        (3, "unknown_product"),
        (4, "unreadable_price"),
        (5, "unreadable_date"),
    ]


def test_extract_reads_json_documents_and_prefers_separate_item_collection(
    spark, tmp_path, warehouse
):
    item = {"equivalencias": {"alt": "ALT-1"}, "cantidad": 2, "precio_unit": 1500}
    documents = [{"order_key": "a", "fecha": "2024-05-06T23:00:00", "items": [item]}]
    documents.append({"order_key": "b", "total": 7})
    (tmp_path / "doc_orders.json").write_text("\n".join(map(json.dumps, documents)))

    def extract_and_collect_lines():
        extract_stores(warehouse, Landing(spark, str(tmp_path)), "MongoDB")
        columns = (
            "source_key",
            "product_key",
            "quantity",
            "unit_price",
            "currency",
            "order_date",
        )
        return collect_tuples(warehouse.read("staging_sales"), *columns)

    write_landing_file(tmp_path, "doc_order_items", [])
    assert extract_and_collect_lines() == [
        ("a-0", "ALT-1", 2, Decimal(1500), "CRC", date(2024, 5, 6))
    ]
    assert collect_tuples(warehouse.read("staging_orders"), "order_key") == [
        ("a",),
        ("b",),
    ]
    write_landing_file(
        tmp_path,
        "doc_order_items",
        [{"item_key": "i", "order_key": "a", "producto_id": "p"}],
    )
    assert extract_and_collect_lines() == [
        ("a-p", "p", 0, Decimal(0), "CRC", date(2024, 5, 6))
    ]


def test_unknown_store_or_missing_folder_is_rejected(
    spark, tmp_path, landing, warehouse
):
    with pytest.raises(ValueError, match="unknown store"):
        extract_stores(warehouse, landing, "mysql")
    with pytest.raises(FileNotFoundError):
        Landing(spark, str(tmp_path / "nowhere"))


def test_mapping_file_replaces_only_its_own_rows_and_only_when_valid(
    spark, tmp_path, warehouse
):
    listings = [("MSSQL_SRC", "SKU-1", "Taza"), ("MySQL", "ALT-1", "Taza")]
    schema = "source_system string, source_key string, name string"
    code_map.seed_code_map(warehouse, create_df(spark, schema, listings))
    mapping_file = tmp_path / "mapping.json"

    def collect_mappings():
        return collect_tuples(
            warehouse.read("product_map"), "source_code", "sku_oficial"
        )

    with pytest.raises(DataError, match="cannot read"):
        code_map.load_mapping_file(warehouse, str(mapping_file))
    entries = [{"codigo_alt": "ALT-2", "sku": sku} for sku in ("SKU-8", "SKU-9", "")]
    mapping_file.write_text(json.dumps(entries)[:-20])
    with pytest.raises(DataError, match="not a JSON array"):
        code_map.load_mapping_file(warehouse, str(mapping_file))
    mapping_file.write_text("[]")
    code_map.load_mapping_file(warehouse, str(mapping_file))
    assert collect_mappings() == [("ALT-1", "ALT-1"), ("SKU-1", "SKU-1")]

    mapping_file.write_text(json.dumps(entries, indent=2))
    assert code_map.load_mapping_file(warehouse, str(mapping_file)) == {
        "valid": 2,
        "incomplete": 1,
    }
    assert collect_mappings() == [("ALT-2", "SKU-9"), ("SKU-1", "SKU-1")]


def test_demo_tables_pass_quality_checks(spark):
    tables = generate_demo_tables(spark, customers=20, products=10, orders=200)
    assert [df.count() for df in tables.values()] == [20, 10, 200, 700]
    rules = [rule for rule in checks.CONSTRAINTS if rule.table in tables]
    assert collect_tuples(find_violations(tables.get, rules)) == []
    orders_df = cast_orders(tables["store_orders"])
    details_df = cast_order_details(tables["store_order_details"])
    assert collect_tuples(checks.check_header_totals(orders_df, details_df)) == []
