"""Tests for queries and jobs on a small sample dataset with hand-calculated expected results.

All rows are synthetic. Two catalogue rows share a SKU, two sales tie on price, several amounts
fall on a half-cent rounding boundary, and one sale is dated 2026.
"""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom import Landing
from starloom.currency.conversion import convert_to_currency
from starloom.currency.rates import promote_rates, upsert_manual_rates
from starloom.errors import DataError
from starloom.plans import ledger, migration, promotion, refresh
from starloom.quality import verification
from starloom.sources import relational
from starloom.sources.landing import LANDING_TABLES
from starloom.sources.staging import LandedStaging
from starloom.star import facts, orders, products
from tests.support import (
    QUERIES,
    write_landing_file,
    create_df,
    submit_checks,
    collect_tuples,
)

MARCH_1, MARCH_2, MARCH_3 = (date(2024, 3, day) for day in (1, 2, 3))
REST_STORE = "SUPABASE"

# Each tuple holds values for the leading columns of its table, in schema order.
SAMPLE_TABLES = {
    "store_customers": [
        (1, REST_STORE, "c1", "Ana", " ANA@x.example", "F", "CR", "2023-01-01", True),
        (2, "MongoDB", "c2", "Ana", "ana@x.example", "F", None, None, True),
    ],
    "store_products": [
        (1, REST_STORE, "p1", "A", None, None, "Taza", "Hogar", None, True),
        (2, REST_STORE, "p2", "A", None, None, "Vaso", "hogar ", None, True),
        (3, "MongoDB", "p3", "A#2", None, "m3", "Olla", None, None, True),
    ],
    "store_orders": [
        (1, REST_STORE, 1, "2024-03-01", "APP", "CRC", "1507.50"),
        (1, REST_STORE, 1, "2024-03-01", "APP", "CRC", "1507.50"),
        (2, REST_STORE, 1, "2026-01-05", "WEB", "usd", "7"),
    ],
    "store_order_details": [
        (1, REST_STORE, 1, 1, 1, "502.50"),
        (2, REST_STORE, 1, 2, 2, "502.50"),
        (3, REST_STORE, 2, 1, 1, "7"),
    ],
    "doc_orders": [
        (
            *("d1", "c2", datetime(2024, 3, 2), "Online", None, Decimal(1000)),
            [
                {"producto_id": "p3", "cantidad": 1, "precio_unit": Decimal(900)},
                {"producto_id": "gone", "cantidad": 1, "precio_unit": Decimal(100)},
            ],
        )
    ],
    "graph_nodes": [
        ("g2", "Cliente", json.dumps({"nombre": "Bo"})),
        ("g1", "Cliente", json.dumps({"nombre": "Bo"})),
        ("o1", "Orden", "{}"),
    ],
    "graph_edges": [
        ("REALIZO", "Cliente", "g2", "Orden", "o1", "{}"),
        *[("CONTIENE", "Orden", "o1", "Producto", "q", json.dumps({"precio_unit": 3}))]
        * 2,
    ],
    "fact_history": [
        (1, 50, 1, 1, MARCH_1, "app", 1, Decimal("0.10"), Decimal("0.10")),
        (2, 50, 1, 2, MARCH_1, "app", 2, Decimal(10), Decimal(20)),
        (3, 40, 2, 3, MARCH_1, "WEB", 1, Decimal(5), Decimal(5)),
        (4, 60, 1, 1, date(2025, 3, 9), None, 1, Decimal("0.12"), Decimal("0.12")),
        (5, 60, 1, 3, date(2025, 3, 9), None, 1, Decimal(4), Decimal(4)),
        (6, 60, 1, 1, None, None, 1, Decimal(1), Decimal(1)),
    ],
    "exchange_rates": [
        (MARCH_1, "CRC", "USD", Decimal(500)),
        (MARCH_3, "CRC", "USD", Decimal(510)),
        (MARCH_2, "EUR", "USD", Decimal("0.905")),
    ],
}

# Maps each query name to the columns to compare, followed by the expected rows as strings.
EXPECTED = {
    "legacy_star_migration": (
        "sale_id email product_code channel_id order_number order_total_usd",
        "1 ana@x.example A 3 2 20.10",
        "2 ana@x.example A#2 3 2 20.10",
        "4 ana@x.example A 1 3 5.12",
        "5 ana@x.example A#2#3 1 3 5.12",
    ),
    "warehouse_parity_rebuild": (
        "source_system fact_lines total_usd parity_total_usd lines_with_other_channel",
        "MongoDB 1 900.00 900.00 0",
        "SUPABASE 2 3.02 1507.50 2",
    ),
    "warehouse_load_verification": (
        "period fact_count with_rate unconverted_count total_usd avg_rate total_crc min_lag_days",
        "2024-03-01 2 2 0 3.02 500.0 1510.00 702",
        "2024-03-02 1 0 1 900.00 None None 701",
        "all 3 2 1 903.02 500.0 1510.00 701",
    ),
    "dearest_converted_sales": (
        "source_system rank_no product_name unit_price_usd unit_price_crc line_total_crc",
        "SUPABASE 1 Vaso 1.01 505.00 1005.00",
        "SUPABASE 2 Taza 1.01 505.00 505.00",
    ),
    "fx_pair_conversion": (
        "order_id target_currency converted_amount",
        *(
            "1 CRC 1507.50",
            "1 EUR None",
            "1 USD 3.02",
            "2 CRC 3570.00",
            "2 EUR 6.34",
            "2 USD 7.00",
        ),
    ),
    "target_attainment": (
        "customer_id target_month target_usd actual_usd targeted_products products_met",
        "1 3 23.12 4.12 2 1",
        "2 3 5.75 0.00 1 0",
    ),
    "monthly_sales_by_category": (
        "sale_month category country channel line_count order_count customer_count units total_usd",
        "2024-03 HOGAR CR APP 2 1 1 3 20.10",
        "2024-03 UNKNOWN UNKNOWN WEB 1 1 1 1 5.00",
        "2025-03 HOGAR CR UNKNOWN 1 1 1 1 0.12",
        "2025-03 UNKNOWN CR UNKNOWN 1 1 1 1 4.00",
        "UNKNOWN HOGAR CR UNKNOWN 1 1 1 1 1.00",
    ),
    "unlisted_product_codes": (
        "source_system product_key line_count first_sold",
        "MongoDB gone 1 2024-03-02",
        "NEO4J q 1 None",
    ),
    "latest_sales_both_currencies": (
        "rank_no sale_id unit_price_crc line_total_crc",
        *("1 3 2500.00 2500.00", "2 2 5000.00 10000.00", "3 1 50.00 50.00"),
    ),
    "rule_threshold_funnel": (
        "outcome rule_count avg_confidence",
        "kept 2 0.75",
        "low_lift 2 0.5",
    ),
    "products_with_rules": ("product_id name rule_count", "1 Taza 1", "2 Vaso 1"),
    "graph_customers_by_name": (
        "list_position customer_key order_count",
        "1 g1 0",
        "2 g2 1",
    ),
    "currency_profile": (
        "source_system currency line_count order_count amount",
        "MongoDB None 2 1 1000.00",
        "NEO4J None 1 1 3.00",
        "SUPABASE CRC 2 1 1507.50",
        "SUPABASE usd 1 1 7.00",
    ),
    "store_table_counts": (
        "source_system table_name delivered_rows distinct_rows",
        *(
            f"MSSQL_SRC {name} 0 0"
            for name in ("customers", "details", "orders", "products")
        ),
        *("MongoDB customers 1 1", "MongoDB details 2 2"),
        *("MongoDB orders 1 1", "MongoDB products 1 1"),
        *(
            f"MySQL {name} 0 0"
            for name in ("customers", "details", "orders", "products")
        ),
        *(
            "NEO4J customers 2 2",
            "NEO4J details 2 1",
            "NEO4J orders 1 1",
            "NEO4J products 0 0",
        ),
        *("SUPABASE customers 1 1", "SUPABASE details 3 3"),
        *("SUPABASE orders 3 2", "SUPABASE products 2 2"),
    ),
}


def write_landing_tables(folder, tables: dict[str, list[tuple]]) -> str:
    for table, rows in tables.items():
        write_landing_file(
            folder,
            table,
            [dict(zip(LANDING_TABLES[table].schema.names, row)) for row in rows],
        )
    return str(folder)


def format_rows(df, columns: str) -> list[str]:
    return [" ".join(map(str, row)) for row in collect_tuples(df, *columns.split())]


@pytest.fixture
def shop(spark, tmp_path, warehouse) -> Landing:
    """Write the sample landing tables and load their exchange rates into the warehouse."""
    landing = Landing(spark, write_landing_tables(tmp_path, SAMPLE_TABLES))
    upsert_manual_rates(warehouse, landing.table("exchange_rates"))
    promote_rates(warehouse)
    return landing


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    folder = write_landing_tables(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES)

    def check_query(name: str) -> None:
        columns, *expected_rows = EXPECTED[name]
        assert format_rows(QUERIES[name](spark, folder), columns) == expected_rows

    yield from submit_checks(request, check_query)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(request, answers, name):
    answers[request.node.nodeid].result()


def test_loads_after_migration_store_each_line_once(warehouse, shop):
    migration.migrate_history(warehouse, shop)
    ledger.load_date_range(warehouse, shop, MARCH_1, MARCH_3)
    staging = LandedStaging(shop).with_sales_materialized()
    promotion.promote(warehouse, staging)
    facts.validate_star_schema(warehouse)
    assert format_rows(
        warehouse.read("fact_sales"), "source_system line_total_usd"
    ) == [
        *("LEGACY 0.10", "LEGACY 0.12", "LEGACY 4.00", "LEGACY 20.00"),
        *(
            "MongoDB 100.00",
            "MongoDB 900.00",
            "SUPABASE 1.01",
            "SUPABASE 2.01",
            "SUPABASE 7.00",
        ),
    ]
    in_range_df = promotion.read_facts_in_key_range(
        warehouse, staging.sales.filter("line_key IN ('2', '3')")
    )
    assert format_rows(in_range_df, "source_system line_key") == [
        "SUPABASE 2",
        "SUPABASE 3",
    ]
    plan = in_range_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(source_system,SUPABASE)" in plan


@pytest.mark.parametrize(
    "spoil", ["explode(array(1L, 2L))", "bigint(NULL)"], ids=["twice", "loose"]
)
def test_load_rejects_duplicate_or_orphaned_facts(warehouse, shop, monkeypatch, spoil):
    def with_invalid_product_number(lines, _):
        return lines.selectExpr("*", f"{spoil} AS product_number")

    monkeypatch.setattr(facts, "with_product_number", with_invalid_product_number)
    with pytest.raises(DataError, match="2 lines became"):
        ledger.load_date_range(warehouse, shop, MARCH_1, MARCH_3)
    assert not warehouse.writes("fact_sales")


def test_service_codes_stay_stable_after_four_digit_overflow(
    spark, tmp_path, warehouse, shop
):
    new_batch = {
        "store_products": [
            (4, REST_STORE, "p4", "S9999", None, None, "Flete", "Servicios", MARCH_1),
            (5, REST_STORE, "p5", None, None, None, "Envío", "Servicios", MARCH_1),
            (6, REST_STORE, "p6", None, None, None, "envío", "Servicios", None),
            (7, REST_STORE, "p7", "E1", None, None, "Envío", "Servicios", MARCH_3),
        ],
        "store_orders": [(3, REST_STORE, 1, "2024-03-03", "WEB", "USD", "1")],
        "store_order_details": [
            (4, REST_STORE, 1, 6, 1, "1"),
            (5, REST_STORE, 3, 6, 1, "1"),
        ],
    }
    landing = Landing(spark, write_landing_tables(tmp_path, new_batch))
    with pytest.raises(DataError, match="past S9999"):
        ledger.load_date_range(warehouse, landing, MARCH_1, MARCH_1, strict=True)
    for day in (MARCH_1, MARCH_3):
        ledger.load_date_range(warehouse, landing, day, day)
    service_sales_df = facts.described_facts(warehouse).filter("store_product_id = 6")
    assert format_rows(service_sales_df, "run_no sku") == ["1 S10000", "2 S10000"]
    new_service_df = (
        landing.products().filter("product_id = 5").withColumn("name", F.lit("Montaje"))
    )
    resolved_df = products.get_or_create_products(
        warehouse, new_service_df, lasting=True
    )
    assert format_rows(resolved_df, "code") == ["S10001"]


def test_refresh_rebuilds_stale_star_schema(
    spark, tmp_path, warehouse, shop, monkeypatch
):
    def get_row_counts() -> list[int]:
        return list(
            warehouse.row_counts("staging_sales", "fact_sales", "fact_rejects").values()
        )

    stages_through_star = refresh.STAGES[: refresh.STAGES.index("star") + 1]
    refresh.refresh(warehouse, shop, "monday", ["extract-documents", "star"])
    assert get_row_counts() == [2, 1, 1]
    refresh.refresh(warehouse, shop, "monday", stages_through_star)
    assert get_row_counts() == [6, 4, 2]
    assert "2026-01-05" in format_rows(facts.described_facts(warehouse), "order_date")

    calls = []
    original_flatten = relational.flatten_details

    def flatten_spy(landing, stores, **kwargs):
        calls.append(stores)
        return original_flatten(landing, stores, **kwargs)

    monkeypatch.setattr(relational, "flatten_details", flatten_spy)
    new_batch = {
        "store_order_details": [
            (4, REST_STORE, 1, 1, 1, "5"),
            (5, "MySQL", 1, 1, 1, "5"),
        ]
    }
    refresh.refresh(
        warehouse,
        Landing(spark, write_landing_tables(tmp_path, new_batch)),
        stages=stages_through_star,
    )
    assert (get_row_counts(), calls) == ([8, 5, 3], [["MySQL", REST_STORE]])


def test_load_report_handles_empty_star_schema(warehouse):
    report = collect_tuples(verification.load_report(warehouse))
    assert report == [("all", 0, 0, 0, 0, None, 0, None, None, None, None, None, 0)]


def test_conversion_prefers_direct_rate_over_usd_cross_rate(spark):
    quotes = [("CRC", "USD", Decimal(500)), ("EUR", "USD", Decimal("0.9"))]
    rate_rows = [(MARCH_1, *quote) for quote in quotes] + [
        (MARCH_3, "CRC", "EUR", Decimal(400))
    ]
    rate_schema = (
        "rate_date date, from_currency string, to_currency string, rate decimal(18,6)"
    )
    amount_rows = [(day, "CRC", Decimal(-1000)) for day in (None, MARCH_2, MARCH_3)]
    amounts_df = create_df(
        spark, "order_date date, currency string, amount decimal(18,2)", amount_rows
    )
    converted_df = convert_to_currency(
        amounts_df, create_df(spark, rate_schema, rate_rows), F.lit("EUR")
    )
    actual = format_rows(converted_df, "order_date converted_amount")
    assert actual == ["None None", "2024-03-02 -1.80", "2024-03-03 -2.50"]


def test_totals_match_when_less_than_a_cent_apart(spark):
    amounts = enumerate(map(Decimal, ("1.005", "1.00", "1.024", "-3")))
    matched_df = orders.match_totals_within_cent(
        create_df(spark, "order_id long, amount decimal(38,4)", amounts)
    )
    assert format_rows(
        matched_df, "order_id stored_total match_count sharing_orders"
    ) == [
        *("0 1.00 2 2", "0 1.01 2 1", "1 1.00 1 2", "2 1.02 1 1", "3 None 0 0"),
    ]
