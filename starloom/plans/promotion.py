"""Promotion: incrementally merge staging into an existing warehouse, preserving surrogate keys."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.currency.conversion import convert_at_daily_rate
from starloom.currency.rates import promote_rates
from starloom.functions.vocabulary import (
    LINE_KEY,
    UNKNOWN_CATEGORY,
    UNKNOWN_NAME,
    PRODUCT_KEY,
    is_valid_email,
)
from starloom.operators.joins import no_broadcast, lookup, skew_aware_lookup
from starloom.session import materialize, run_concurrently
from starloom.sources.staging import Staging
from starloom.star import (
    calendar,
    channels,
    code_map,
    customers,
    facts,
    orders,
    products,
    sales,
)
from starloom.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

RUN_MARKER = "promotion"


def promote(
    warehouse: Warehouse,
    staging: Staging | None = None,
    run_date: date | None = None,
    sales_before: date | None = None,
) -> None:
    """Promote rates, products, customers and channels, then append new sales.

    A line requires an email, a product key and a date; any missing dimension members it references
    are inserted. Lines are identified by their source system and line key, so reruns are idempotent.
    `sales_before` excludes lines dated on or after that day.
    """
    with warehouse.transaction() as tx:
        staging = staging or Staging(tx)
        run_no = (tx.mark(RUN_MARKER) or {"run_no": 0})["run_no"] + 1
        run_date = run_date or tx.started_at.date()

        def upsert_customers_and_get_lines() -> DataFrame:
            customers.upsert_customers(tx, staging.accounts, run_date, run_no)
            return materialize(_get_new_lines(tx, staging, sales_before))

        lines, *_ = run_concurrently(
            tx.spark,
            upsert_customers_and_get_lines,
            lambda: promote_rates(tx),
            lambda: products.upsert_products(
                tx, products.get_all_listings(staging), run_no
            ),
        )
        rates = tx.read("dim_exchange_rate")
        accepted_count, product_numbers, *_ = run_concurrently(
            tx.spark,
            lines.count,
            lambda: _resolve_product_numbers(tx, lines, run_no),
            lambda: channels.insert_missing_channels(tx, lines.select("channel")),
            lambda: calendar.insert_missing_dates(tx, lines.select("order_date")),
            lambda: orders.accumulate_order_totals(
                tx, convert_at_daily_rate(lines, rates), run_no
            ),
        )
        lines = facts.with_channel_id(
            skew_aware_lookup(lines, product_numbers, PRODUCT_KEY), tx
        )
        lines = orders.with_order_id(lines, tx.read("order_tracking"))
        facts.append_facts(
            tx, convert_at_daily_rate(lines, rates), accepted_count, run_no
        )
        tx.set_mark(RUN_MARKER, {"run_no": run_no})
    log.info("promotion %d is committed", run_no)


def read_facts_in_key_range(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Read existing facts within each store's `line_key` range in `lines`, regardless of date.

    The predicate is pushed down to the scan, which skips files from other stores and older loads.
    """
    key_ranges = lines.groupBy("source_system").agg(
        F.min("line_key"), F.max("line_key")
    )
    in_key_range = F.lit(False)
    for store, min_key, max_key in key_ranges.collect():
        in_key_range |= (F.col("source_system") == store) & F.col("line_key").between(
            min_key, max_key
        )
    return warehouse.read("fact_sales").filter(in_key_range)


def _get_new_lines(
    tx: Transaction, staging: Staging, sales_before: date | None
) -> DataFrame:
    """Return valid lines not yet in the fact table, with `customer_key` replacing the email."""
    staged_sales = staging.sales.dropna(subset=["product_key", "order_date"])
    if sales_before:
        staged_sales = staged_sales.filter(F.col("order_date") < sales_before)
    if (
        tx.writes("fact_sales")
        and not (existing_facts := read_facts_in_key_range(tx, staging.sales)).isEmpty()
    ):
        staged_sales = staged_sales.join(
            no_broadcast(existing_facts), list(LINE_KEY), "left_anti"
        )
    accounts = facts.with_customer_key(sales.get_account_emails(staging.accounts), tx)
    lines = sales.conform_lines(staged_sales, accounts).filter(is_valid_email("email"))
    return lines.drop("email").fillna(0, ["quantity", "unit_price"])


def _resolve_product_numbers(
    tx: Transaction, lines: DataFrame, run_no: int
) -> DataFrame:
    """Return the `product_number` and `mapped` flag for each source product in `lines`."""
    sold_products = materialize(lines.select(*PRODUCT_KEY).distinct())
    _add_unlisted_products(tx, sold_products, run_no)
    product_map = tx.read("product_map").select(
        *PRODUCT_KEY, "sku_oficial", "is_default"
    )
    product_codes = lookup(
        sold_products, no_broadcast(product_map), PRODUCT_KEY
    ).selectExpr(
        *PRODUCT_KEY,
        "coalesce(sku_oficial, product_key) AS code",
        "is_default <=> false AS mapped",
    )
    return materialize(facts.with_product_number(product_codes, tx).drop("code"))


def _add_unlisted_products(
    tx: Transaction, sold_products: DataFrame, run_no: int
) -> None:
    """Insert placeholder products and identity mappings for unmapped codes so no sale is dropped."""
    unlisted_products = sold_products.join(
        no_broadcast(tx.read("product_map")), list(PRODUCT_KEY), "left_anti"
    )
    listings = materialize(
        unlisted_products.select(
            "product_key",
            F.col("product_key").alias("code"),
            F.lit(code_map.AUTO).alias("source_system"),
            F.lit(UNKNOWN_NAME).alias("name"),
            F.lit(UNKNOWN_CATEGORY).alias("category"),
        ).distinct()
    )
    run_concurrently(
        tx.spark,
        lambda: code_map.add_identity_mappings(tx, listings),
        lambda: products.insert_missing_products(tx, listings, run_no),
    )
