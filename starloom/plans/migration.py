"""Migrate the legacy warehouse to the new star schema, preserving customer, product and sale ids."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.functions.text import upper_key
from starloom.functions.vocabulary import channel_id, gender_by_word
from starloom.operators.joins import no_broadcast, lookup, skew_aware_lookup
from starloom.operators.ranking import first_per_key, number_rows
from starloom.plans.reset import reset_dependent_state
from starloom.session import run_concurrently
from starloom.sources.landing import Landing
from starloom.star import calendar, categories, channels, customers, facts
from starloom.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# The `source_system` of migrated orders and facts.
LEGACY = "LEGACY"

# Tables whose contents would be inconsistent with the migrated ids.
TRUNCATED_TABLES = ("dim_category", "dim_time", "fact_rejects", "product_map")


def migrate_history(warehouse: Warehouse, landing: Landing) -> dict[str, object]:
    """Overwrite the star schema with legacy warehouse data; return row counts and the USD total.

    Only active customers and products are migrated. Accounts are deduplicated by email, keeping the
    lowest id. A sale is migrated if it has a date and its customer and product are migrated; it is
    never reassigned. If products share a code, the lowest id keeps it and the others are suffixed
    with '#' and their id.
    """
    history = landing.table("fact_history")
    with warehouse.transaction() as tx:
        reset_dependent_state(tx)
        for table in TRUNCATED_TABLES:
            tx.truncate(table)
        order_ids, *_ = run_concurrently(
            tx.spark,
            lambda: _migrate_orders(tx, history),
            lambda: _migrate_products(tx, landing.products()),
            lambda: calendar.insert_missing_dates(tx, history.select("sale_date")),
            lambda: tx.replace(
                dim_customer=_deduplicate_customers(landing.customers()),
                dim_channel=channels.build_seed_channels(tx.spark),
            ),
        )
        lines = history.filter("sale_date IS NOT NULL").select(
            "sale_id",
            F.col("order_id").alias("old_order_id"),
            F.col("customer_id").alias("customer_key"),
            F.col("product_id").alias("product_number"),
            F.col("sale_date").alias("order_date"),
            channel_id(upper_key("channel")).alias("channel_id"),
            "quantity",
            "unit_price_usd",
            "line_total_usd",
            "discount_pct",
        )
        lines = skew_aware_lookup(
            lines, tx.read("dim_product"), "product_number", "left_semi"
        )
        lines = lines.join(
            no_broadcast(tx.read("dim_customer")), "customer_key", "left_semi"
        )
        lines = lookup(lines, no_broadcast(order_ids), "old_order_id").withColumns(
            {
                "line_key": F.col("sale_id").cast("string"),
                "source_system": F.lit(LEGACY),
            }
        )
        tx.replace(fact_sales=facts.fact_rows(lines, tx))
        report = facts.summarize_star_schema(tx)
    log.info("migrated the history: %s", report)
    return report


def _deduplicate_customers(accounts: DataFrame) -> DataFrame:
    active_accounts = customers.filter_valid_emails(accounts.filter("active"))
    return first_per_key(active_accounts, "email", ["customer_id"]).withColumns(
        {"customer_key": F.col("customer_id"), "gender": gender_by_word("gender")}
    )


def _migrate_products(tx: Transaction, listings: DataFrame) -> None:
    active_products = listings.filter("active").selectExpr(
        "product_id AS product_number",
        "coalesce(sku, codigo_alt, codigo_mongo, source_key) AS code",
        "name",
        "category",
        "source_system",
    )
    categories.insert_missing_categories(tx, active_products)
    min_id_per_code = active_products.groupBy("code").agg(
        F.min("product_number").alias("holder")
    )
    # Also suffix codes that already contain '#', so they cannot collide with a suffixed code.
    keeps_code = (F.col("product_number") == F.col("holder")) & ~F.col("code").contains(
        "#"
    )
    suffixed_code = F.concat_ws("#", "code", "product_number")
    products_df = lookup(active_products, min_id_per_code, "code").withColumn(
        "code", F.when(keeps_code, F.col("code")).otherwise(suffixed_code)
    )
    tx.replace(
        dim_product=categories.with_category_id(products_df, tx.read("dim_category"))
    )


def _migrate_orders(tx: Transaction, history: DataFrame) -> DataFrame:
    """Write one order per legacy order id, totaling all its sales, including those not migrated."""
    totals = history.groupBy(F.col("order_id").alias("old_order_id")).agg(
        total("line_total_usd").alias("total_usd")
    )
    numbered_df = number_rows(totals, ["old_order_id"], "order_id")
    orders = numbered_df.withColumns(
        {
            "source_system": F.lit(LEGACY),
            "order_key": F.col("old_order_id").cast("string"),
        }
    )
    tx.replace(dim_order=orders, order_tracking=orders)
    return numbered_df.select("old_order_id", "order_id")
