"""Queries that each build one part of the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.currency.rates import with_daily_rate
from starloom.functions.money import CRC, convert_amount_if, line_amount, total
from starloom.functions.text import or_default, upper_key
from starloom.functions.vocabulary import MSSQL, MYSQL, REST, SQL_STORES, channel_name
from starloom.operators.frames import union_all
from starloom.operators.merge import INSERTED, UPDATED
from starloom.session import materialize
from starloom.sources.landing import Landing, cast_orders
from starloom.sources.staging import LandedStaging
from starloom.star import (
    calendar,
    categories,
    channels,
    code_map,
    customers,
    identity,
    orders,
    products,
    sales,
)
from starloom.storage.warehouse import Warehouse

# Incremental queries replay the warehouse's history as two loads: the rows that arrived before
# FIRST_LOAD_DATE, then all rows.
FIRST_LOAD_DATE = date(2025, 1, 1)
SECOND_LOAD_DATE = date(2026, 2, 1)


def conform_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the sales lines of all five stores to a common schema without dropping any."""
    return sales.conform(_open_staging(spark, folder)).select(*sales.SALE_COLUMNS)


def fact_sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conformed lines that a rebuild rejects, each with its first rejection reason."""
    staging = _open_staging(spark, folder)
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as tx:
        tx.replace(
            fact_rejects=sales.get_validated_sales(staging).filter("reason IS NOT NULL")
        )
    return warehouse.read("fact_rejects").select(*sales.SALE_COLUMNS, "reason")


def dim_customer_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customers by email across all five stores, keeping the latest registration."""
    return customers.build_customer_dimension(
        _open_staging(spark, folder).accounts
    ).select(
        "email",
        "customer_key",
        "name",
        "gender",
        "country",
        "created_on",
        "source_system",
        "candidate_count",
    )


def dim_customer_priority_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after two upserts that resolve conflicts by store priority."""
    accounts = Landing(spark, folder).customers()
    warehouse = Warehouse.scratch(spark)
    customers.upsert_customers(
        warehouse, _filter_first_load(accounts), FIRST_LOAD_DATE, run_no=1
    )
    customers.upsert_customers(warehouse, accounts, SECOND_LOAD_DATE, run_no=2)
    return warehouse.read("dim_customer").select(
        "email", "customer_key", "name", "gender", "country", "created_on", "first_run"
    )


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct categories across all stores, with ids assigned in name order."""
    dimension = categories.build_category_dimension(_open_staging(spark, folder))
    return dimension.select("category_key", "category_id", "name")


def dim_product_unified(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the five catalogues by name and category and assign official SKUs."""
    return products.build_unified_products(_open_staging(spark, folder)).select(
        "sku", "product_number", "name_key", "category_key", "name", "original_code"
    )


def product_code_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each store's product codes to official SKUs by product name."""
    staging = _open_staging(spark, folder)
    return products.map_products_by_name(
        staging, products.build_unified_products(staging)
    ).drop("product_number")


def dim_product_priority_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension after upserting the MySQL catalogue, then both SQL catalogues."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    code_map.replace_mapping(warehouse, landing.table("mapping_entries"))
    listings = products.get_store_listings(landing.products())
    products.upsert_products(warehouse, _filter_by_stores(listings, MYSQL), run_no=1)
    products.upsert_products(
        warehouse, _filter_by_stores(listings, *SQL_STORES), run_no=2
    )
    outcome = (
        F.when(F.col("first_run") == 1, UPDATED).otherwise(INSERTED).alias("outcome")
    )
    return warehouse.read("dim_product").select(
        "code", "product_number", "name", "category", "source_system", outcome
    )


def product_get_or_create(spark: SparkSession, folder: str) -> DataFrame:
    """Look up or create a code for each REST product in a dimension seeded from MSSQL."""
    catalogue = Landing(spark, folder).products()
    warehouse = Warehouse.scratch(spark)
    mssql_products = _filter_by_stores(catalogue, MSSQL).withColumn(
        "code", F.col("source_key")
    )
    products.insert_missing_products(warehouse, mssql_products)
    resolved = products.get_or_create_products(
        warehouse, _filter_by_stores(catalogue, REST)
    )
    return resolved.select("product_id", "code", "outcome")


def unlisted_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return sold product keys missing from the catalogues; promotion must infer these members."""
    return products.find_unlisted_codes(_open_staging(spark, folder))


def dim_time_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two-year base calendar extended with any sale dates outside it."""
    landing = Landing(spark, folder)
    base_calendar = calendar.build_base_calendar(spark)
    sale_dates = union_all(
        [
            cast_orders(landing.table("store_orders")).select("order_date"),
            landing.table("doc_orders").selectExpr("date(fecha) AS order_date"),
            landing.table("fact_history").selectExpr("sale_date AS order_date"),
        ]
    )
    new_days = calendar.missing_days(base_calendar, sale_dates).withColumn(
        "added", F.lit(True)
    )
    return base_calendar.withColumn("added", F.lit(False)).unionByName(new_days)


def dim_channel_discover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seed channels and those found in orders, each with its type and order count."""
    landing = Landing(spark, folder)
    seed_channels = channels.build_seed_channels(spark)
    order_channels = landing.orders("channel").select("channel")
    order_channels = order_channels.union(landing.documents("canal").select("canal"))
    counts = materialize(
        order_channels.groupBy(channel_name("channel").alias("name")).agg(
            F.count("*").alias("order_count")
        )
    )
    dimension = seed_channels.unionByName(
        channels.build_missing_channels(seed_channels, counts.select("name"))
    )
    return dimension.join(counts, "name", "left").fillna({"order_count": 0})


def dim_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders of all five stores that have a positive total, in source currency."""
    return orders.compute_order_totals(_open_staging(spark, folder))


def order_key_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Return relational orders after two loads, with stable, sequential ids and USD totals."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    amounts = (
        landing.details("order_id", "quantity", "unit_price")
        .groupBy("order_id")
        .agg(total(line_amount()).alias("amount"))
    )
    headers = landing.orders("source_system", "currency", "order_date", "loaded_at")
    orders_with_amounts = headers.join(amounts, "order_id", "left")
    orders_with_rates = with_daily_rate(
        orders_with_amounts, landing.table("exchange_rates")
    )
    total_usd = convert_amount_if(
        upper_key("currency") == CRC, or_default("amount", 0), "rate"
    )
    incoming = materialize(
        orders_with_rates.select(
            "source_system",
            F.col("order_id").cast("string").alias("order_key"),
            total_usd.alias("total_usd"),
            "loaded_at",
        )
    )
    order_by = ["source_system", F.col("order_key").cast("bigint")]
    orders.upsert_orders(
        warehouse, _filter_first_load(incoming), run_no=1, order=order_by
    )
    orders.upsert_orders(warehouse, incoming, run_no=2, order=order_by)
    totals = warehouse.read("dim_order").select("order_id", "total_usd")
    return (
        warehouse.read("order_tracking")
        .join(totals, "order_id")
        .selectExpr(
            "bigint(order_key) AS order_id",
            "source_system",
            "order_id AS warehouse_order_id",
            "first_run",
            "total_usd",
        )
    )


def order_total_band_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match orders to stored totals within a cent, showing which would collide if keyed by total."""
    landing = Landing(spark, folder)
    headers = landing.orders("currency", "order_date", "total_amount").dropna(
        subset="total_amount"
    )
    amount = convert_amount_if(
        F.col("currency") == CRC, "total_amount", "rate", scale=4
    )
    amounts = with_daily_rate(headers, landing.table("exchange_rates")).select(
        "order_id", amount.cast("decimal(24,4)").alias("amount")
    )
    return orders.match_totals_within_cent(materialize(amounts)).select(
        "order_id", "amount", "stored_total", "match_count", "sharing_orders"
    )


def resolve_product_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each document item to a product by its id or code."""
    landing = Landing(spark, folder)
    resolved = materialize(
        identity.resolve_item_products(landing.brief_documents(), landing.products())
    )
    identity.write_unresolved_documents(
        Warehouse.scratch(spark), landing.table("doc_orders"), resolved
    )
    return resolved


def product_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each catalogue row to a cluster based on shared codes and the mapping file."""
    landing = Landing(spark, folder)
    return identity.build_identity_clusters(
        landing.products(), landing.table("mapping_entries")
    )


def _open_staging(spark: SparkSession, folder: str) -> LandedStaging:
    return LandedStaging(Landing(spark, folder))


def _filter_by_stores(df: DataFrame, *stores: str) -> DataFrame:
    return df.filter(F.col("source_system").isin(*stores))


def _filter_first_load(df: DataFrame) -> DataFrame:
    return df.filter(F.col("loaded_at").cast("date") < FIRST_LOAD_DATE)
