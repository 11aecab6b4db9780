"""Per-store queries. Each extract stages its store in a scratch warehouse and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.vocabulary import DOCUMENTS, GRAPH, REST, SQL_STORES
from starloom.sources.documents import denormalize_orders
from starloom.sources.landing import Landing
from starloom.sources.staging import extract_stores
from starloom.storage.warehouse import Warehouse

LINE_COLUMNS = (
    "source_system",
    "order_key",
    "customer_key",
    "product_key",
    "channel",
    "quantity",
    "unit_price",
    "currency",
    "order_date",
)


def extract_relational_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Extract both SQL stores' lines that have an order and product, parsing amounts and dates."""
    return _load_staging_sales(spark, folder, *SQL_STORES).select(
        "detail_id", "source_key", *LINE_COLUMNS
    )


def extract_rest_source(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all REST store order lines, with subtotals, order fields and default values."""
    lines = _load_staging_sales(spark, folder, REST)
    return lines.select(
        "detail_id", *LINE_COLUMNS, "subtotal", "status", "total_amount"
    )


def extract_document_source(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one sales line per item in the order documents."""
    return _load_staging_sales(spark, folder, DOCUMENTS).select(
        "source_key", *LINE_COLUMNS, "product_desc"
    )


def extract_graph_source(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one sales line per customer -> order -> product path."""
    return _load_staging_sales(spark, folder, GRAPH).select(
        *LINE_COLUMNS, "category_key"
    )


def document_orders_populated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order documents enriched with customer and product details."""
    landing = Landing(spark, folder)
    return denormalize_orders(
        landing.brief_documents(), landing.customers(), landing.products()
    )


def _load_staging_sales(spark: SparkSession, folder: str, *stores: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    extract_stores(warehouse, Landing(spark, folder), *stores)
    return warehouse.read("staging_sales")
