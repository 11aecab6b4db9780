"""Readers for the document store, which holds nested order documents with embedded items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import CRC, PRICE_TYPE
from starloom.functions.text import first_non_empty, or_default
from starloom.functions.vocabulary import DOCUMENTS
from starloom.operators.joins import lookup
from starloom.sources.landing import Landing


def explode_items(documents: DataFrame) -> DataFrame:
    """Explode `items` into `item` and a zero-based `item_no`, keeping the other order columns."""
    return documents.select("*", F.posexplode("items").alias("item_no", "item")).drop(
        "items"
    )


def item_identifier() -> Column:
    """Return the product ID of an `item`, falling back to its first non-empty product code."""
    return first_non_empty(
        "item.producto_id",
        "item.equivalencias.sku",
        "item.equivalencias.alt",
        "item.sku",
    )


def order_currency(*fallback_cols: str) -> Column:
    """Return a document's currency, falling back to `fallback_cols` and then to CRC."""
    return or_default(first_non_empty("moneda", *fallback_cols), CRC)


def filter_store_rows(df: DataFrame) -> DataFrame:
    """Filter the shared customer or product table to the document store's rows."""
    return df.filter(F.col("source_system") == DOCUMENTS)


def order_headers(landing: Landing) -> DataFrame:
    """Build staging order headers, including orders without items."""
    return landing.documents("client_id", "fecha", "canal", "moneda", "total").select(
        *_order_fields(),
        order_currency().alias("currency"),
        F.col("total").alias("total_amount"),
    )


def sales_lines(landing: Landing, keep_notes: bool = False) -> DataFrame:
    """Build staging lines from the item collection, or from embedded items if it is empty.

    Item notes can be several kilobytes, so they are only read if `keep_notes` is set. Orders are
    deduplicated before their items are exploded; only orders with conflicting item lists need
    line-level deduplication.
    """
    if landing.has_rows("doc_order_items"):
        return _collection_lines(landing)
    documents = landing.table("doc_orders") if keep_notes else landing.brief_documents()
    orders = documents.groupBy(
        "order_key",
        "client_id",
        "canal",
        "moneda",
        F.col("fecha").cast("date").alias("fecha"),
    ).agg(F.collect_set("items").alias("versions"))
    single_version, multi_version = (
        _embedded_lines(
            orders.filter(cond).withColumn("items", F.explode("versions")), keep_notes
        )
        for cond in ("size(versions) = 1", "size(versions) > 1")
    )
    return single_version.union(multi_version.distinct()).withColumn(
        "line_key", F.col("source_key")
    )


def denormalize_orders(
    documents: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate orders and enrich them with customer name, email and item product details."""
    product_lookup = filter_store_rows(products).selectExpr(
        "source_key", "product_id", "name", "category"
    )
    items = explode_items(documents).selectExpr(
        "order_key",
        "item_no",
        "item.producto_id AS source_key",
        "item.cantidad AS quantity",
        "item.precio_unit AS unit_price",
    )
    item = F.struct("product_id", "name", "category", "quantity", "unit_price").alias(
        "item"
    )
    items_by_order = (
        lookup(items, product_lookup, "source_key")
        .groupBy("order_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("item_no", item)))["item"].alias(
                "order_items"
            )
        )
    )
    customer_lookup = filter_store_rows(customers).selectExpr(
        "source_key AS client_id", "name AS customer_name", "email AS customer_email"
    )
    headers = documents.selectExpr(
        "order_key", "client_id", "total", "metadatos.cupon AS coupon"
    )
    return (
        lookup(headers.distinct(), customer_lookup, "client_id")
        .join(items_by_order, "order_key", "left")
        .select(
            "order_key",
            "customer_name",
            "customer_email",
            "total",
            "coupon",
            F.coalesce("order_items", F.array()).alias("order_items"),
        )
    )


def _embedded_lines(documents: DataFrame, keep_notes: bool) -> DataFrame:
    return explode_items(documents).select(
        *_order_fields(),
        F.concat_ws("-", "order_key", "item_no").alias("source_key"),
        item_identifier().alias("product_key"),
        or_default("item.cantidad", 0).alias("quantity"),
        or_default("item.precio_unit", 0).cast(PRICE_TYPE).alias("unit_price"),
        order_currency().alias("currency"),
        F.col("moneda").alias("stated_currency"),
        *([F.col("item.descripcion").alias("product_desc")] if keep_notes else []),
    )


def _collection_lines(landing: Landing) -> DataFrame:
    items = (
        landing.table("doc_order_items")
        .distinct()
        .withColumnRenamed("moneda", "item_moneda")
    )
    orders = landing.documents("client_id", "fecha", "canal", "moneda")
    product_names = filter_store_rows(landing.products()).selectExpr(
        "source_key AS producto_id", "name"
    )
    return lookup(
        lookup(items, orders, "order_key"), product_names, "producto_id"
    ).select(
        *_order_fields(),
        F.col("item_key").alias("line_key"),
        F.concat_ws("-", "order_key", "producto_id").alias("source_key"),
        F.col("producto_id").alias("product_key"),
        or_default("cantidad", 0).alias("quantity"),
        or_default("precio_unit", 0).cast(PRICE_TYPE).alias("unit_price"),
        order_currency("item_moneda").alias("currency"),
        F.coalesce(first_non_empty("moneda", "item_moneda"), "moneda").alias(
            "stated_currency"
        ),
        F.col("name").alias("product_desc"),
    )


def _order_fields() -> list[Column]:
    return [
        F.lit(DOCUMENTS).alias("source_system"),
        F.col("order_key"),
        F.col("client_id").alias("customer_key"),
        F.col("canal").alias("channel"),
        F.col("fecha").cast("date").alias("order_date"),
    ]
