"""Streaming jobs for orders and sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.currency.conversion import convert_at_daily_rate
from starloom.currency.rates import with_daily_rate
from starloom.functions.money import (
    convert_to_cents_at_rate,
    from_cents,
    line_amount,
    total,
)
from starloom.functions.text import or_default
from starloom.functions.vocabulary import label
from starloom.operators.frames import union_all
from starloom.operators.joins import anti_join, lookup
from starloom.operators.ranking import last_per_key
from starloom.session import materialize, run_concurrently
from starloom.sources import requests
from starloom.sources.documents import explode_items, order_currency, filter_store_rows
from starloom.sources.landing import cast_order_details, cast_orders
from starloom.sources.requests import REQUEST_SORT_COLUMNS
from starloom.storage.warehouse import Transaction
from starloom.streaming.changelog import (
    append_batch,
    read_current_rows,
    append_changes,
    read_matching_rows,
    filter_new_rows,
)
from starloom.streaming.runner import StreamJob


def document_facts(
    documents: DataFrame, customers: DataFrame, products: DataFrame, rates: DataFrame
) -> StreamJob:
    """Build a job that writes each order document item as a USD fact row or a rejected row."""
    items = explode_items(documents).select(
        "order_key",
        "item_no",
        "client_id",
        F.col("item.producto_id").alias("producto_id"),
        F.col("item.cantidad").alias("quantity"),
        F.col("item.precio_unit").alias("unit_price"),
        order_currency().alias("currency"),
        F.col("fecha").cast("date").alias("order_date"),
    )
    customer_ids = filter_store_rows(customers).selectExpr(
        "source_key AS client_id", "customer_id"
    )
    product_ids = filter_store_rows(products).selectExpr(
        "source_key AS producto_id", "product_id"
    )
    reject_reason = (
        F.when(~or_default(F.col("quantity") > 0, False), "bad_quantity")
        .when(~or_default(F.col("unit_price") > 0, False), "bad_price")
        .when(F.col("product_id").isNull(), "unknown_product")
        .when(F.col("customer_id").isNull(), "unknown_customer")
        .when(F.col("order_date").isNull(), "bad_date")
    )

    def apply_batch(tx: Transaction, batch: DataFrame, batch_id: int) -> None:
        new_items = filter_new_rows(tx, "document_facts", batch.distinct(), "order_key")
        new_items = anti_join(
            new_items,
            read_matching_rows(tx, "document_rejects", batch, "order_key"),
            "order_key",
        )
        resolved = lookup(
            lookup(new_items, customer_ids, "client_id"), product_ids, "producto_id"
        )
        validated = materialize(resolved.withColumn("reason", reject_reason))
        append_batch(
            tx,
            document_facts=convert_at_daily_rate(
                validated.filter("reason IS NULL"), rates
            ),
            document_rejects=validated.filter("reason IS NOT NULL"),
        )

    return StreamJob("document_facts", items, apply_batch)


def order_assembly(orders: DataFrame, details: DataFrame) -> StreamJob:
    """Build a job that upserts one row per order from headers and details arriving in any order."""
    headers = cast_orders(orders).selectExpr(
        "order_id", "true AS has_header", "order_date", "total_amount AS header_total"
    )
    lines = cast_order_details(details).select(
        "order_id", "detail_id", line_amount().alias("lines_total")
    )
    status = F.expr(
        "CASE WHEN max(has_header) IS NULL THEN 'no_header' "
        "WHEN sum(line_count) > 0 THEN 'matched' ELSE 'no_details' END"
    )

    def apply_batch(tx: Transaction, batch: DataFrame, batch_id: int) -> None:
        batch_lines = batch.filter("detail_id IS NOT NULL").select(*lines.columns)
        new_lines = materialize(
            filter_new_rows(
                tx, "assembled_details", batch_lines.distinct(), "detail_id"
            )
        )
        existing_orders = read_current_rows(tx, "assembled_orders", batch).withColumn(
            "has_header", F.when(F.col("status") != "no_header", True)
        )
        parts = [
            existing_orders,
            batch.filter("has_header"),
            new_lines.withColumn("line_count", F.lit(1)),
        ]
        assembled = (
            union_all(parts)
            .groupBy("order_id")
            .agg(
                status.alias("status"),
                F.max("order_date").alias("order_date"),
                F.max("header_total").alias("header_total"),
                or_default(F.sum("line_count"), 0).alias("line_count"),
                total("lines_total").alias("lines_total"),
            )
        )
        run_concurrently(
            tx.spark,
            lambda: append_changes(tx, "assembled_orders", assembled, batch_id),
            lambda: append_batch(tx, assembled_details=new_lines),
        )

    return StreamJob("order_assembly", union_all([headers, lines]), apply_batch)


def daily_sales(sales: DataFrame, rates: DataFrame) -> StreamJob:
    """Build a job that maintains daily sales totals per channel, with no cutoff for late data.

    The state store holds one row per day and channel. Each micro-batch emits only updated rows.
    """
    totals = (
        sales.filter("sale_date IS NOT NULL")
        .groupBy("sale_date", label("channel").alias("channel"))
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("quantity").alias("units"),
            total("line_total_usd").alias("total_usd"),
        )
    )

    def apply_batch(tx: Transaction, updated_totals: DataFrame, batch_id: int) -> None:
        with_rates = with_daily_rate(updated_totals, rates, "sale_date")
        total_crc = from_cents(convert_to_cents_at_rate("total_usd", "rate"))
        append_changes(
            tx, "daily_sales", with_rates.withColumn("total_crc", total_crc), batch_id
        )

    return StreamJob("daily_sales", totals, apply_batch, output_mode="update")


def order_requests(api_requests: DataFrame) -> StreamJob:
    """Build a job that upserts each order's latest header and quarantines malformed requests."""

    def apply_batch(tx: Transaction, batch: DataFrame, batch_id: int) -> None:
        headers = requests.normalize_order_requests(batch).drop("items")
        latest_headers = last_per_key(headers, "order_key", REQUEST_SORT_COLUMNS)
        append_changes(tx, "requested_orders", latest_headers, batch_id)
        malformed = filter_new_rows(
            tx, "malformed_order_requests", requests.rejected(batch), "request_id"
        )
        append_batch(tx, malformed_order_requests=malformed)

    parsed_requests = requests.parse_endpoint_requests(api_requests, "order")
    return StreamJob("order_requests", parsed_requests, apply_batch)
