"""Extract the three relational stores: two SQL databases and a paginated REST service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import line_amount
from starloom.functions.text import amount_text, or_default
from starloom.functions.vocabulary import REST
from starloom.operators.joins import no_broadcast, lookup
from starloom.sources.landing import Landing

# The REST store exports only completed orders and omits the channel for web orders.
REST_STATUS = "COMPLETED"
REST_CHANNEL = "WEB"


def flatten_details(
    landing: Landing, stores: Sequence[str], keep_text: bool = False
) -> DataFrame:
    """Join the stores' order details to their order headers, customer keys and product keys.

    All details are kept: `has_order` is false if no order matches, and unmatched keys are null.
    `keep_text` retains the raw price and date strings for `get_quarantined_details`. Orders are
    joined last to avoid reshuffling their columns with every detail row.
    """
    price_col = "price_text" if keep_text else "unit_price"
    details = landing.details(
        "source_system", "order_id", "quantity", "product_id", price_col
    )
    details = details.filter(F.col("source_system").isin(*stores))
    headers = _build_order_headers(landing, *(["ordered_at"] if keep_text else []))
    products = landing.products().selectExpr("product_id", "source_key AS product_key")
    with_product = lookup(details, no_broadcast(products), "product_id")
    headers = no_broadcast(headers.withColumn("has_order", F.lit(True)))
    flattened = lookup(with_product, headers, "order_id").fillna({"has_order": False})
    return (
        flattened.withColumn("unit_price", amount_text(price_col))
        if keep_text
        else flattened
    )


def build_sales_lines(details: DataFrame) -> DataFrame:
    """Build staging sales lines from flattened order details.

    Details from the SQL stores require a matching order and product. All REST details are kept,
    with order-level defaults applied to those that have a matching order.
    """
    is_rest = F.col("source_system") == REST
    has_order = F.col("has_order")
    has_rest_order = is_rest & has_order
    return details.filter(
        is_rest | (has_order & F.col("product_key").isNotNull())
    ).select(
        "source_system",
        F.col("detail_id").cast("string").alias("line_key"),
        F.concat_ws("-", "order_id", "product_key").alias("source_key"),
        "detail_id",
        F.col("order_id").cast("string").alias("order_key"),
        "customer_key",
        "product_key",
        F.coalesce("channel", F.when(has_rest_order, REST_CHANNEL)).alias("channel"),
        "quantity",
        "unit_price",
        "currency",
        F.col("currency").alias("stated_currency"),
        "order_date",
        line_amount().alias("subtotal"),
        F.when(has_rest_order, REST_STATUS).alias("status"),
        F.when(has_rest_order, or_default("total_amount", 0)).alias("total_amount"),
    )


def get_quarantined_details(details: DataFrame) -> DataFrame:
    """Return unmatched or unparseable details, with the first failed check as `reason`."""
    reason = (
        F.when(~F.col("has_order"), "unknown_order")
        .when(F.col("product_key").isNull(), "unknown_product")
        .when(F.col("unit_price").isNull(), "unreadable_price")
        .when(F.col("order_date").isNull(), "unreadable_date")
    )
    return details.withColumn("reason", reason).filter("reason IS NOT NULL")


def build_rest_orders(landing: Landing) -> DataFrame:
    """Build staging order headers for the REST store, including orders with no details."""
    headers = _build_order_headers(landing, "source_system").filter(
        F.col("source_system") == REST
    )
    return headers.select(
        "source_system",
        F.col("order_id").cast("string").alias("order_key"),
        "customer_key",
        F.lit(REST_STATUS).alias("status"),
        or_default("channel", REST_CHANNEL).alias("channel"),
        "currency",
        or_default("total_amount", 0).alias("total_amount"),
        "order_date",
    )


def _build_order_headers(landing: Landing, *columns: str) -> DataFrame:
    orders = landing.orders(
        "customer_id", "channel", "currency", "total_amount", "order_date", *columns
    )
    customers = landing.table("store_customers").selectExpr(
        "customer_id", "source_key AS customer_key"
    )
    return lookup(orders, no_broadcast(customers), "customer_id")
