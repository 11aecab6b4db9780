"""Parse requests received by the stores' services, from batch or streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import CRC, PRICE_TYPE
from starloom.functions.properties import (
    parse_nested_array,
    parse_nested_object,
    with_props,
)
from starloom.functions.text import (
    amount_text,
    first_non_empty,
    first_non_zero,
    id_list,
    integer_text,
    non_empty,
    or_default,
    request_date,
)

# Sort order for deduplication: the latest request per key is kept.
REQUEST_SORT_COLUMNS = ("received_at", "request_id")

DEFAULT_CHANNEL = "WEB"
DEFAULT_TOP_N = 10


def parse_endpoint_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Filter requests to an endpoint and parse each body into `props` (null if malformed)."""
    return with_props(requests.filter(F.col("endpoint") == endpoint), "body")


def rejected(requests: DataFrame, reason: Column | None = None) -> DataFrame:
    """Return distinct parsed requests to quarantine: malformed or with a non-null `reason`."""
    parse_error = F.when(F.col("props").isNull(), "malformed_body")
    flagged = requests.withColumn(
        "reason", parse_error if reason is None else parse_error.otherwise(reason)
    )
    output_columns = "request_id", "received_at", "endpoint", "body", "reason"
    return flagged.filter("reason IS NOT NULL").select(*output_columns).distinct()


def normalize_order_requests(requests: DataFrame) -> DataFrame:
    """Normalize parsed order requests: resolve aliases, apply defaults and generate missing keys.

    A missing or unparseable order date defaults to the date received and sets `date_defaulted`.
    """
    props = F.col("props")
    order = F.col("orden")
    customer = F.col("cliente")
    parsed = requests.filter(props.isNotNull()).select(
        *REQUEST_SORT_COLUMNS,
        parse_nested_object(props["orden"]).alias("orden"),
        parse_nested_object(props["cliente"]).alias("cliente"),
        parse_nested_array(props["items"]).alias("items"),
    )
    parsed_date = request_date(order["fecha"])
    return parsed.select(
        *REQUEST_SORT_COLUMNS,
        _key(order["id"], order["ordenId"], prefix="ord").alias("order_key"),
        F.coalesce(parsed_date, F.col("received_at").cast("date")).alias("order_date"),
        parsed_date.isNull().alias("date_defaulted"),
        or_default(non_empty(order["canal"]), DEFAULT_CHANNEL).alias("channel"),
        or_default(non_empty(order["moneda"]), CRC).alias("currency"),
        or_default(amount_text(order["total"]), 0).cast(PRICE_TYPE).alias("total"),
        _key(customer["id"], customer["clienteId"], prefix="cli").alias("customer_key"),
        first_non_empty(customer["nombre"], customer["name"]).alias("nombre"),
        non_empty(customer["genero"]).alias("genero"),
        first_non_empty(customer["pais"], customer["country"]).alias("pais"),
        "items",
    )


def order_items(headers: DataFrame) -> DataFrame:
    """Explode the `items` from `normalize_order_requests` into one normalized row per item."""
    item = F.col("item")
    items = headers.select(
        *REQUEST_SORT_COLUMNS,
        "order_key",
        "currency",
        F.posexplode("items").alias("item_no", "item"),
    ).withColumn("item", parse_nested_object(item))
    fallback_key = F.concat_ws("-", F.lit("prod"), "request_id", "item_no")
    prices = (
        amount_text(item[name]) for name in ("precio_unit", "precioUnit", "precio")
    )
    return items.select(
        *REQUEST_SORT_COLUMNS,
        "order_key",
        "currency",
        "item_no",
        first_non_empty(
            item["productoId"], item["id"], item["sku"], fallback_key
        ).alias("product_key"),
        first_non_zero(integer_text(item["cantidad"]), default=1).alias("quantity"),
        first_non_zero(*prices, default=0).cast(PRICE_TYPE).alias("unit_price"),
        first_non_empty(item["nombre"], item["productoNombre"]).alias("nombre"),
        non_empty(item["sku"]).alias("sku"),
        non_empty(item["categoria"]).alias("categoria"),
    )


def carts(requests: DataFrame) -> DataFrame:
    """Parse cart requests into `request_id`, `cart` (distinct product ids) and `top_n`."""
    props = F.col("props")
    top_n = integer_text(props["topN"])
    return parse_endpoint_requests(requests, "cart").select(
        "request_id",
        id_list(props["productIds"]).alias("cart"),
        F.when(top_n > 0, top_n).otherwise(DEFAULT_TOP_N).alias("top_n"),
    )


def _key(*candidates: Column, prefix: str) -> Column:
    return first_non_empty(*candidates, F.concat_ws("-", F.lit(prefix), "request_id"))
