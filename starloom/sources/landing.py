"""Read the stores' exports from the landing zone using explicit schemas."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.text import amount_text, date_text
from starloom.operators.frames import empty_frame
from starloom.session import configure
from starloom.storage.files import Folder
from starloom.storage.schemas import (
    BRIEF_DOCUMENT_COLUMNS,
    CATALOGUE_COLUMNS,
    DOCUMENT_COLUMNS,
    EDGE_COLUMNS,
    NODE_COLUMNS,
    Table,
)

log = logging.getLogger(__name__)

FORMATS = ("parquet", "json")

LANDING_TABLES = {
    "store_customers": Table(
        """customer_id bigint, source_system string, source_key string, name string, email string,
        gender string, country string, created_at string, active boolean,
        loaded_at timestamp_ntz"""
    ),
    "store_products": Table(CATALOGUE_COLUMNS),
    "store_orders": Table(
        """order_id bigint, source_system string, customer_id bigint, ordered_at string,
        channel string, currency string, total string, loaded_at timestamp_ntz"""
    ),
    "store_order_details": Table(
        """detail_id bigint, source_system string, order_id bigint, product_id bigint,
        quantity int, unit_price string, loaded_at timestamp_ntz"""
    ),
    "doc_orders": Table(DOCUMENT_COLUMNS),
    "doc_order_items": Table(
        """item_key string, order_key string, producto_id string, cantidad int,
        precio_unit decimal(18,2), moneda string"""
    ),
    "mapping_entries": Table(
        "entry_id bigint, codigo_alt string, sku string, nombre string"
    ),
    "graph_nodes": Table(NODE_COLUMNS),
    "graph_edges": Table(EDGE_COLUMNS),
    "api_requests": Table(
        "request_id bigint, received_at timestamp_ntz, endpoint string, body string"
    ),
    "fact_history": Table(
        """sale_id bigint, order_id bigint, customer_id bigint, product_id bigint, sale_date date,
        channel string, quantity int, unit_price_usd decimal(10,2), line_total_usd decimal(10,2),
        discount_pct decimal(5,2), loaded_at timestamp_ntz"""
    ),
    "exchange_rates": Table(
        """rate_date date, from_currency string, to_currency string, rate decimal(18,6),
        origin string"""
    ),
    "rate_responses": Table(
        "response_id bigint, kind string, fetched_at timestamp_ntz, body string"
    ),
}

# Order documents without item notes, which can be several kilobytes. Spark does not prune nested
# fields of an exploded array automatically, so jobs that don't need notes read with this schema.
BRIEF_DOCUMENTS_TABLE = Table(BRIEF_DOCUMENT_COLUMNS)


class Landing:
    """Reader for landing tables, each a file or folder named `<table>.parquet` or `<table>.json`.

    Exports overlap, so tables may contain duplicates. `table` returns the raw rows, while `orders`,
    `details` and `documents` deduplicate them. These three take a column list so that only the
    required columns are read and shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self._files = Folder(spark, folder)
        self._tables: dict[tuple[str, Table], DataFrame] = {}
        if not self._files.exists():
            raise FileNotFoundError(f"no landing folder at {folder}")

    def has_rows(self, name: str) -> bool:
        """Return whether the table exists and is non-empty."""
        return self._format(name) is not None and not self.table(name).isEmpty()

    def table(self, name: str, declared: Table | None = None) -> DataFrame:
        """Read a raw table, using the `declared` schema if given. Missing tables read as empty."""
        declared = declared or LANDING_TABLES[name]
        if (name, declared) not in self._tables:
            self._tables[name, declared] = self._read(name, declared.schema)
        return self._tables[name, declared]

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        declared: Table | None = None,
    ) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        fmt = self._format(name) or FORMATS[0]
        declared = declared or LANDING_TABLES[name]
        reader = self.spark.readStream.schema(declared.schema).option(
            "mode", "FAILFAST"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces make the path a glob, so the stream accepts either a file or a directory.
        return reader.load(f"{self._files.path}/{{{name}.{fmt}}}", fmt)

    def customers(self) -> DataFrame:
        """Return the four non-graph stores' customers, with the registration date `created_on`."""
        return self.table("store_customers").withColumn(
            "created_on", date_text("created_at")
        )

    def products(self) -> DataFrame:
        """Return the four non-graph stores' products."""
        return self.table("store_products")

    def orders(self, *columns: str) -> DataFrame:
        """Return distinct relational orders: `order_id` and `columns` from `cast_orders`."""
        return (
            cast_orders(self.table("store_orders"))
            .select("order_id", *columns)
            .distinct()
        )

    def details(self, *columns: str) -> DataFrame:
        """Return distinct relational lines: `detail_id` and `columns` from `cast_order_details`."""
        details = cast_order_details(self.table("store_order_details"))
        return details.select("detail_id", *columns).distinct()

    def documents(self, *columns: str) -> DataFrame:
        """Return distinct order documents: `order_key` and `columns` (all columns by default)."""
        documents = self.table("doc_orders")
        return (
            documents.select("order_key", *columns) if columns else documents
        ).distinct()

    def brief_documents(self) -> DataFrame:
        """Return the raw order documents without item notes."""
        return self.table("doc_orders", BRIEF_DOCUMENTS_TABLE)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        fmt = self._format(name)
        if not fmt:
            log.warning("%s has no %s; reading it as empty", self._files.path, name)
            return empty_frame(self.spark, schema)
        path = f"{self._files.path}/{name}.{fmt}"
        return self.spark.read.schema(schema).load(path, fmt, mode="FAILFAST")

    def _format(self, name: str) -> str | None:
        return next(
            (fmt for fmt in FORMATS if self._files.exists(f"{name}.{fmt}")), None
        )


def cast_orders(orders: DataFrame) -> DataFrame:
    """Add `order_date` and `total_amount`, parsed from the order headers' raw strings."""
    return orders.withColumns(
        {"order_date": date_text("ordered_at"), "total_amount": amount_text("total")}
    )


def cast_order_details(details: DataFrame) -> DataFrame:
    """Parse `unit_price` as a number, keeping the raw string in `price_text`."""
    return details.withColumns(
        {"price_text": F.col("unit_price"), "unit_price": amount_text("unit_price")}
    )
