"""Table definitions and schemas for the warehouse.

Writers must supply the columns marked NOT NULL. Nullable columns missing from a job's output are
filled with null.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

# Key-to-block partitioning parameters. The layout of existing tables depends on these values.
IDS_PER_BLOCK = 2**20
ID_BLOCKS = 4096
TEXT_BLOCKS = 64


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    A table with a `change_key` is a changelog: for each key, the row with the highest `version` is
    the current one. Each column in `unique` has a uniqueness constraint enforced at commit time.
    Tables used for streaming key lookups are partitioned into blocks by `block_key`.
    """

    columns: str
    partition_by: str | None = None
    format: str = "parquet"
    change_key: tuple[str, ...] = ()
    version: tuple[str, ...] = ("batch_id",)
    unique: tuple[str, ...] = ()
    block_key: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema parsed from the column DDL."""
        return StructType.fromDDL(self.columns)

    @property
    def block(self) -> Column:
        """The block partition expression.

        IDs are bucketed by range because nearby IDs arrive together; string keys are hashed.
        """
        if isinstance(self.schema[self.block_key].dataType, LongType):
            return F.expr(
                f"int(pmod({self.block_key} DIV {IDS_PER_BLOCK}, {ID_BLOCKS}))"
            )
        return F.expr(f"int(pmod(xxhash64({self.block_key}), {TEXT_BLOCKS}))")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema exactly."""
        input_columns, select_exprs = set(df.columns), []
        for field in self.schema:
            if not field.nullable and field.name not in input_columns:
                raise ValueError(f"the required column {field.name} is missing")
            value = field.name if field.name in input_columns else "NULL"
            select_exprs.append(
                f"CAST({value} AS {field.dataType.simpleString()}) AS {field.name}"
            )
        return df.selectExpr(*select_exprs)


NODE_COLUMNS = "node_key string NOT NULL, node_label string NOT NULL, props_json string"
EDGE_COLUMNS = """
    edge_type string NOT NULL, from_label string, from_key string, to_label string, to_key string,
    props_json string"""
_DOCUMENT_COLUMNS_TEMPLATE = """
    order_key string NOT NULL, client_id string, fecha timestamp_ntz, canal string, moneda string,
    total decimal(18,2),
    items array<struct<
        producto_id: string, equivalencias: struct<sku: string, alt: string>, sku: string,
        {note} cantidad: int, precio_unit: decimal(18,2)>>,
    metadatos struct<cupon: string>, loaded_at timestamp_ntz"""
DOCUMENT_COLUMNS = _DOCUMENT_COLUMNS_TEMPLATE.format(note="descripcion: string,")
BRIEF_DOCUMENT_COLUMNS = _DOCUMENT_COLUMNS_TEMPLATE.format(note="")
CATALOGUE_COLUMNS = """
    product_id bigint NOT NULL, source_system string NOT NULL, source_key string NOT NULL,
    sku string, codigo_alt string, codigo_mongo string, name string, category string,
    registered_on date, active boolean"""
_STAGED_AT_COLUMN = "staged_at timestamp_ntz NOT NULL"
_REJECTED_REQUEST_COLUMNS = """
    request_id bigint NOT NULL, received_at timestamp_ntz, endpoint string, body string,
    reason string NOT NULL"""

FACT_TABLES = {
    "fact_sales": Table(
        """line_key string NOT NULL, source_system string NOT NULL, order_id bigint NOT NULL,
        customer_key bigint NOT NULL, product_number bigint NOT NULL, time_id int NOT NULL,
        channel_id int NOT NULL, rate_id bigint, quantity int NOT NULL,
        unit_price_usd decimal(18,2) NOT NULL, line_total_usd decimal(38,2) NOT NULL,
        discount_pct decimal(5,2), currency string, fx_missing boolean, mapped boolean,
        store_customer_id bigint, store_product_id bigint, run_no int,
        loaded_at timestamp_ntz NOT NULL, sale_month string NOT NULL""",
        partition_by="sale_month",
    ),
    "fact_rejects": Table(
        """source_system string NOT NULL, line_key string, order_key string, product_key string,
        email string, channel string, quantity int, unit_price decimal(18,2), currency string,
        order_date date, reason string NOT NULL"""
    ),
    "sales_targets": Table(
        """customer_id bigint NOT NULL, product_id bigint NOT NULL, target_year int NOT NULL,
        target_month int NOT NULL, sold_usd decimal(38,2) NOT NULL, order_count bigint,
        min_usd decimal(38,2), stretch_usd decimal(38,2), noise int,
        target_usd decimal(38,2) NOT NULL"""
    ),
    "association_rules": Table(
        """rule_id bigint NOT NULL, antecedent array<bigint> NOT NULL,
        consequent array<bigint> NOT NULL, antecedent_ids string NOT NULL,
        consequent_ids string NOT NULL, antecedent_names string, consequent_names string,
        basket_count bigint NOT NULL, support decimal(10,6) NOT NULL,
        confidence decimal(10,6) NOT NULL, lift decimal(10,6) NOT NULL,
        run_at timestamp_ntz NOT NULL, active boolean NOT NULL"""
    ),
}

DIMENSION_TABLES = {
    "dim_order": Table(
        """order_id bigint NOT NULL, source_system string, order_key string,
        total_usd decimal(38,2) NOT NULL"""
    ),
    "dim_product": Table(
        """product_number bigint NOT NULL, code string NOT NULL, name string, category string,
        category_id bigint, source_system string, first_run int""",
        unique=("code",),
    ),
    "dim_category": Table(
        "category_id bigint NOT NULL, category_key string NOT NULL, name string NOT NULL"
    ),
    "dim_customer": Table(
        """customer_key bigint NOT NULL, email string NOT NULL, name string, gender string,
        country string, created_on date, source_system string, first_run int""",
        unique=("email",),
    ),
    "dim_time": Table(
        """time_id int NOT NULL, calendar_date date NOT NULL, calendar_year int NOT NULL,
        calendar_month int NOT NULL, calendar_day int NOT NULL"""
    ),
    "dim_channel": Table(
        "channel_id int NOT NULL, name string NOT NULL, channel_type string NOT NULL"
    ),
}

RATE_TABLES = {
    "dim_exchange_rate": Table(
        """rate_id bigint NOT NULL, rate_date date NOT NULL, from_currency string NOT NULL,
        to_currency string NOT NULL, rate decimal(18,6) NOT NULL"""
    ),
    "staging_rates": Table(
        """rate_date date NOT NULL, from_currency string NOT NULL, to_currency string NOT NULL,
        rate decimal(18,6) NOT NULL, origin string, fetched_at timestamp_ntz, response_id bigint,
        updated_at timestamp_ntz"""
    ),
}

CONTROL = {
    "product_map": Table(
        """source_system string NOT NULL, product_key string NOT NULL, source_code string NOT NULL,
        sku_oficial string NOT NULL, descripcion string, activo boolean NOT NULL,
        is_default boolean NOT NULL"""
    ),
    "order_tracking": Table(
        """order_id bigint NOT NULL, source_system string NOT NULL, order_key string NOT NULL,
        first_run int"""
    ),
    "load_ledger": Table("entry string NOT NULL, run_no int"),
}

STAGING_TABLES = {
    "staging_customers": Table(
        f"""customer_id bigint NOT NULL, source_system string NOT NULL, source_key string NOT NULL,
        name string, email string, gender string, country string, created_on date, {_STAGED_AT_COLUMN}"""
    ),
    "staging_products": Table(f"{CATALOGUE_COLUMNS}, {_STAGED_AT_COLUMN}"),
    "staging_orders": Table(
        f"""source_system string NOT NULL, order_key string NOT NULL, customer_key string,
        status string, channel string, currency string, total_amount decimal(18,2),
        order_date date, {_STAGED_AT_COLUMN}"""
    ),
    "staging_sales": Table(
        f"""source_system string NOT NULL, line_key string NOT NULL, source_key string,
        detail_id bigint, order_key string, customer_key string, product_key string, channel string,
        quantity int, unit_price decimal(18,2), currency string, order_date date,
        subtotal decimal(38,2), status string, total_amount decimal(18,2), product_desc string,
        category_key string, stated_currency string, {_STAGED_AT_COLUMN}"""
    ),
    "staging_nodes": Table(f"{NODE_COLUMNS}, {_STAGED_AT_COLUMN}"),
    "staging_edges": Table(f"{EDGE_COLUMNS}, {_STAGED_AT_COLUMN}"),
    "staging_quarantine": Table(
        f"""detail_id bigint NOT NULL, source_system string NOT NULL, order_id bigint,
        product_id bigint, quantity int, price_text string, ordered_at string,
        reason string NOT NULL, {_STAGED_AT_COLUMN}"""
    ),
}

SHOP_TABLES = {
    "graph_nodes": Table(NODE_COLUMNS),
    "graph_edges": Table(EDGE_COLUMNS),
    "shop_catalogue": Table(CATALOGUE_COLUMNS),
    "recommendation_export": Table(
        """product_id bigint NOT NULL, warehouse_id bigint,
        recommendations array<struct<
            consequent_ids: string, consequent_names: string, support: decimal(10,6),
            confidence: decimal(10,6), lift: decimal(10,6)>> NOT NULL""",
        format="json",
    ),
    "completion_partners": Table(
        "item bigint NOT NULL, partner bigint NOT NULL, weight bigint NOT NULL"
    ),
    "completion_popularity": Table(
        "item bigint NOT NULL, basket_count bigint NOT NULL, popularity_rank bigint NOT NULL"
    ),
}

VALIDATION_TABLES = {
    "converted_orders": Table(
        """order_id bigint NOT NULL, order_date date, rate decimal(18,6), status string NOT NULL,
        total_usd decimal(38,2)"""
    ),
    "unconverted_orders": Table(
        """order_id bigint NOT NULL, order_date date, rate decimal(18,6), status string NOT NULL,
        currency string, total_amount decimal(18,2)"""
    ),
    "constraint_violations": Table(
        "table_name string NOT NULL, row_id bigint NOT NULL, rule_name string NOT NULL"
    ),
    "valid_documents": Table(DOCUMENT_COLUMNS),
    "invalid_documents": Table(f"""{DOCUMENT_COLUMNS},
        violations array<struct<rule_name: string, violation_count: int>> NOT NULL"""),
    "unresolved_documents": Table(
        f"{DOCUMENT_COLUMNS}, unresolved_items bigint NOT NULL"
    ),
    "rejected_requests": Table(_REJECTED_REQUEST_COLUMNS),
}

STREAMING_TABLES = {
    "document_facts": Table(
        """order_key string NOT NULL, item_no int NOT NULL, customer_id bigint NOT NULL,
        product_id bigint NOT NULL, order_date date NOT NULL, quantity int NOT NULL,
        line_total_usd decimal(38,2) NOT NULL, fx_missing boolean NOT NULL""",
        block_key="order_key",
    ),
    "document_rejects": Table(
        """order_key string NOT NULL, item_no int NOT NULL, client_id string, producto_id string,
        quantity int, unit_price decimal(18,2), order_date date, reason string NOT NULL""",
        block_key="order_key",
    ),
    "assembled_orders": Table(
        """order_id bigint NOT NULL, status string NOT NULL, order_date date,
        header_total decimal(18,2), line_count bigint NOT NULL, lines_total decimal(38,2) NOT NULL,
        batch_id bigint NOT NULL""",
        change_key=("order_id",),
        block_key="order_id",
    ),
    "assembled_details": Table(
        "detail_id bigint NOT NULL, order_id bigint NOT NULL", block_key="detail_id"
    ),
    "daily_sales": Table(
        """sale_date date NOT NULL, channel string NOT NULL, sale_count bigint NOT NULL,
        units bigint NOT NULL, total_usd decimal(38,2) NOT NULL, total_crc decimal(38,2),
        batch_id bigint NOT NULL""",
        change_key=("sale_date", "channel"),
    ),
    "live_customers": Table(
        """email string NOT NULL, customer_key bigint NOT NULL, first_customer_id bigint NOT NULL,
        first_loaded_at timestamp_ntz, name string, country string, account_count bigint NOT NULL,
        batch_id bigint NOT NULL""",
        change_key=("email",),
        block_key="email",
    ),
    "customer_accounts": Table(
        "customer_id bigint NOT NULL, customer_key bigint NOT NULL",
        block_key="customer_id",
    ),
    "rejected_accounts": Table(
        "customer_id bigint NOT NULL, source_system string, email string, reason string NOT NULL",
        block_key="customer_id",
    ),
    "requested_orders": Table(
        """order_key string NOT NULL, request_id bigint NOT NULL,
        received_at timestamp_ntz NOT NULL, order_date date NOT NULL,
        date_defaulted boolean NOT NULL, channel string NOT NULL, currency string NOT NULL,
        total decimal(18,2) NOT NULL, batch_id bigint NOT NULL""",
        change_key=("order_key",),
        block_key="order_key",
        version=("received_at", "request_id"),
    ),
    "malformed_order_requests": Table(
        _REJECTED_REQUEST_COLUMNS, block_key="request_id"
    ),
    "cart_answers": Table(
        """request_id bigint NOT NULL, cart_size int NOT NULL, status string NOT NULL,
        antecedent_ids string, consequent_ids string, score decimal(21,12)""",
        block_key="request_id",
    ),
    "basket_lines": Table(
        "basket bigint NOT NULL, item bigint NOT NULL", block_key="basket"
    ),
    "item_counts": Table(
        "item bigint NOT NULL, basket_count bigint NOT NULL, batch_id bigint NOT NULL",
        change_key=("item",),
        block_key="item",
    ),
}

# Listed in truncation order: each table comes before the tables it references.
TABLES = {
    **FACT_TABLES,
    **STREAMING_TABLES,
    **SHOP_TABLES,
    **VALIDATION_TABLES,
    **CONTROL,
    **DIMENSION_TABLES,
    **STAGING_TABLES,
    **RATE_TABLES,
}
