"""Checks for constraints that the source databases declare but their exports do not enforce."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import MONEY_TYPE, line_amount, total
from starloom.functions.vocabulary import CHANNELS
from starloom.operators.constraints import (
    Check,
    Constraint,
    ForeignKey,
    Unique,
    not_null,
    find_violations,
)
from starloom.sources.landing import Landing
from starloom.storage.warehouse import Warehouse

MAX_NAME_LENGTH = 100

# To add checks, extend these constraints and pass the result to `check_constraints`.
CONSTRAINTS: tuple[Constraint, ...] = (
    not_null("store_customers", "name_null", "name"),
    Check("store_customers", "name_length", f"length(name) <= {MAX_NAME_LENGTH}"),
    not_null("store_customers", "email_null", "email"),
    Check("store_customers", "email_format", "contains(email, '@')"),
    Unique(
        "store_customers",
        "email_unique",
        ("source_system", "nullif(lower(trim(email)), '')"),
    ),
    not_null("store_products", "name_null", "name"),
    Unique(
        "store_products",
        "sku_unique",
        ("source_system", "nullif(lower(trim(sku)), '')"),
    ),
    Unique("store_orders", "id_unique", ("order_id",)),
    not_null("store_orders", "customer_null", "customer_id"),
    ForeignKey("store_orders", "customer_exists", "customer_id", "store_customers"),
    Check("store_orders", "channel_allowed", f"upper(trim(channel)) IN {CHANNELS}"),
    Unique("store_order_details", "id_unique", ("detail_id",)),
    ForeignKey("store_order_details", "order_exists", "order_id", "store_orders"),
    not_null("store_order_details", "product_null", "product_id"),
    ForeignKey("store_order_details", "product_exists", "product_id", "store_products"),
    not_null("store_order_details", "quantity_null", "quantity"),
    Check("store_order_details", "quantity_positive", "quantity > 0"),
    not_null("fact_history", "date_null", "sale_date"),
    ForeignKey("fact_history", "customer_exists", "customer_id", "store_customers"),
    ForeignKey("fact_history", "product_exists", "product_id", "store_products"),
)

# Document store schema rules. Each predicate is true when an order or item violates the rule.
DOCUMENT_RULES = {
    "client_required": "coalesce(client_id, '') = ''",
    "channel_allowed": "coalesce(canal, '') NOT IN ('Online', 'Tienda', 'Telefono')",
    "currency_allowed": "coalesce(moneda, '') <> 'CRC'",
    "total_required": "total IS NULL",
    "total_integer": "total <> floor(total)",
}
ITEM_RULES = {
    "product_required": "coalesce(item.producto_id, '') = ''",
    "quantity_required": "item.cantidad IS NULL",
    "price_required": "item.precio_unit IS NULL",
    "price_integer": "item.precio_unit <> floor(item.precio_unit)",
}


def check_constraints(
    warehouse: Warehouse,
    landing: Landing,
    constraints: Iterable[Constraint] = CONSTRAINTS,
) -> None:
    """Check the landing tables and overwrite `constraint_violations` with the results."""
    with warehouse.transaction() as tx:
        tx.replace(constraint_violations=find_violations(landing.table, constraints))


def check_header_totals(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Return orders whose header total cannot be verified or differs from the sum of their lines.

    The `finding` column identifies the first check that failed.
    """
    is_valid_line = F.expr(
        "product_id IS NOT NULL AND quantity > 0 AND unit_price >= 0"
    )
    line_totals = details.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        total(line_amount()).alias("lines_total"),
        F.count_if(is_valid_line).alias("sound_lines"),
    )
    comparison = (
        orders.withColumnRenamed("total_amount", "header_total")
        .join(line_totals, "order_id", "left")
        .fillna(0, ["line_count", "lines_total"])
        .withColumn(
            "difference",
            (F.col("header_total") - F.col("lines_total")).cast(MONEY_TYPE),
        )
    )
    finding = (
        F.when(F.col("header_total").isNull(), "bad_total")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("sound_lines") < F.col("line_count"), "bad_line")
        .when(F.col("difference") != 0, "mismatch")
    )
    return (
        comparison.withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .drop("sound_lines")
    )


def with_violations(documents: DataFrame) -> DataFrame:
    """Add a `violations` array with the name and count of each rule an order document violates."""
    count_exprs = {
        name: f"int({predicate})" for name, predicate in DOCUMENT_RULES.items()
    }
    for name, predicate in ITEM_RULES.items():
        count_exprs[name] = f"array_size(filter(items, item -> {predicate}))"
    struct_exprs = ", ".join(
        f"struct('{name}' AS rule_name, {count_expr} AS violation_count)"
        for name, count_expr in count_exprs.items()
    )
    return documents.selectExpr(
        "*",
        f"filter(array({struct_exprs}), entry -> entry.violation_count > 0) AS violations",
    )


def validate_documents(warehouse: Warehouse, documents: DataFrame) -> None:
    """Write valid and invalid order documents to separate tables."""
    validated = with_violations(documents)
    with warehouse.transaction() as tx:
        tx.replace(
            valid_documents=validated.filter("size(violations) = 0"),
            invalid_documents=validated.filter("size(violations) > 0"),
        )
