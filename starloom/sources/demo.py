"""Generate a synthetic relational store of any size for trying out jobs and sizing a cluster.

Every value is derived from a row's ID, so executors write their ranges independently, only the
order totals require a shuffle, and the output is deterministic for given row counts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import PRICE_TYPE, USD, line_amount, total
from starloom.functions.vocabulary import CHANNELS, MSSQL
from starloom.session import run_concurrently
from starloom.sources.landing import LANDING_TABLES
from starloom.star.calendar import CALENDAR_START, CALENDAR_END

# Sample values, assigned to rows round-robin.
COUNTRIES = ("Norte", "Centro", "Sur")
CATEGORIES = ("Cocina", "Jardín", "Oficina", "Taller", "Viaje")
GENDERS = ("Femenino", "Masculino")

MIN_LINES_PER_ORDER = 2
MAX_LINES_PER_ORDER = 5

# Every Nth order starts with products 1 and 2, so that association rule mining finds a rule.
BUNDLE_INTERVAL = 7


def generate_demo_tables(
    spark: SparkSession, customers: int, products: int, orders: int
) -> dict[str, DataFrame]:
    """Generate the four landing tables, with valid foreign keys and totals matching the lines."""
    if min(customers, orders) < 1 or products < MIN_LINES_PER_ORDER:
        raise ValueError(
            f"a store needs a customer, an order and {MIN_LINES_PER_ORDER} products"
        )
    details = _generate_details(_ids(spark, "order_id", orders), products)
    tables = {
        "store_customers": _generate_customers(_ids(spark, "customer_id", customers)),
        "store_products": _generate_products(_ids(spark, "product_id", products)),
        "store_orders": _generate_orders(details, customers),
        "store_order_details": details,
    }
    return {
        name: LANDING_TABLES[name].conform(df.withColumn("source_system", F.lit(MSSQL)))
        for name, df in tables.items()
    }


def write_demo_store(
    spark: SparkSession, folder: str, customers: int, products: int, orders: int
) -> None:
    """Write the demo tables to a landing folder. Spark raises if a table already exists."""
    tables = generate_demo_tables(spark, customers, products, orders).items()
    write_jobs = (
        partial(df.write.parquet, f"{folder}/{name}.parquet") for name, df in tables
    )
    run_concurrently(spark, *write_jobs)


def _generate_customers(ids: DataFrame) -> DataFrame:
    return ids.withColumns(
        {
            "source_key": F.col("customer_id"),
            "name": F.format_string("Cliente %d", "customer_id"),
            "email": F.format_string("cliente%d@tienda.example", "customer_id"),
            "gender": _round_robin(GENDERS, "customer_id"),
            "country": _round_robin(COUNTRIES, "customer_id"),
            "created_at": _date_from_id("customer_id"),
            "active": F.lit(True),
        }
    )


def _generate_products(ids: DataFrame) -> DataFrame:
    sku = F.format_string("DEMO-%05d", "product_id")
    return ids.withColumns(
        {
            "source_key": sku,
            "sku": sku,
            "name": F.format_string("Artículo %d", "product_id"),
            "category": _round_robin(CATEGORIES, "product_id"),
            "active": F.lit(True),
        }
    )


def _generate_details(order_ids: DataFrame, products: int) -> DataFrame:
    order_id = F.col("order_id")
    line_no = F.col("line_no")
    line_count = MIN_LINES_PER_ORDER + order_id % (
        MAX_LINES_PER_ORDER - MIN_LINES_PER_ORDER + 1
    )
    in_bundle = (order_id % BUNDLE_INTERVAL == 0) & (line_no <= MIN_LINES_PER_ORDER)
    hashed_product_id = F.pmod(F.xxhash64(order_id, line_no), products) + 1
    return (
        order_ids.withColumn("line_no", F.explode(F.sequence(F.lit(1), line_count)))
        .withColumns(
            {
                "detail_id": (order_id - 1) * MAX_LINES_PER_ORDER + line_no,
                "product_id": F.when(in_bundle, line_no).otherwise(hashed_product_id),
                "quantity": (order_id + line_no) % 3 + 1,
            }
        )
        .withColumn(
            "unit_price",
            F.expr(f"CAST(4.75 + product_id % 400 * 1.25 AS {PRICE_TYPE})"),
        )
    )


def _generate_orders(details: DataFrame, customers: int) -> DataFrame:
    totals = details.groupBy("order_id").agg(total(line_amount()).alias("total"))
    return totals.withColumns(
        {
            "customer_id": F.pmod(F.xxhash64("order_id"), customers) + 1,
            "ordered_at": _date_from_id("order_id"),
            "channel": _round_robin(CHANNELS, "order_id"),
            "currency": F.lit(USD),
        }
    )


def _ids(spark: SparkSession, id_column: str, count: int) -> DataFrame:
    return spark.range(1, count + 1).toDF(id_column)


def _round_robin(values: tuple[str, ...], id_column: str) -> Column:
    return F.lit(list(values))[F.col(id_column) % len(values)]


def _date_from_id(id_column: str) -> Column:
    num_days = (CALENDAR_END - CALENDAR_START).days + 1
    return F.date_add(F.lit(CALENDAR_START), (F.col(id_column) % num_days).cast("int"))
