"""The sales fact table: surrogate key lookups, loading, denormalization and integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import DataError
from starloom.functions.money import total
from starloom.functions.text import or_default
from starloom.functions.vocabulary import month_label
from starloom.operators.frames import union_all
from starloom.operators.joins import no_broadcast, lookup, skew_aware_lookup
from starloom.star.calendar import with_time_id
from starloom.storage.warehouse import Transaction, Warehouse

# (surrogate key, natural key) per dimension. Foreign keys use the surrogate key's column name.
DIMENSION_KEYS = {
    "dim_customer": ("customer_key", ("email",)),
    "dim_product": ("product_number", ("code",)),
    "dim_order": ("order_id", ("source_system", "order_key")),
    "dim_time": ("time_id", ("calendar_date",)),
    "dim_channel": ("channel_id", ("name",)),
    "dim_exchange_rate": ("rate_id", ("rate_date", "from_currency", "to_currency")),
    "dim_category": ("category_id", ("category_key",)),
}
STAR_TABLES = (*DIMENSION_KEYS, "fact_sales")

# Foreign keys of the fact table, split by whether the dimension grows with sales volume.
_GROWING_IDS = ("customer_key", "product_number", "order_id")
_BOUNDED_IDS = ("time_id", "channel_id", "rate_id")


def with_customer_key(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up each line's `customer_key` by email."""
    customers = warehouse.read("dim_customer").select("email", "customer_key")
    return lookup(lines, no_broadcast(customers), "email")


def with_product_number(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up each line's `product_number` by its official `code`."""
    products = warehouse.read("dim_product").select("code", "product_number")
    return lookup(lines, no_broadcast(products), "code")


def with_channel_id(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up each line's `channel_id` by its `channel` name."""
    channels = warehouse.read("dim_channel").selectExpr("name AS channel", "channel_id")
    return lookup(lines, channels, "channel")


def fact_rows(lines: DataFrame, tx: Transaction) -> DataFrame:
    """Add `time_id`, the partition month, the load timestamp and a default discount to lines."""
    if "discount_pct" not in lines.columns:
        lines = lines.withColumn("discount_pct", F.lit(0))
    return with_time_id(lines, tx.read("dim_time")).withColumns(
        {"sale_month": month_label("order_date"), "loaded_at": tx.stamp}
    )


def append_facts(
    tx: Transaction, lines: DataFrame, expected_count: int, run_no: int
) -> None:
    """Append lines with resolved dimension keys to `fact_sales`.

    Raises `DataError` unless exactly `expected_count` rows are written, all with their required
    foreign keys.
    """
    tx.append(fact_sales=fact_rows(lines, tx).withColumn("run_no", F.lit(run_no)))
    has_null_key = " OR ".join(
        f"{name} IS NULL" for name in (*_GROWING_IDS, "time_id", "channel_id")
    )
    written = tx.last_write("fact_sales")
    written_count, unresolved_count = written.selectExpr(
        "count(*)", f"count_if({has_null_key})"
    ).first()
    if written_count != expected_count or unresolved_count:
        raise DataError(
            f"{expected_count} lines became {written_count} facts, {unresolved_count} with a missing id"
        )


def described_facts(warehouse: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Denormalize facts with their product, order, customer, date, channel and rate attributes.

    `facts` defaults to all of `fact_sales`. The longest string columns are joined last, because
    every subsequent shuffle join has to move them along with the facts.
    """
    dimension_columns = {
        "dim_order": ("order_key", "total_usd AS order_total_usd"),
        "dim_customer": ("email", "first_run AS customer_run"),
        "dim_time": ("calendar_date AS order_date",),
        "dim_channel": ("name AS channel", "channel_type"),
        "dim_exchange_rate": ("rate",),
    }
    facts = warehouse.read("fact_sales") if facts is None else facts
    products = warehouse.read("dim_product").selectExpr(
        "product_number",
        "code AS sku",
        "name AS product_name",
        "first_run AS product_run",
    )
    facts = skew_aware_lookup(facts, products, "product_number")
    for table, columns in dimension_columns.items():
        id_column = DIMENSION_KEYS[table][0]
        dimension = warehouse.read(table).selectExpr(id_column, *columns)
        facts = lookup(
            facts,
            no_broadcast(dimension) if id_column in _GROWING_IDS else dimension,
            id_column,
        )
    return facts


def validate_star_schema(warehouse: Warehouse) -> None:
    """Raise `DataError` on duplicate surrogate or natural keys, or unresolved fact foreign keys.

    All keys are checked in one aggregation, which is much cheaper than a join per dimension.
    Foreign key combinations for the small dimensions are deduplicated before the aggregation.
    """

    def unpivot_keys(df: DataFrame) -> DataFrame:
        stack_args = ", ".join(f"'{name}', bigint({name})" for name in df.columns)
        ids = df.selectExpr(f"stack({len(df.columns)}, {stack_args}) AS (key_name, id)")
        return ids.filter("id IS NOT NULL OR key_name <> 'rate_id'").withColumn(
            "members", F.lit(0)
        )

    sales = warehouse.read("fact_sales")
    key_dfs = [
        unpivot_keys(sales.select(*_GROWING_IDS)),
        unpivot_keys(sales.select(*_BOUNDED_IDS).distinct()),
    ]
    for table, (id_column, natural_key) in DIMENSION_KEYS.items():
        key_expr = f"to_json(struct({', '.join(natural_key)}))"
        key_dfs.append(
            warehouse.read(table).selectExpr(
                f"stack(2, '{id_column}', bigint({id_column}), NULL, '{table}', NULL, {key_expr}) "
                "AS (key_name, id, natural_key)",
                "1 AS members",
            )
        )
    grouped_keys = union_all(key_dfs).groupBy("key_name", "id", "natural_key")
    violation = (
        grouped_keys.agg(F.sum("members").alias("members"))
        .filter("members <> 1")
        .first()
    )
    if violation:
        value = violation.natural_key or violation.id
        raise DataError(
            f"{violation.key_name} {value} has {violation.members} dimension rows, not one"
        )


def summarize_star_schema(
    warehouse: Warehouse, *other_tables: str
) -> dict[str, object]:
    """Return row counts per table, total sales in USD and the number of uncategorized products."""
    tables = (*STAR_TABLES, *other_tables)
    metric_columns = {
        "fact_sales": ["line_total_usd"],
        "dim_product": ["category_id IS NULL AS uncategorised"],
    }
    combined = union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS name", *metric_columns.get(name, [])
        )
        for name in tables
    )
    metrics = combined.groupBy("name").agg(
        F.count("*"),
        total("line_total_usd"),
        F.count_if(or_default("uncategorised", False)),
    )
    metrics_by_table = {name: values for name, *values in metrics.collect()}
    row_counts, usd_totals, uncategorized_counts = zip(
        *(metrics_by_table.get(name, (0, 0, 0)) for name in tables)
    )
    return {
        **dict(zip(tables, row_counts)),
        "total_usd": sum(usd_totals),
        "products_without_category": sum(uncategorized_counts),
    }
