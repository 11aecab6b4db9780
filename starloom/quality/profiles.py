"""Source data profiling: row counts, completeness, load lag and previews of the latest rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from starloom.functions.money import line_amount, total
from starloom.functions.text import trim_to_null
from starloom.functions.vocabulary import DOCUMENTS, GRAPH, STORES
from starloom.operators.frames import literal_frame, union_all
from starloom.operators.joins import lookup
from starloom.operators.ranking import top_n_per_key
from starloom.session import materialize
from starloom.sources.documents import explode_items
from starloom.sources.graph import (
    CATEGORY_TYPES,
    CUSTOMER,
    EDGE_FIELDS,
    ITEM_TYPES,
    ORDER,
    PRODUCT,
    Graph,
)
from starloom.sources.landing import Landing

PREVIEW_ROWS = 100
PREVIEW_TABLES = {
    "customers": "store_customers",
    "products": "store_products",
    "orders": "store_orders",
    "details": "store_order_details",
}

# The nightly load ingests the previous day's sales; anything older is late-arriving.
ON_TIME_DAYS = 1


def check_staging_readiness(landing: Landing) -> DataFrame:
    """Count customers, products and sales per source and for 'ALL', and flag build readiness."""
    graph = Graph.from_landing(landing)
    item_edges = graph.edges.filter(F.col("edge_type").isin(*ITEM_TYPES)).distinct()
    documents = landing.brief_documents().selectExpr(
        "order_key", "array_size(items) AS items"
    )
    graph_source, document_source = (
        f"'{source}' AS source_system" for source in (GRAPH, DOCUMENTS)
    )
    source_counts = union_all(
        [
            literal_frame(landing.spark, "source_system", STORES).drop("place"),
            landing.table("store_customers").selectExpr(
                "source_system", "1 AS customer_count"
            ),
            landing.products().selectExpr("source_system", "1 AS product_count"),
            landing.details("source_system")
            .filter(~F.col("source_system").isin(DOCUMENTS, GRAPH))
            .selectExpr("source_system", "1 AS sales_count"),
            documents.distinct().selectExpr(document_source, "items AS sales_count"),
            graph.labelled(CUSTOMER).selectExpr(graph_source, "1 AS customer_count"),
            graph.labelled(PRODUCT).selectExpr(graph_source, "1 AS product_count"),
            item_edges.selectExpr(graph_source, "1 AS sales_count"),
        ]
    )
    count_columns = ("customer_count", "product_count", "sales_count")
    return (
        source_counts.filter(F.col("source_system").isin(*STORES))
        .rollup("source_system")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .fillna({"source_system": "ALL"})
        .withColumn("ready", F.expr("customer_count > 0 OR sales_count > 0"))
    )


def table_counts(landing: Landing) -> DataFrame:
    """Return raw and distinct counts of customers, products, orders and details per source.

    Details are order items in the document store and item edges in the graph store. A table with
    no data for a source has a count of 0.
    """

    def select_row_ids(
        df: DataFrame, source_expr: str, table_name: str, *key_columns: str
    ) -> DataFrame:
        id_expr = (
            f"string({key_columns[0]})"
            if len(key_columns) == 1
            else f"to_json(struct({', '.join(key_columns)}))"
        )
        return df.selectExpr(source_expr, f"'{table_name}'", id_expr).toDF(
            "source_system", "table_name", "id"
        )

    graph = Graph.from_landing(landing)
    documents = landing.brief_documents()
    item_edges = graph.edges.filter(F.col("edge_type").isin(*ITEM_TYPES))
    shared_tables = {
        name: landing.table(table) for name, table in PREVIEW_TABLES.items()
    }
    node_labels = ("customers", CUSTOMER), ("products", PRODUCT), ("orders", ORDER)
    graph_source = f"'{GRAPH}'"
    document_source = f"'{DOCUMENTS}'"
    if landing.has_rows("doc_order_items"):
        item_ids = select_row_ids(
            landing.table("doc_order_items"), document_source, "details", "item_key"
        )
    else:
        item_ids = select_row_ids(
            explode_items(documents), document_source, "details", "order_key", "item_no"
        )
    id_dfs = [
        select_row_ids(df, "source_system", name, df.columns[0])
        for name, df in shared_tables.items()
    ]
    id_dfs += [
        select_row_ids(documents, document_source, "orders", "order_key"),
        item_ids,
    ]
    id_dfs += [
        select_row_ids(graph.labelled(label), graph_source, name, "node_key")
        for name, label in node_labels
    ]
    row_ids = union_all(
        [*id_dfs, select_row_ids(item_edges, graph_source, "details", *EDGE_FIELDS)]
    )
    expected_tables = literal_frame(landing.spark, "source_system", STORES).select(
        "source_system", F.explode(F.lit(list(PREVIEW_TABLES))).alias("table_name")
    )
    id_counts = row_ids.groupBy(*row_ids.columns).agg(F.count("*").alias("copies"))
    return (
        union_all([id_counts, expected_tables])
        .groupBy("source_system", "table_name")
        .agg(
            F.expr("coalesce(sum(copies), 0) AS delivered_rows"),
            F.count("copies").alias("distinct_rows"),
        )
    )


def currency_profile(lines: DataFrame) -> DataFrame:
    """Aggregate lines, orders and amounts by source and raw currency value (null if missing)."""
    return lines.groupBy(
        "source_system", F.col("stated_currency").alias("currency")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_key").alias("order_count"),
        total(line_amount()).alias("amount"),
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its null count, blank count and date range, in one scan."""
    stats_exprs = ", ".join(map(_column_stats_expr, df.schema))
    return (
        df.selectExpr("count(*) AS row_count", f"array({stats_exprs}) AS figures")
        .selectExpr("row_count", "inline(figures)")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            F.expr("row_count - filled AS null_count"),
            "blank_count",
            F.expr("try_divide(100 * filled, row_count) AS filled_pct"),
            "min_date",
            "max_date",
        )
    )


def summarise_load_lags(sales: DataFrame) -> DataFrame:
    """Return sale counts and lag per load timestamp, and whether all sales share that timestamp."""
    lag_days = F.datediff(F.col("loaded_at").cast("date"), "sale_date")
    load_stats = sales.groupBy("loaded_at").agg(
        F.count("*").alias("sale_count"),
        F.min(lag_days).alias("min_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
        F.avg(lag_days).alias("avg_lag_days"),
        F.count_if(lag_days > ON_TIME_DAYS).alias("late_count"),
    )
    total_sale_count = sales.agg(F.count("*")).scalar()
    return load_stats.withColumn(
        "single_stamp", F.col("sale_count") == total_sale_count
    )


def category_completeness(products: DataFrame, graph: Graph) -> DataFrame:
    """Count products with and without a category per source."""
    categorized = graph.typed(*CATEGORY_TYPES).filter(
        trim_to_null("to_key").isNotNull()
    )
    categorized = categorized.selectExpr(
        "from_key AS node_key", "true AS filed"
    ).distinct()
    product_nodes = graph.labelled(PRODUCT).join(categorized, "node_key", "left")
    category_flags = products.select(
        "source_system", trim_to_null("category").isNotNull().alias("filed")
    )
    return (
        category_flags.union(
            product_nodes.select(F.lit(GRAPH), F.col("filed").isNotNull())
        )
        .groupBy("source_system")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if("filed").alias("with_category"),
            F.count_if(~F.col("filed")).alias("without_category"),
        )
    )


def preview(landing: Landing, name: str, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return each source's latest rows by ID from a table in `PREVIEW_TABLES`, with `rank_no`.

    Each partition is first filtered to its highest IDs to avoid shuffling the full table.
    """
    if name not in PREVIEW_TABLES:
        raise ValueError(
            f"no preview of {name!r}; choose from {', '.join(PREVIEW_TABLES)}"
        )
    df = landing.table(PREVIEW_TABLES[name])
    newest_first = F.desc(df.columns[0])
    partition_window = Window.partitionBy("source_system", "task").orderBy(newest_first)
    candidates = (
        df.withColumn("task", F.spark_partition_id())
        .withColumn("place", F.dense_rank().over(partition_window))
        .filter(F.col("place") <= limit)
        .select(*df.columns)
        .distinct()
    )
    return top_n_per_key(candidates, "source_system", [newest_first], limit)


def preview_lines(landing: Landing, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the `preview` of order details, enriched with the raw order date and product name."""
    lines = latest_details = materialize(preview(landing, "details", limit))
    lookup_tables = {
        "order_id": landing.table("store_orders").select("order_id", "ordered_at"),
        "product_id": landing.products().selectExpr(
            "product_id", "name AS product_name"
        ),
    }
    for join_key, lookup_df in lookup_tables.items():
        matched = lookup(
            lookup_df, latest_details.select(join_key), join_key, "left_semi"
        ).distinct()
        lines = lines.join(matched, join_key, "left")
    return lines


def _column_stats_expr(field: StructField) -> str:
    column = f"`{field.name}`"
    is_string = isinstance(field.dataType, StringType)
    is_temporal = isinstance(
        field.dataType, DateType | TimestampType | TimestampNTZType
    )
    blank_count_expr = f"count_if(trim({column}) = '')" if is_string else "0L"
    min_expr, max_expr = (
        f"{agg_func}({column})" if is_temporal else "NULL"
        for agg_func in ("min", "max")
    )
    return (
        f"struct('{field.name}' AS column_name, count({column}) AS filled, "
        f"{blank_count_expr} AS blank_count, date({min_expr}) AS min_date, date({max_expr}) AS max_date)"
    )
