"""Export the sales history as a property graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.functions.properties import to_properties_json
from starloom.functions.text import trim_to_null
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.sources.graph import (
    BELONGS_TO,
    CATEGORY,
    CONTAINS,
    CUSTOMER,
    ORDER,
    PLACED,
    PRODUCT,
    Graph,
    to_edges,
)
from starloom.sources.landing import Landing
from starloom.storage.warehouse import Warehouse


def build_sales_graph(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> Graph:
    """Build an ID-keyed graph of customers, products, orders and categories with no dangling edges."""
    products = products.withColumn("category", trim_to_null("category"))
    return Graph(
        _build_nodes(sales, customers, products),
        _build_edges(sales, customers, products),
    )


def export_history(warehouse: Warehouse, landing: Landing) -> None:
    """Replace the warehouse's node and edge tables with the graph of the landed sales history."""
    graph = build_sales_graph(
        landing.table("fact_history"), landing.customers(), landing.products()
    )
    with warehouse.transaction() as tx:
        tx.replace(graph_nodes=graph.nodes, graph_edges=graph.edges)


def _build_nodes(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    orders = sales.groupBy("order_id").agg(
        F.min("sale_date").alias("sale_date"),
        total("line_total_usd").alias("total_usd"),
    )
    categories = products.select("category").dropna().distinct()
    customer_props = to_properties_json(
        id="customer_id",
        nombre="name",
        email="email",
        genero="gender",
        pais="country",
        fecha_registro="created_on",
    )
    product_props = to_properties_json(
        id="product_id", codigo="source_key", sku="sku", nombre="name"
    )
    order_props = to_properties_json(
        id="order_id", fecha="sale_date", total_usd="total_usd"
    )
    return union_all(
        [
            _to_nodes(customers, CUSTOMER, "customer_id", customer_props),
            _to_nodes(products, PRODUCT, "product_id", product_props),
            _to_nodes(orders, ORDER, "order_id", order_props),
            _to_nodes(
                categories, CATEGORY, "category", to_properties_json(nombre="category")
            ),
        ]
    )


def _build_edges(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    customer_orders = sales.select("customer_id", "order_id").distinct()
    customer_orders = lookup(
        customer_orders, customers.select("customer_id"), "customer_id", "left_semi"
    )
    order_items = sales.groupBy("order_id", "product_id").agg(
        to_properties_json(
            quantity=F.sum("quantity"), total_usd=total("line_total_usd")
        ).alias("props_json")
    )
    order_items = lookup(
        order_items, products.select("product_id"), "product_id", "left_semi"
    )
    categorized_products = products.filter("category IS NOT NULL")
    return union_all(
        [
            to_edges(
                _with_edge_keys(customer_orders, "customer_id", "order_id"),
                PLACED,
                CUSTOMER,
                ORDER,
            ),
            to_edges(
                _with_edge_keys(order_items, "order_id", "product_id"),
                CONTAINS,
                ORDER,
                PRODUCT,
            ),
            to_edges(
                _with_edge_keys(categorized_products, "product_id", "category"),
                BELONGS_TO,
                PRODUCT,
                CATEGORY,
            ),
        ]
    )


def _to_nodes(df: DataFrame, label: str, key_col: str, properties: Column) -> DataFrame:
    return df.select(
        F.col(key_col).cast("string").alias("node_key"),
        F.lit(label).alias("node_label"),
        properties.alias("props_json"),
    )


def _with_edge_keys(df: DataFrame, from_col: str, to_col: str) -> DataFrame:
    return df.selectExpr(
        "*", f"string({from_col}) AS from_key", f"string({to_col}) AS to_key"
    )
