"""Queries that read, update and export the graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import MONEY_TYPE
from starloom.graph import export, traversal, upserts
from starloom.graph.upserts import CUSTOMER_PROPERTIES, ITEM_KEY, PRODUCT_PROPERTIES
from starloom.operators.joins import lookup, semi_join
from starloom.operators.merge import INSERTED, KEPT, UPDATED
from starloom.sources.graph import (
    BELONGS_TO,
    CONTAINS,
    CUSTOMER,
    EQUIVALENT_TO,
    ORDER,
    PRODUCT,
    Graph,
)
from starloom.sources.landing import Landing
from starloom.storage.warehouse import Warehouse


def graph_orders_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's orders, ranked newest first, with nested item and product details."""
    return traversal.get_customer_orders(_load_graph(spark, folder))


def graph_customers_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers ranked by name, with their order counts."""
    return traversal.list_customers_by_name(_load_graph(spark, folder))


def graph_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return products ranked by name, with their categories and each category's size."""
    return traversal.list_products_by_category(_load_graph(spark, folder))


def equivalent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's equivalents within two hops."""
    return traversal.find_two_hop_equivalents(_load_graph(spark, folder))


def equivalence_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into connected components of the equivalence graph."""
    return traversal.find_equivalence_groups(_load_graph(spark, folder))


def graph_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, distinct and isolated or dangling rows per node label and edge type."""
    return traversal.count_nodes_and_edges(_load_graph(spark, folder))


def graph_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert customer requests and return all customers. Nulls never overwrite stored values."""
    before, after, accepted = _apply_endpoint_requests(spark, folder, "customer")
    customers = after.labelled(CUSTOMER, **{name: name for name in CUSTOMER_PROPERTIES})
    return _with_upsert_outcome(customers, before.labelled(CUSTOMER), accepted).select(
        "node_key", *CUSTOMER_PROPERTIES, "request_count", "outcome"
    )


def graph_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert product requests and return all products with their current and past categories."""
    before, after, accepted = _apply_endpoint_requests(spark, folder, "product")
    categories = (
        after.links(BELONGS_TO, ends=("node_key", "category"))
        .groupBy("node_key")
        .agg(F.sort_array(F.collect_list("category")).alias("categories"))
    )
    products = after.labelled(PRODUCT, **{name: name for name in PRODUCT_PROPERTIES})
    products = products.join(categories, "node_key", "left")
    return _with_upsert_outcome(products, before.labelled(PRODUCT), accepted).select(
        "node_key",
        *PRODUCT_PROPERTIES,
        F.coalesce("categories", F.array()).alias("categories"),
        "outcome",
    )


def link_equivalent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Apply link requests and return all directed equivalence edges, flagging the new ones."""
    before, after, _ = _apply_endpoint_requests(spark, folder, "link")
    join_keys = ("from_key", "to_key")
    existing_links = before.links(EQUIVALENT_TO, ends=join_keys).withColumn(
        "is_new", F.lit(False)
    )
    links = after.links(EQUIVALENT_TO, ends=join_keys)
    return links.join(existing_links, list(join_keys), "left").fillna({"is_new": True})


def graph_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert order requests and return the requested items as stored, with their order headers."""
    _, after, requested = _apply_endpoint_requests(spark, folder, "order")
    items = semi_join(
        upserts.get_item_edges(after, requested), requested, ITEM_KEY
    ).distinct()
    headers = after.labelled(
        ORDER,
        "order_key",
        customer_key="cliente_id",
        channel="canal",
        currency="moneda",
    )
    return lookup(items, headers, "order_key")


def property_graph_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sales history as a property graph and return its edges with parsed amounts."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    export.export_history(warehouse, landing)
    item_properties = F.when(F.col("edge_type") == CONTAINS, F.col("props_json"))
    amounts = F.from_json(item_properties, f"quantity bigint, total_usd {MONEY_TYPE}")
    edges = warehouse.read("graph_edges").withColumn("amounts", amounts)
    return edges.select(
        "edge_type", "from_label", "from_key", "to_label", "to_key", "amounts.*"
    )


def _load_graph(spark: SparkSession, folder: str) -> Graph:
    return Graph.from_landing(Landing(spark, folder))


def _apply_endpoint_requests(
    spark: SparkSession, folder: str, endpoint: str
) -> tuple[Graph, Graph, DataFrame]:
    """Apply an endpoint's requests; return the landing graph, updated graph and accepted rows."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    before = Graph.from_landing(landing)
    change = upserts.apply_requests(
        warehouse, before, landing.table("api_requests"), endpoint
    )
    return before, upserts.load_graph(warehouse), change.accepted


def _with_upsert_outcome(
    nodes: DataFrame, existing_keys: DataFrame, accepted: DataFrame
) -> DataFrame:
    counts = accepted.groupBy("node_key").agg(
        F.count_distinct("request_id").alias("request_count")
    )
    outcome = (
        F.when(F.col("was_stored").isNull(), INSERTED)
        .when(F.col("request_count") > 0, UPDATED)
        .otherwise(KEPT)
    )
    return (
        nodes.join(
            existing_keys.withColumn("was_stored", F.lit(True)), "node_key", "left"
        )
        .join(counts, "node_key", "left")
        .fillna({"request_count": 0})
        .withColumn("outcome", outcome)
    )
