"""Graph traversals implemented as edge joins. Edges are joined to nodes by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.properties import with_props
from starloom.functions.text import amount_text, date_text, integer_text
from starloom.operators.components import connected_components
from starloom.operators.joins import blocked_join, lookup
from starloom.operators.ranking import number_rows, row_number_per_key
from starloom.session import materialize
from starloom.sources.graph import (
    BELONGS_TO,
    CATEGORY,
    CUSTOMER,
    EQUIVALENT_TO,
    ITEM_TYPES,
    ORDER,
    PLACED,
    PRODUCT,
    Graph,
)


def get_customer_orders(graph: Graph) -> DataFrame:
    """Return each customer's orders, ranked newest first, with a sorted `order_items` array."""
    placed = graph.links(PLACED, ends=("customer_key", "order_key"))
    placed = lookup(
        placed, graph.labelled(CUSTOMER, "customer_key"), "customer_key", "left_semi"
    )
    dates = graph.labelled(ORDER, "order_key", fecha="fecha").select(
        "order_key", date_text("fecha").alias("order_date")
    )
    orders = row_number_per_key(
        lookup(placed, dates, "order_key", "inner"),
        "customer_key",
        [F.desc_nulls_last("order_date"), "order_key"],
        "recency",
    )
    return lookup(orders, _collect_order_items(graph), "order_key").select(
        "customer_key",
        "order_key",
        "order_date",
        "recency",
        F.coalesce("order_items", F.array()).alias("order_items"),
    )


def list_customers_by_name(graph: Graph) -> DataFrame:
    """Return customers ranked by name, with their order counts."""
    customers = graph.labelled(
        CUSTOMER, "customer_key", name="nombre", gender="genero", country="pais"
    )
    placed = graph.links(PLACED, ends=("customer_key", "order_key"))
    counts = placed.groupBy("customer_key").agg(F.count("*").alias("order_count"))
    with_counts = customers.join(counts, "customer_key", "left").fillna(
        {"order_count": 0}
    )
    return number_rows(
        with_counts, [F.asc_nulls_last("name"), "customer_key"], "list_position"
    )


def list_products_by_category(graph: Graph) -> DataFrame:
    """Return products ranked by name, with their categories and each category's size."""
    memberships = graph.links(BELONGS_TO, ends=("product_key", "category"))
    products = lookup(memberships, _get_product_names(graph), "product_key", "inner")
    ranked = number_rows(
        lookup(products, graph.labelled(CATEGORY, "category"), "category", "left_semi"),
        [F.asc_nulls_last("name"), "product_key", "category"],
        "list_position",
    )
    sizes = ranked.groupBy("category").agg(F.count("*").alias("category_size"))
    return lookup(ranked, sizes, "category").select(
        "product_key", "category", "name", "list_position", "category_size"
    )


def get_equivalence_links(graph: Graph) -> DataFrame:
    """Return equivalence edges between existing products as `a` and `b`, excluding self-loops."""
    links = (
        graph.typed(EQUIVALENT_TO)
        .selectExpr("from_key AS a", "to_key AS b")
        .filter("a <> b")
    )
    for key_column in ("a", "b"):
        links = lookup(
            links, graph.labelled(PRODUCT, key_column), key_column, "left_semi"
        )
    return links


def find_two_hop_equivalents(graph: Graph) -> DataFrame:
    """Return each product's equivalents within two undirected hops, with the minimum `hops`.

    Every pair of a high-degree node's neighbours is equivalent, so a blocked join spreads that
    node's rows across tasks to mitigate skew.
    """
    links = materialize(
        get_equivalence_links(graph)
        .selectExpr("stack(2, a, b, b, a) AS (via, key)")
        .distinct()
    )
    pair_keys = ("product_key", "equivalent_key")
    two_hops = blocked_join(
        links.toDF("via", pair_keys[0]), links.toDF("via", pair_keys[1]), "via"
    )
    reachable = two_hops.filter("product_key <> equivalent_key").selectExpr(
        *pair_keys, "2 AS hops"
    )
    reachable = reachable.union(links.selectExpr("via", "key", "1"))
    return reachable.groupBy(*pair_keys).agg(F.min("hops").alias("hops"))


def find_equivalence_groups(graph: Graph) -> DataFrame:
    """Return each product with the minimum key and the size of its connected component."""
    roots = connected_components(get_equivalence_links(graph)).toDF(
        "product_key", "root"
    )
    members = graph.labelled(PRODUCT, "product_key").join(roots, "product_key", "left")
    members = members.selectExpr(
        "product_key", "coalesce(root, product_key) AS group_key"
    )
    sizes = roots.groupBy(F.col("root").alias("group_key")).agg(
        F.count("*").alias("others")
    )
    return lookup(members, sizes, "group_key").selectExpr(
        "product_key", "group_key", "coalesce(others, 0) + 1 AS group_size"
    )


def count_nodes_and_edges(graph: Graph) -> DataFrame:
    """Count total, distinct and isolated or dangling rows per node label and edge type.

    `loose_count` covers dangling edges (missing an endpoint) and isolated nodes (with no edges).
    """
    referenced_nodes = graph.edges.selectExpr(
        "stack(2, from_label, from_key, to_label, to_key) AS (node_label, node_key)",
        "true AS tied",
    ).distinct()
    nodes = graph.nodes.groupBy(*graph.nodes.columns).count()
    nodes = nodes.join(referenced_nodes, ["node_label", "node_key"], "left").selectExpr(
        "'node' AS kind", "node_label AS type_name", "count", "tied IS NULL AS loose"
    )
    edges = graph.edges.groupBy(*graph.edges.columns).count()
    for side in ("from", "to"):
        existing_nodes = graph.nodes.selectExpr(
            f"node_label AS {side}_label",
            f"node_key AS {side}_key",
            f"true AS has_{side}",
        )
        edges = lookup(edges, existing_nodes, [f"{side}_label", f"{side}_key"])
    edges = edges.selectExpr(
        "'edge'", "edge_type", "count", "has_from IS NULL OR has_to IS NULL"
    )
    return (
        nodes.union(edges)
        .groupBy("kind", "type_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_count"),
            F.expr("sum(IF(loose, count, 0)) AS loose_count"),
        )
    )


def _get_product_names(graph: Graph) -> DataFrame:
    return graph.labelled(PRODUCT, "product_key", name="nombre")


def _collect_order_items(graph: Graph) -> DataFrame:
    props = F.col("props")
    items = with_props(graph.typed(*ITEM_TYPES).distinct()).select(
        F.col("from_key").alias("order_key"),
        F.col("to_key").alias("product_key"),
        integer_text(props["cantidad"]).alias("quantity"),
        amount_text(props["precio_unit"]).alias("unit_price"),
    )
    memberships = graph.links(BELONGS_TO, ends=("product_key", "category"))
    products = lookup(_get_product_names(graph), memberships, "product_key")
    item = F.struct("product_key", "name", "category", "quantity", "unit_price")
    return (
        lookup(items, products, "product_key", "inner")
        .groupBy("order_key")
        .agg(F.sort_array(F.collect_list(item)).alias("order_items"))
    )
