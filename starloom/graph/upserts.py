"""Bulk upserts of the shops' API requests into the graph.

The result is the same as applying the requests sequentially in the order they were received.
Requests are first aggregated to one change per key, so a hot key costs no more than any other,
and replaying requests is idempotent.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.properties import (
    patch_properties,
    to_properties_json,
    with_props,
)
from starloom.functions.text import non_empty, or_default
from starloom.operators.frames import union_all
from starloom.operators.joins import anti_join, lookup, semi_join
from starloom.operators.ranking import last_per_key
from starloom.session import materialize, run_concurrently
from starloom.sources import requests as reader
from starloom.sources.graph import (
    BELONGS_TO,
    CATEGORY,
    CONTAINS,
    CUSTOMER,
    EQUIVALENT_TO,
    ITEM_TYPES,
    ORDER,
    PLACED,
    PRODUCT,
    Graph,
    to_edges,
    item_price,
    item_quantity,
)
from starloom.sources.requests import REQUEST_SORT_COLUMNS
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CUSTOMER_PROPERTIES = ("nombre", "genero", "pais")
PRODUCT_PROPERTIES = ("nombre", "categoria", "sku", "codigo_alt", "codigo_mongo")
ITEM_KEY = ("order_key", "product_key", "quantity", "unit_price")
UNKNOWN_CATEGORY_KEY = "Sin categoria"


@dataclass(frozen=True)
class GraphChange:
    """Accepted and rejected requests, and the resulting changes to the graph.

    `nodes` is the full updated node table and `new_edges` holds the edges to append. For either,
    None means no change.
    """

    accepted: DataFrame
    rejected: DataFrame
    nodes: DataFrame | None = None
    new_edges: DataFrame | None = None


def customer_change(graph: Graph, requests: DataFrame) -> GraphChange:
    """Upsert customers. Properties omitted from a request keep their existing values."""
    accepted, rejected = _parse_keyed_requests(
        requests, "customer", CUSTOMER_PROPERTIES
    )
    latest = _last_non_null_values(
        accepted, "node_key", CUSTOMER_PROPERTIES, REQUEST_SORT_COLUMNS
    )
    nodes = _upsert_nodes(graph.nodes, {CUSTOMER: latest})
    return GraphChange(accepted, rejected, nodes)


def product_change(graph: Graph, requests: DataFrame) -> GraphChange:
    """Upsert each product from its latest request, overwriting stored values even with nulls.

    Category edges are added for every accepted request, not just the latest.
    """
    accepted, rejected = _parse_keyed_requests(requests, "product", PRODUCT_PROPERTIES)
    latest = last_per_key(accepted, "node_key", REQUEST_SORT_COLUMNS).drop(
        *REQUEST_SORT_COLUMNS
    )
    nodes = _upsert_nodes(graph.nodes, {PRODUCT: latest}, erase=PRODUCT_PROPERTIES)
    memberships = accepted.select(
        "node_key", or_default("categoria", UNKNOWN_CATEGORY_KEY)
    )
    memberships = memberships.toDF("from_key", "to_key").distinct()
    categories = memberships.selectExpr("to_key AS node_key").distinct()
    new_categories = anti_join(categories, graph.labelled(CATEGORY), "node_key").select(
        "node_key",
        F.lit(CATEGORY).alias("node_label"),
        to_properties_json(nombre="node_key").alias("props_json"),
    )
    edges = _find_new_edges(graph, memberships, BELONGS_TO, PRODUCT, CATEGORY)
    return GraphChange(accepted, rejected, nodes.unionByName(new_categories), edges)


def link_change(graph: Graph, requests: DataFrame) -> GraphChange:
    """Link existing products as equivalent in both directions, adding only the missing edges."""
    props = F.col("props")
    parsed = reader.parse_endpoint_requests(requests, "link").withColumns(
        {"a": props["id"], "b": props["equivalenteId"]}
    )
    for side in ("a", "b"):
        existing_products = graph.labelled(PRODUCT, side).withColumn(
            f"has_{side}", F.lit(True)
        )
        parsed = lookup(parsed, existing_products, side)
    parsed = materialize(parsed)
    accepted = (
        parsed.filter("has_a AND has_b")
        .selectExpr("stack(2, a, b, b, a) AS (from_key, to_key)")
        .distinct()
    )
    rejection_reason = F.when(
        F.expr("has_a IS NULL OR has_b IS NULL"), "unknown_product"
    )
    edges = _find_new_edges(graph, accepted, EQUIVALENT_TO, PRODUCT, PRODUCT)
    return GraphChange(
        accepted, reader.rejected(parsed, rejection_reason), new_edges=edges
    )


def order_change(graph: Graph, requests: DataFrame) -> GraphChange:
    """Upsert orders with their customers, products and items. Edges are append-only.

    An order's header comes from its latest request. Customer and product properties omitted from
    the requests keep their existing values.
    """
    parsed = reader.parse_endpoint_requests(requests, "order")
    headers = materialize(reader.normalize_order_requests(parsed))
    items = materialize(reader.order_items(headers))

    customers = _last_non_null_values(
        headers, "customer_key", CUSTOMER_PROPERTIES, REQUEST_SORT_COLUMNS
    )
    product_columns = ("nombre", "sku", "categoria")
    products = _last_non_null_values(
        items, "product_key", product_columns, (*REQUEST_SORT_COLUMNS, "item_no")
    )
    orders = last_per_key(
        headers.drop("items"), "order_key", REQUEST_SORT_COLUMNS
    ).selectExpr(
        "order_key AS node_key",
        "order_date AS fecha",
        "channel AS canal",
        "currency AS moneda",
        "total",
        "customer_key AS cliente_id",
    )
    nodes = _upsert_nodes(
        graph.nodes, {CUSTOMER: customers, PRODUCT: products, ORDER: orders}
    )

    placed = headers.selectExpr(
        "customer_key AS from_key", "order_key AS to_key"
    ).distinct()
    requested_items = items.select(*ITEM_KEY, "currency", *REQUEST_SORT_COLUMNS)
    latest_items = last_per_key(requested_items, ITEM_KEY, REQUEST_SORT_COLUMNS)
    new_items = anti_join(latest_items, get_item_edges(graph, items), ITEM_KEY).select(
        F.col("order_key").alias("from_key"),
        F.col("product_key").alias("to_key"),
        to_properties_json(
            cantidad="quantity", precio_unit="unit_price", moneda="currency"
        ).alias("props_json"),
    )
    edges = _find_new_edges(graph, placed, PLACED, CUSTOMER, ORDER).unionByName(
        to_edges(new_items, CONTAINS, ORDER, PRODUCT)
    )
    return GraphChange(items, reader.rejected(parsed), nodes, edges)


ENDPOINTS = {
    "customer": customer_change,
    "product": product_change,
    "link": link_change,
    "order": order_change,
}


def get_item_edges(graph: Graph, items: DataFrame) -> DataFrame:
    """Return the order-to-product edges matching `items`, with their quantity and unit price.

    Requests touch a small part of the graph, so edges are filtered by key before being parsed.
    """
    props = F.col("props")
    edge_keys = items.selectExpr("order_key AS from_key", "product_key AS to_key")
    edges = with_props(
        semi_join(graph.typed(*ITEM_TYPES), edge_keys, edge_keys.columns)
    )
    return edges.select(
        *edge_keys.columns, item_quantity(props), item_price(props)
    ).toDF(*ITEM_KEY)


def load_graph(warehouse: Warehouse) -> Graph:
    """Load the graph from the warehouse's node and edge tables."""
    return Graph(warehouse.read("graph_nodes"), warehouse.read("graph_edges"))


def apply_requests(
    warehouse: Warehouse, seed_graph: Graph, requests: DataFrame, endpoint: str
) -> GraphChange:
    """Apply an endpoint's requests to the stored graph, using `seed_graph` on the initial load.

    Edges are appended, and nodes are rewritten only by the endpoints that change them. The graph
    and the endpoint's quarantine partition are updated in a single commit.
    """
    with warehouse.transaction() as tx:
        is_initial_load = not tx.writes("graph_nodes")
        change = ENDPOINTS[endpoint](
            seed_graph if is_initial_load else load_graph(tx), requests
        )
        writes = [partial(tx.replace, endpoint, rejected_requests=change.rejected)]
        nodes = (
            seed_graph.nodes
            if is_initial_load and change.nodes is None
            else change.nodes
        )
        if nodes is not None:
            writes.append(partial(tx.replace, graph_nodes=nodes))
        edges = [seed_graph.edges] if is_initial_load else []
        edges += [] if change.new_edges is None else [change.new_edges]
        if edges:
            writes.append(partial(tx.append, graph_edges=union_all(edges)))
        run_concurrently(tx.spark, *writes)
    if rejection_counts := count_rejections(warehouse, endpoint):
        log.warning("rejected %s requests: %s", endpoint, rejection_counts)
    return change


def count_rejections(warehouse: Warehouse, endpoint: str) -> dict[str, int]:
    """Count an endpoint's quarantined requests by rejection reason."""
    return dict(
        warehouse.read("rejected_requests", endpoint)
        .groupBy("reason")
        .count()
        .collect()
    )


def _parse_keyed_requests(
    requests: DataFrame, endpoint: str, properties: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse an endpoint's requests into accepted and rejected rows.

    Accepted rows have a non-empty id and one column per property.
    """
    props = F.col("props")
    parsed = materialize(
        reader.parse_endpoint_requests(requests, endpoint).withColumn(
            "node_key", non_empty(props["id"])
        )
    )
    accepted = parsed.filter("node_key IS NOT NULL").select(
        "node_key",
        *REQUEST_SORT_COLUMNS,
        *(props[name].alias(name) for name in properties),
    )
    return accepted, reader.rejected(
        parsed, F.when(F.col("node_key").isNull(), "missing_id")
    )


def _last_non_null_values(
    df: DataFrame, key: str, properties: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last non-null value of each property per key."""

    def last_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct(*order_by))
        ).alias(name)

    return df.groupBy(F.col(key).alias("node_key")).agg(*map(last_non_null, properties))


def _build_node_changes(label: str, df: DataFrame) -> DataFrame:
    properties = {name: name for name in df.columns if name != "node_key"}
    changes = to_properties_json(id="node_key", **properties)
    return df.select(
        "node_key", F.lit(label).alias("node_label"), changes.alias("changes")
    )


def _upsert_nodes(
    nodes: DataFrame,
    updates_by_label: Mapping[str, DataFrame],
    erase: Sequence[str] = (),
) -> DataFrame:
    """Upsert nodes from per-label DataFrames of `node_key` and property columns.

    Nodes without an update keep their JSON verbatim, and nodes with other labels skip the shuffle.
    """
    changes = union_all(
        _build_node_changes(label, df) for label, df in updates_by_label.items()
    )
    stored = F.col("props_json")
    patch = F.col("changes")
    patched = F.when(patch.isNull(), stored).otherwise(
        patch_properties(stored, patch, erase)
    )
    has_target_label = F.col("node_label").isin(*updates_by_label)
    merged = nodes.filter(has_target_label).join(
        changes, ["node_key", "node_label"], "full"
    )
    merged = merged.withColumn("props_json", patched).drop("changes")
    return merged.unionByName(nodes.filter(~has_target_label))


def _find_new_edges(
    graph: Graph, edge_keys: DataFrame, edge_type: str, from_label: str, to_label: str
) -> DataFrame:
    missing = anti_join(edge_keys, graph.typed(edge_type), ["from_key", "to_key"])
    return to_edges(missing, edge_type, from_label, to_label)
