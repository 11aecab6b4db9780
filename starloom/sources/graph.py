"""Readers for the graph store: labelled nodes and typed edges with JSON-encoded properties."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import PRICE_TYPE, USD
from starloom.functions.properties import with_props
from starloom.functions.text import (
    amount_text,
    date_text,
    first_non_zero,
    integer_text,
    non_empty,
    or_default,
)
from starloom.functions.vocabulary import GRAPH
from starloom.operators.joins import no_broadcast, lookup
from starloom.sources.landing import Landing

# Node labels.
CUSTOMER = "Cliente"
ORDER = "Orden"
PRODUCT = "Producto"
CATEGORY = "Categoria"

# Edge types, including alternate spellings found in the source data.
PLACED = "REALIZO"
CONTAINS = "CONTIENE"
BELONGS_TO = "PERTENECE_A"
EQUIVALENT_TO = "EQUIVALE_A"
ITEM_TYPES = (CONTAINS, "CONTIENTE")
CATEGORY_TYPES = (BELONGS_TO, "Perteneciente_A")

EDGE_FIELDS = (
    "edge_type",
    "from_label",
    "from_key",
    "to_label",
    "to_key",
    "props_json",
)


@dataclass(frozen=True)
class Graph:
    """A node table, unique by label and key, and an edge table that may contain duplicates."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_landing(cls, landing: Landing) -> "Graph":
        """Load the graph from the raw node and edge landing tables."""
        return cls(landing.table("graph_nodes"), landing.table("graph_edges"))

    def labelled(
        self, label: str, key: str = "node_key", **properties: str
    ) -> DataFrame:
        """Return the key and `properties` (passed as alias=property) of nodes with `label`."""
        nodes = self.nodes.filter(F.col("node_label") == label).withColumnRenamed(
            "node_key", key
        )
        prop_cols = (
            F.col("props")[prop].alias(alias) for alias, prop in properties.items()
        )
        return (with_props(nodes) if properties else nodes).select(key, *prop_cols)

    def typed(self, *edge_types: str) -> DataFrame:
        """Return edges of the given types (all by default) with both endpoint keys non-null."""
        edges = self.edges.select(*EDGE_FIELDS).dropna(subset=["from_key", "to_key"])
        return (
            edges.filter(F.col("edge_type").isin(*edge_types)) if edge_types else edges
        )

    def links(self, *edge_types: str, ends: tuple[str, str]) -> DataFrame:
        """Return distinct endpoint key pairs for the given edge types, in columns named `ends`."""
        return (
            self.typed(*edge_types).select("from_key", "to_key").toDF(*ends).distinct()
        )


def to_edges(
    ends: DataFrame, edge_type: str, from_label: str, to_label: str
) -> DataFrame:
    """Build edge rows from `from_key`, `to_key` and an optional `props_json` column."""
    constants = {"edge_type": edge_type, "from_label": from_label, "to_label": to_label}
    if "props_json" not in ends.columns:
        constants["props_json"] = "{}"
    edges = ends.withColumns({name: F.lit(value) for name, value in constants.items()})
    return edges.select(*EDGE_FIELDS)


def item_quantity(props: Column) -> Column:
    """Return an item edge's first non-zero `cantidad` or `quantity`, defaulting to 1."""
    return first_non_zero(
        integer_text(props["cantidad"]), integer_text(props["quantity"]), default=1
    )


def item_price(props: Column) -> Column:
    """Return an item edge's first non-zero `precio_unit` or `unit_price`, defaulting to 0."""
    prices = amount_text(props["precio_unit"]), amount_text(props["unit_price"])
    return first_non_zero(*prices, default=0).cast(PRICE_TYPE)


def order_items(graph: Graph, products: DataFrame | None = None) -> DataFrame:
    """Return one row per customer -> order -> product path, even if the nodes are missing.

    If given, `products` is joined on `product_key` before the items fan out into paths.
    """
    edge_hash = F.md5(F.to_json(F.struct(*EDGE_FIELDS)))
    placed_edges = (
        graph.typed(PLACED)
        .distinct()
        .select(
            F.col("from_key").alias("customer_key"),
            F.col("to_key").alias("order_key"),
            edge_hash.alias("placed_id"),
        )
    )
    orders = graph.labelled(ORDER, "order_key", fecha="fecha", channel="canal").select(
        "order_key", "channel", date_text("fecha").alias("order_date")
    )
    props = F.col("props")
    items = with_props(graph.typed(*ITEM_TYPES).distinct()).select(
        F.col("from_key").alias("order_key"),
        F.col("to_key").alias("product_key"),
        item_quantity(props).alias("quantity"),
        item_price(props).alias("unit_price"),
        or_default(non_empty(props["moneda"]), USD).alias("currency"),
        props["moneda"].alias("stated_currency"),
        edge_hash.alias("item_id"),
    )
    if products is not None:
        items = lookup(items, no_broadcast(products), "product_key")
    headers = lookup(placed_edges, no_broadcast(orders), "order_key")
    paths = lookup(items, no_broadcast(headers), "order_key", "inner")
    return paths.withColumns(
        {"source_system": F.lit(GRAPH), "line_key": F.concat("placed_id", "item_id")}
    ).drop("placed_id", "item_id")


def sales_lines(graph: Graph) -> DataFrame:
    """Build staging lines from the order items, using each product's lowest category key."""
    categories = (
        graph.typed(*CATEGORY_TYPES)
        .groupBy(F.col("from_key").alias("product_key"))
        .agg(F.min("to_key").alias("category_key"))
    )
    return order_items(graph, categories)
