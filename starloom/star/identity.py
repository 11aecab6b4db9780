"""Product entity resolution: match codes to products and cluster equivalent catalog rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import upper_key
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.ranking import first_per_key
from starloom.session import materialize
from starloom.sources.documents import explode_items, item_identifier, filter_store_rows
from starloom.storage.warehouse import Warehouse

# Product identifier columns, in order of precedence for `matched_on`.
IDENTIFIER_COLUMNS = ("source_key", "codigo_mongo", "sku", "codigo_alt")
SHARED_CODE_COLUMNS = ("sku", "codigo_alt", "codigo_mongo")
UNRESOLVED = "unresolved"


def resolve_item_products(documents: DataFrame, products: DataFrame) -> DataFrame:
    """Match each document item to a product by native id or by any of the product's codes.

    A native id match takes precedence, then the lowest `product_id`. Candidates are deduplicated
    per identifier before the join, so a code shared by many products does not fan out the items.
    """
    identifiers = F.array(*IDENTIFIER_COLUMNS)
    candidates = (
        filter_store_rows(products)
        .withColumn(
            "identifier", F.explode(F.array_distinct(F.array_compact(identifiers)))
        )
        .select(
            "identifier",
            "product_id",
            F.element_at(
                F.lit(list(IDENTIFIER_COLUMNS)),
                F.array_position(identifiers, F.col("identifier")).cast("int"),
            ).alias("matched_on"),
        )
    )
    native_id_first = F.col("matched_on") != IDENTIFIER_COLUMNS[0]
    best_matches = first_per_key(
        candidates, "identifier", [native_id_first, "product_id"], "candidate_count"
    )
    items = explode_items(documents).select(
        "order_key", "item_no", item_identifier().alias("identifier")
    )
    return (
        lookup(items.distinct(), best_matches, "identifier")
        .fillna({"matched_on": UNRESOLVED, "candidate_count": 0})
        .select(
            "order_key",
            "item_no",
            "identifier",
            "product_id",
            "matched_on",
            "candidate_count",
        )
    )


def write_unresolved_documents(
    warehouse: Warehouse, documents: DataFrame, resolved: DataFrame
) -> None:
    """Overwrite `unresolved_documents` with the order documents that have an unmatched item."""
    unresolved_counts = (
        resolved.filter(F.col("matched_on") == UNRESOLVED)
        .groupBy("order_key")
        .agg(F.count("*").alias("unresolved_items"))
    )
    with warehouse.transaction() as tx:
        tx.replace(
            unresolved_documents=lookup(
                documents, unresolved_counts, "order_key", "inner"
            ).distinct()
        )


def build_identity_clusters(
    products: DataFrame, mapping_entries: DataFrame
) -> DataFrame:
    """Cluster catalog rows that are connected by shared codes or mapping entries.

    Graph nodes are codes, and each product adds edges between its own codes. A placeholder code
    shared by thousands of products is therefore a single node, and no product pairs are generated.
    """
    codes = F.array_compact(F.array(*map(upper_key, SHARED_CODE_COLUMNS)))
    product_codes = products.select(
        "product_id", "source_system", codes.alias("codes")
    ).withColumn("node", F.array_min("codes"))
    edges = product_codes.select("node", F.explode("codes")).union(
        mapping_entries.select(upper_key("codigo_alt"), upper_key("sku"))
    )
    members = materialize(
        lookup(product_codes, connected_components(edges), "node").selectExpr(
            "product_id", "source_system", "coalesce(root, node) AS root"
        )
    )
    clusters = (
        members.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(
            F.min("product_id").alias("cluster_id"),
            F.count("*").alias("cluster_size"),
            F.count_distinct("source_system").alias("source_count"),
        )
    )
    return lookup(members, clusters, "root").selectExpr(
        "product_id",
        "coalesce(cluster_id, product_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "int(coalesce(source_count, 1)) AS source_count",
    )
