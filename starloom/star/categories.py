"""The category dimension. Names are deduplicated ignoring case and surrounding spaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import lower_key, trim_to_null
from starloom.operators.joins import lookup
from starloom.operators.merge import find_new_members
from starloom.operators.ranking import number_rows
from starloom.sources.graph import CATEGORY
from starloom.sources.staging import Staging
from starloom.storage.warehouse import Warehouse


def build_category_dimension(staging: Staging) -> DataFrame:
    """Build the dimension from all stores' categories, assigning ids in `category_key` order."""
    nodes = staging.graph.labelled(CATEGORY, category="nombre")
    names = staging.products.select("category").unionByName(nodes.select("category"))
    return number_rows(_get_distinct_categories(names), ["category_key"], "category_id")


def insert_missing_categories(warehouse: Warehouse, products: DataFrame) -> None:
    """Insert the products' categories that are not yet in `dim_category`."""
    with warehouse.transaction() as tx:
        existing = tx.read("dim_category")
        incoming = _get_distinct_categories(products)
        tx.append(
            dim_category=find_new_members(
                existing, incoming, "category_key", "category_id"
            )
        )


def with_category_id(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the `category_id` for each product's `category`; null if it is blank or unmatched."""
    keyed = products.withColumn("category_key", lower_key("category"))
    category_ids = categories.select("category_key", "category_id")
    return lookup(keyed, category_ids, "category_key").drop("category_key")


def _get_distinct_categories(products: DataFrame) -> DataFrame:
    names = products.select(trim_to_null("category").alias("name")).dropna().distinct()
    return names.groupBy(F.lower("name").alias("category_key")).agg(
        F.min("name").alias("name")
    )
