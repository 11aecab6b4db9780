"""Product dimension: unified by name in a full rebuild, upserted by code in incremental loads."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import lower_key, trim_to_null, or_default, upper_key
from starloom.functions.vocabulary import (
    DOCUMENTS,
    GRAPH,
    UNKNOWN_CATEGORY,
    UNKNOWN_NAME,
    PRODUCT_KEY,
    store_priority,
)
from starloom.operators.frames import union_all
from starloom.operators.joins import anti_join, no_broadcast, lookup
from starloom.operators.merge import find_new_members, upsert_dimension
from starloom.operators.ranking import first_per_key, number_rows
from starloom.session import materialize, run_concurrently
from starloom.sources.graph import BELONGS_TO, PRODUCT
from starloom.sources.staging import Staging
from starloom.star import code_map
from starloom.star.categories import insert_missing_categories, with_category_id
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Services have no SKU and get codes starting at S0001; the stores' own code range ends at S9999.
SERVICE_DIGITS = 4
OPEN_SERVICE_DIGITS = 18

_MATCH_KEY = ("name_key", "category_key")


def get_store_listings(products: DataFrame) -> DataFrame:
    """Return catalogue rows with their join key to sales and the store's published code."""
    is_document = F.col("source_system") == DOCUMENTS
    source_code = F.when(is_document, F.col("codigo_mongo")).otherwise(
        F.col("source_key")
    )
    return products.select(
        "source_system",
        F.col("source_key").alias("product_key"),
        source_code.alias("source_code"),
        "product_id",
        "name",
        "category",
    )


def get_graph_listings(staging: Staging) -> DataFrame:
    """Return graph products with the key, code and name columns of `get_store_listings`."""
    nodes = staging.graph.labelled(PRODUCT, "product_key", name="nombre")
    return nodes.withColumns(
        {"source_system": F.lit(GRAPH), "source_code": F.col("product_key")}
    )


def get_all_listings(staging: Staging) -> DataFrame:
    """Return the products of all five stores; graph products use their first category by key."""
    categories = (
        staging.graph.typed(BELONGS_TO)
        .groupBy(F.col("from_key").alias("product_key"))
        .agg(F.min("to_key").alias("category"))
    )
    graph_listings = get_graph_listings(staging).join(categories, "product_key", "left")
    return union_all([get_store_listings(staging.products), graph_listings])


def get_mappable_products(staging: Staging) -> DataFrame:
    """Return the products of all stores that have the code and name required for an official SKU."""
    return _filter_mappable(
        union_all([get_store_listings(staging.products), get_graph_listings(staging)])
    )


def build_unified_products(staging: Staging) -> DataFrame:
    """Deduplicate products by name and category and assign a sequential, deterministic `sku`."""
    category_edges = staging.graph.links(BELONGS_TO, ends=("product_key", "category"))
    graph_listings = lookup(get_graph_listings(staging), category_edges, "product_key")
    listings = _filter_mappable(
        union_all([get_store_listings(staging.products), graph_listings])
    )
    products = listings.groupBy(
        lower_key("name").alias("name_key"), lower_key("category").alias("category_key")
    ).agg(
        F.min(F.trim("name")).alias("name"),
        F.min(F.trim("category")).alias("category"),
        F.min("source_code").alias("original_code"),
    )
    return number_rows(products, _MATCH_KEY, "product_number").withColumn(
        "sku", format_official_sku()
    )


def format_official_sku() -> Column:
    """Return 'SKU' plus `product_number` padded to five digits, never truncated, so SKUs stay unique."""
    return F.format_string("SKU%05d", "product_number")


def map_products_by_name(staging: Staging, unified_products: DataFrame) -> DataFrame:
    """Map each source product to the first unified product with the same name, ignoring category."""
    first_by_name = unified_products.groupBy("name_key").agg(
        F.min("product_number").alias("product_number")
    )
    products = get_mappable_products(staging).withColumn("name_key", lower_key("name"))
    return lookup(products, no_broadcast(first_by_name), "name_key", "inner").select(
        *PRODUCT_KEY,
        "source_code",
        format_official_sku().alias("sku_oficial"),
        F.col("name").alias("descripcion"),
        "product_number",
    )


def get_product_names(warehouse: Warehouse) -> DataFrame:
    """Return each product's `name` and `product_id`, the surrogate key that facts reference."""
    return warehouse.read("dim_product").selectExpr(
        "product_number AS product_id", "name"
    )


def find_unlisted_codes(staging: Staging) -> DataFrame:
    """Return sold product keys missing from their store's catalogue, with line counts and dates."""
    sales_by_product = (
        staging.sales.dropna(subset="product_key")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.min("order_date").alias("first_sold"),
            F.max("order_date").alias("last_sold"),
        )
    )
    listings = union_all(
        [get_store_listings(staging.products), get_graph_listings(staging)]
    )
    return sales_by_product.join(listings, list(PRODUCT_KEY), "left_anti")


def upsert_products(warehouse: Warehouse, listings: DataFrame, run_no: int) -> None:
    """Upsert products by official code, using the highest-priority store's name and category.

    Listings missing from the stored code map get an identity mapping.
    """
    with warehouse.transaction() as tx:
        deduplicated = _deduplicate_listings_by_priority(
            listings, tx.read("product_map")
        )
        incoming, _ = run_concurrently(
            tx.spark,
            lambda: materialize(deduplicated.withColumn("first_run", F.lit(run_no))),
            lambda: code_map.add_identity_mappings(tx, listings),
        )
        insert_missing_categories(tx, incoming)
        tx.replace(
            dim_product=upsert_dimension(
                tx.read("dim_product"),
                with_category_id(incoming, tx.read("dim_category")),
                "code",
                "product_number",
                ["name", "category", "category_id", "source_system"],
            )
        )


def insert_missing_products(
    warehouse: Warehouse, products: DataFrame, run_no: int | None = None
) -> None:
    """Insert products (one per `code`) missing from the dimension, along with their categories."""
    with warehouse.transaction() as tx:
        existing = tx.read("dim_product")
        incoming = products.select("code", "name", "category", "source_system")
        new_products, _ = run_concurrently(
            tx.spark,
            lambda: find_new_members(existing, incoming, "code", "product_number"),
            lambda: insert_missing_categories(
                tx, incoming.join(no_broadcast(existing), "code", "left_anti")
            ),
        )
        new_products = with_category_id(new_products, tx.read("dim_category"))
        tx.append(dim_product=new_products.withColumn("first_run", F.lit(run_no)))


def get_or_create_products(
    warehouse: Warehouse,
    products: DataFrame,
    run_no: int | None = None,
    lasting: bool = False,
) -> DataFrame:
    """Look up or insert catalogue rows in the dimension; return them with `code` and `outcome`.

    Equivalent to processing rows sequentially in id order, those with a SKU first. A product with
    a SKU is matched ('by_sku') or inserted ('created'). One without is matched on name and category
    ('by_name'), inserted under the next service code ('generated'), or not inserted because no
    codes remain ('exhausted'). Existing rows are never updated.

    Fact loads need stable dimension members and must set `lasting`. Service codes then grow beyond
    four digits instead of running out, and a name match picks the oldest member instead of the
    lowest code, so it resolves to the same member on every run.
    """
    with warehouse.transaction() as tx:
        existing = tx.read("dim_product").select(
            "product_number", "code", "name", "category"
        )
        products = products.withColumn("code", upper_key("sku")).select(
            "product_id", "source_system", "source_key", "code", "name", "category"
        )
        sku_results = materialize(
            _match_by_sku(products.filter("code IS NOT NULL"), existing)
        )
        known_products = union_all(
            [existing, sku_results.filter("outcome = 'created'")]
        )
        without_sku = products.filter("code IS NULL").drop("code")
        name_results = materialize(_match_by_name(without_sku, known_products, lasting))
        resolved = sku_results.unionByName(name_results)
        new_products = resolved.filter(
            "code IS NOT NULL AND outcome NOT IN ('by_sku', 'by_name')"
        )
        insert_missing_products(tx, new_products, run_no)
    exhausted_count = name_results.filter("outcome = 'exhausted'").count()
    if exhausted_count:
        log.error("service codes are exhausted: %d products got none", exhausted_count)
    return resolved


def _deduplicate_listings_by_priority(
    listings: DataFrame, product_map: DataFrame
) -> DataFrame:
    official_skus = product_map.select(*PRODUCT_KEY, "sku_oficial")
    mapped_listings = listings.join(
        no_broadcast(official_skus), list(PRODUCT_KEY), "left"
    ).select(
        F.coalesce("sku_oficial", "product_key").alias("code"),
        or_default("name", UNKNOWN_NAME).alias("name"),
        or_default("category", UNKNOWN_CATEGORY).alias("category"),
        *PRODUCT_KEY,
        "product_id",
    )
    order_by = [
        store_priority(),
        F.col("product_id").isNull(),
        "product_id",
        "product_key",
    ]
    return first_per_key(mapped_listings, "code", order_by).drop(
        "product_id", "product_key"
    )


def _filter_mappable(listings: DataFrame) -> DataFrame:
    return listings.filter(
        F.col("source_code").isNotNull() & trim_to_null("name").isNotNull()
    )


def _match_by_sku(products: DataFrame, existing: DataFrame) -> DataFrame:
    first_ids = products.groupBy("code").agg(F.min("product_id").alias("creator"))
    matched = lookup(
        products,
        no_broadcast(anti_join(first_ids, no_broadcast(existing), "code")),
        "code",
    )
    outcome = F.when(F.col("product_id") == F.col("creator"), "created").otherwise(
        "by_sku"
    )
    return matched.withColumn("outcome", outcome).drop("creator")


def _match_by_name(
    products: DataFrame, known_products: DataFrame, lasting: bool
) -> DataFrame:
    join_keys = {
        "name_key": or_default(lower_key("name"), ""),
        "category_key": or_default(lower_key("category"), ""),
    }
    products = products.withColumns(join_keys)
    oldest_first = F.struct(F.col("product_number").isNull(), "product_number", "code")
    preferred_code = F.min_by("code", oldest_first) if lasting else F.min("code")
    existing_codes = (
        known_products.withColumns(join_keys)
        .groupBy(*_MATCH_KEY)
        .agg(preferred_code.alias("code"))
    )
    first_ids = products.groupBy(*_MATCH_KEY).agg(F.min("product_id").alias("creator"))
    max_digits = OPEN_SERVICE_DIGITS if lasting else SERVICE_DIGITS
    service_number = F.regexp_extract(
        "code", rf"^S([0-9]{{{SERVICE_DIGITS},{max_digits}}})\z", 1
    )
    max_service_number = known_products.agg(
        F.max(F.nullif(service_number, F.lit("")).cast("bigint"))
    )
    generated_codes = (
        number_rows(
            anti_join(first_ids, no_broadcast(existing_codes), _MATCH_KEY),
            ["creator"],
            "number",
            start=(max_service_number.first()[0] or 0) + 1,
        )
        .filter(F.col("number") < 10**max_digits)
        .select(
            *_MATCH_KEY, "creator", F.format_string("S%04d", "number").alias("code")
        )
    )
    outcome = (
        F.when(F.col("code").isNull(), "exhausted")
        .when(F.col("product_id") == F.col("creator"), "generated")
        .otherwise("by_name")
    )
    matched = lookup(
        products, no_broadcast(union_all([existing_codes, generated_codes])), _MATCH_KEY
    )
    return matched.withColumn("outcome", outcome).drop("creator", *_MATCH_KEY)
