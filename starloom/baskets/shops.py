"""Export recommendations to the shops, whose products map to warehouse ids by SKU."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.baskets.recommend import (
    DEFAULT_NUM_RECOMMENDATIONS,
    recommend_for_products,
)
from starloom.functions.text import digits
from starloom.functions.vocabulary import DOCUMENTS, REST
from starloom.operators.joins import lookup
from starloom.operators.ranking import number_rows, row_number_per_key
from starloom.session import materialize, run_concurrently
from starloom.sources.documents import filter_store_rows
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SHOPS = (DOCUMENTS, REST)
DOCUMENT_SKU_PREFIX = "SKU-"
MAX_ID_DIGITS = 18


def export_recommendations(
    warehouse: Warehouse,
    products: DataFrame,
    rules: DataFrame,
    limit: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> str:
    """Overwrite the export with one JSON document per document-store product; return its folder."""
    entry = F.struct(
        "consequent_ids", "consequent_names", "support", "confidence", "lift"
    )
    ranked_entries = F.sort_array(
        F.collect_list(F.struct("rank_no", entry.alias("entry")))
    )
    recommendations = (
        recommend_for_products(rules, limit)
        .groupBy(F.col("product_id").alias("warehouse_id"))
        .agg(ranked_entries["entry"].alias("recommendations"))
    )
    sku_digits = digits("sku")
    warehouse_id = F.when(
        F.length(sku_digits) <= MAX_ID_DIGITS, sku_digits.try_cast("bigint")
    )
    shop_products = filter_store_rows(products).select(
        "product_id", F.nullif(warehouse_id, F.lit(0)).alias("warehouse_id")
    )
    documents = lookup(shop_products, recommendations, "warehouse_id").withColumn(
        "recommendations", F.coalesce("recommendations", F.array())
    )
    with warehouse.transaction() as tx:
        tx.replace(recommendation_export=documents)
        return tx.folders("recommendation_export")[0]


def products_with_rules(rules: DataFrame) -> DataFrame:
    """Return each `product_id` that appears in an antecedent, with its rule count."""
    antecedent_products = rules.select(F.explode("antecedent").alias("product_id"))
    return antecedent_products.groupBy("product_id").agg(
        F.count("*").alias("rule_count")
    )


def rotate_skus(
    warehouse: Warehouse, products: DataFrame, rules: DataFrame
) -> DataFrame:
    """Assign ids that have rules to shop products round-robin, and write the new catalogue.

    A document-store product whose SKU already maps to such an id is marked `skipped`, but still
    advances the rotation. Returns the shop products with `old_sku` and `new_sku`.
    """
    is_shop_product = F.col("source_system").isin(*SHOPS)
    candidate_ids = products_with_rules(rules).selectExpr("product_id AS offered")
    numbered_ids, numbered_products = run_concurrently(
        warehouse.spark,
        lambda: number_rows(candidate_ids, ["offered"], "slot", start=0),
        lambda: row_number_per_key(
            products.filter(is_shop_product), "source_system", ["source_key"], "turn"
        ),
    )
    is_document_store = F.col("source_system") == DOCUMENTS
    products_with_slot = numbered_products.withColumns(
        {
            "slot": (F.col("turn") - 1) % max(numbered_ids.count(), 1),
            "current_id": F.when(is_document_store, digits("sku").try_cast("bigint")),
        }
    )
    ids_with_rules = numbered_ids.selectExpr(
        "offered AS current_id", "true AS has_rules"
    )
    is_skipped = F.col("offered").isNull() | F.col("has_rules").isNotNull()
    candidate_sku = F.concat(
        F.when(is_document_store, DOCUMENT_SKU_PREFIX).otherwise(""), "offered"
    )
    rotated = materialize(
        lookup(
            lookup(products_with_slot, numbered_ids, "slot"),
            ids_with_rules,
            "current_id",
        ).select(
            *(name for name in products.columns if name != "sku"),
            F.col("sku").alias("old_sku"),
            F.when(is_skipped, F.col("sku")).otherwise(candidate_sku).alias("new_sku"),
            is_skipped.alias("skipped"),
        )
    )
    with warehouse.transaction() as tx:
        updated_products = rotated.withColumnRenamed("new_sku", "sku").select(
            *products.columns
        )
        tx.replace(
            shop_catalogue=products.filter(~is_shop_product).unionByName(
                updated_products
            )
        )
    counts = rotated.selectExpr("count_if(NOT skipped)", "count_if(skipped)").first()
    log.info("%d shop products got a new sku and %d were skipped", *counts)
    return rotated
