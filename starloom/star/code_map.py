"""Maintain the mapping table from each store's product keys to official SKUs."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import non_empty, or_default
from starloom.functions.vocabulary import MYSQL, PRODUCT_KEY, SQL_STORES
from starloom.operators.ranking import last_per_key
from starloom.sources.mapping_file import read_mapping_files
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_DESCRIPTION = "Sin descripcion"

# Source system assigned to product codes that appear only in sales.
AUTO = "AUTO"


def seed_code_map(warehouse: Warehouse, products: DataFrame) -> None:
    """Insert the SQL stores' unmapped product codes as their own official SKUs."""
    sql_products = products.filter(F.col("source_system").isin(*SQL_STORES))
    add_identity_mappings(
        warehouse,
        sql_products.withColumnRenamed("source_key", "product_key"),
        is_default=False,
    )


def add_identity_mappings(
    warehouse: Warehouse, products: DataFrame, is_default: bool = True
) -> None:
    """Insert unmapped products with their own key as the SKU, flagged according to `is_default`."""
    with warehouse.transaction() as tx:
        unmapped = products.join(tx.read("product_map"), list(PRODUCT_KEY), "left_anti")
        key = F.col("product_key")
        tx.append(
            product_map=_build_code_map_rows(
                unmapped, F.col("source_system"), key, key, F.col("name"), is_default
            )
        )


def load_mapping_file(
    warehouse: Warehouse, path: str, source: str = MYSQL
) -> dict[str, int]:
    """Read JSON array files and apply them with `replace_mapping`.

    The mapping table is left unchanged if any file is missing or malformed.
    """
    return replace_mapping(warehouse, read_mapping_files(warehouse.spark, path), source)


def replace_mapping(
    warehouse: Warehouse, entries: DataFrame, source: str = MYSQL
) -> dict[str, int]:
    """Replace one source's mappings and return the counts of valid and incomplete entries.

    Keeps the last valid entry per code. The table is left unchanged if no entry is valid.
    """
    is_complete = non_empty("codigo_alt").isNotNull() & non_empty("sku").isNotNull()
    counts = entries.agg(
        F.count_if(is_complete).alias("valid"),
        F.count_if(~is_complete).alias("incomplete"),
    ).first()
    if counts.incomplete:
        log.warning("%d mapping entries have no code or no sku", counts.incomplete)
    if counts.valid:
        latest = last_per_key(entries.filter(is_complete), "codigo_alt", ["entry_id"])
        description = or_default(non_empty("nombre"), DEFAULT_DESCRIPTION)
        new_mappings = _build_code_map_rows(
            latest, F.lit(source), F.col("codigo_alt"), F.col("sku"), description
        )
        with warehouse.transaction() as tx:
            other_mappings = tx.read("product_map").filter(
                F.col("source_system") != source
            )
            tx.replace(product_map=other_mappings.unionByName(new_mappings))
    return counts.asDict()


def _build_code_map_rows(
    df: DataFrame,
    source: Column,
    code: Column,
    sku: Column,
    description: Column,
    is_default: bool = False,
) -> DataFrame:
    return df.select(
        source.alias("source_system"),
        code.alias("product_key"),
        code.alias("source_code"),
        sku.alias("sku_oficial"),
        description.alias("descripcion"),
        F.lit(True).alias("activo"),
        F.lit(is_default).alias("is_default"),
    )
