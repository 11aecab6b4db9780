"""Data profiling, validation and reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import union_all
from starloom.quality import checks, profiles, reconciliation
from starloom.sources.graph import Graph
from starloom.sources.landing import Landing
from starloom.sources.staging import LandedStaging
from starloom.star.sales import get_validated_sales
from starloom.storage.warehouse import Warehouse

PROFILED_TABLES = (
    "store_customers",
    "store_products",
    "store_orders",
    "store_order_details",
    "fact_history",
)


def staging_readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts per source and whether there is enough data to start a build."""
    return profiles.check_staging_readiness(Landing(spark, data_dir))


def store_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and distinct counts of customers, products, orders and details per source."""
    return profiles.table_counts(Landing(spark, data_dir))


def currency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals by source and raw currency value."""
    return profiles.currency_profile(LandedStaging(Landing(spark, data_dir)).sales)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness and date range of every column in `PROFILED_TABLES`."""
    read_table = Landing(spark, data_dir).table
    return union_all(
        profiles.profile_columns(read_table(name), name) for name in PROFILED_TABLES
    )


def load_lag_by_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and load lag for each nightly load of historical sales."""
    return profiles.summarise_load_lags(Landing(spark, data_dir).table("fact_history"))


def category_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products with and without a category per source."""
    landing = Landing(spark, data_dir)
    return profiles.category_completeness(
        landing.products(), Graph.from_landing(landing)
    )


def latest_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 raw order lines from each relational source."""
    return profiles.preview_lines(Landing(spark, data_dir)).select(
        "source_system",
        "rank_no",
        "detail_id",
        "order_id",
        "ordered_at",
        "product_name",
        "quantity",
        "unit_price",
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row that violates a not-null, unique, check or foreign key constraint."""
    warehouse = Warehouse.scratch(spark)
    checks.check_constraints(warehouse, Landing(spark, data_dir))
    return warehouse.read("constraint_violations")


def header_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header total cannot be verified or differs from their line totals."""
    landing = Landing(spark, data_dir)
    findings = checks.check_header_totals(
        landing.orders("source_system", "total_amount"),
        landing.details("order_id", "product_id", "quantity", "unit_price"),
    )
    return findings.select(
        "order_id",
        "source_system",
        "header_total",
        "lines_total",
        "difference",
        "line_count",
        "finding",
    )


def document_order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document store schema rules that each order document violates."""
    warehouse = Warehouse.scratch(spark)
    checks.validate_documents(warehouse, Landing(spark, data_dir).documents())
    return warehouse.read("invalid_documents").selectExpr(
        "order_key", "inline(violations)"
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged sales against the facts a rebuild would load, by source and day."""
    return reconciliation.daily_reconciliation(
        get_validated_sales(LandedStaging(Landing(spark, data_dir)))
    )


def currency_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a rebuild's USD conversion by source and currency with a round-trip check."""
    landing = Landing(spark, data_dir)
    lines = get_validated_sales(LandedStaging(landing))
    return reconciliation.conversion_audit(lines, landing.table("exchange_rates"))
