"""Queries that run a full load plan in a scratch warehouse and return the result."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.currency.rates import promote_rates, upsert_manual_rates
from starloom.plans import ledger, parity
from starloom.plans.migration import LEGACY, migrate_history
from starloom.plans.promotion import promote
from starloom.plans.rebuild import StarDraft, Valuation, draft_star, rebuild_star
from starloom.plans.refresh import refresh, refresh_summary
from starloom.quality import verification
from starloom.session import run_concurrently
from starloom.sources.landing import Landing
from starloom.sources.staging import LandedStaging
from starloom.star import code_map
from starloom.star.calendar import REPORTING_PERIOD
from starloom.star.facts import described_facts
from starloom.star.queries import FIRST_LOAD_DATE, SECOND_LOAD_DATE
from starloom.storage.warehouse import Warehouse

# Date ranges for successive ledger loads. The second overlaps the first, and the
# third is a no-op because all its days are already loaded.
LEDGER_RANGES = (
    (date(2024, 1, 1), date(2024, 12, 31)),
    (date(2023, 1, 1), date(2026, 1, 31)),
    (date(2023, 1, 1), date(2026, 1, 31)),
)

# Load timestamp for the star schemas these queries rebuild.
REBUILT_AT = datetime(2026, 2, 1)


def warehouse_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema from all five stores and return the facts joined to their dimensions."""
    landing = Landing(spark, folder)
    return described_facts(_build_warehouse(landing, LandedStaging(landing))).select(
        "source_system",
        "order_key",
        "sku",
        "email",
        "order_date",
        "channel_id",
        "quantity",
        "unit_price_usd",
        "line_total_usd",
        "rate",
        "fx_missing",
        "order_total_usd",
    )


def warehouse_parity_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Compare star schemas built with the current and outgoing systems' logic, per store and month."""
    landing = Landing(spark, folder)
    staging = LandedStaging(landing).with_sales_materialized()
    draft = draft_star(staging, REPORTING_PERIOD)
    current, outgoing = run_concurrently(
        spark,
        lambda: _build_warehouse(landing, staging, draft=draft),
        lambda: _build_warehouse(landing, staging, parity.OutgoingValuation(), draft),
    )
    return parity.compare_stars(current, outgoing)


def warehouse_promotion_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts after two incremental promotions: earlier sales first, then all sales."""
    warehouse = Warehouse.scratch(spark)
    _promote_twice(warehouse, Landing(spark, folder))
    return described_facts(warehouse).select(
        "source_system",
        "order_key",
        "order_id",
        "sku",
        "mapped",
        "email",
        "channel",
        "order_date",
        "quantity",
        "unit_price_usd",
        "line_total_usd",
    )


def legacy_star_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy warehouse and return its sales from the new star schema."""
    warehouse = Warehouse.scratch(spark)
    migrate_history(warehouse, Landing(spark, folder))
    return described_facts(warehouse).selectExpr(
        "bigint(line_key) AS sale_id",
        "customer_key AS customer_id",
        "email",
        "product_number AS product_id",
        "sku AS product_code",
        "order_date AS sale_date",
        "channel_id",
        "order_id AS order_number",
        "order_total_usd",
        "quantity",
        "CAST(unit_price_usd AS decimal(10,2)) AS unit_price_usd",
        "CAST(line_total_usd AS decimal(10,2)) AS line_total_usd",
        "discount_pct",
    )


def warehouse_changeover_run(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy warehouse, promote all stores into the same star schema and return the facts."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    migrate_history(warehouse, landing)
    _promote_twice(warehouse, landing)
    return described_facts(warehouse).selectExpr(
        "source_system",
        "order_key",
        "order_id",
        f"IF(source_system = '{LEGACY}', bigint(line_key), NULL) AS legacy_sale_id",
        "email",
        "IF(customer_run IS NULL, customer_key, NULL) AS legacy_customer_id",
        "sku AS product_code",
        "IF(product_run IS NULL, product_number, NULL) AS legacy_product_id",
        "order_date AS sale_date",
        "quantity",
        "unit_price_usd",
        "line_total_usd",
    )


def warehouse_load_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Report exchange rate coverage, USD and CRC totals and load lag for a rebuild, by day and overall."""
    landing = Landing(spark, folder)
    warehouse = _build_warehouse(landing, LandedStaging(landing))
    verification.count_facts_per_load(warehouse)
    return verification.load_report(warehouse)


def dearest_converted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's ten highest-priced CRC sales after a rebuild, with names, converted back to CRC."""
    landing = Landing(spark, folder)
    return verification.top_conversions_by_price(
        _build_warehouse(landing, LandedStaging(landing))
    )


def incremental_ledger_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the REST store's facts and their run numbers after three overlapping date range loads."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.scratch(spark)
    upsert_manual_rates(warehouse, landing.table("exchange_rates"))
    promote_rates(warehouse)
    for start, end in LEDGER_RANGES:
        ledger.load_date_range(warehouse, landing, start, end, today=SECOND_LOAD_DATE)
    return described_facts(warehouse).selectExpr(
        "bigint(line_key) AS detail_id",
        "bigint(order_key) AS order_id",
        "store_customer_id AS customer_id",
        "store_product_id AS product_id",
        "order_date",
        "channel_type",
        "quantity",
        "unit_price_usd",
        "line_total_usd",
        "rate",
        "run_no",
    )


def late_arriving_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date on which daily loads of the REST store first need each customer and product."""
    return ledger.dimension_arrivals(Landing(spark, folder))


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh and summarize its output: staging, star schema, rules and targets."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, Landing(spark, folder), period=REPORTING_PERIOD)
    return refresh_summary(warehouse)


def _build_warehouse(
    landing: Landing,
    staging: LandedStaging,
    valuation: Valuation | None = None,
    draft: StarDraft | None = None,
) -> Warehouse:
    warehouse = Warehouse.scratch(landing.spark)
    upsert_manual_rates(warehouse, landing.table("exchange_rates"))
    with warehouse.transaction(REBUILT_AT) as tx:
        rebuild_star(tx, staging, valuation, REPORTING_PERIOD, draft)
    return warehouse


def _promote_twice(warehouse: Warehouse, landing: Landing) -> None:
    """Load the code map and exchange rates, then promote earlier sales followed by all sales."""

    def load_code_map() -> None:
        code_map.seed_code_map(warehouse, landing.products())
        code_map.replace_mapping(warehouse, landing.table("mapping_entries"))

    staging, *_ = run_concurrently(
        landing.spark,
        LandedStaging(landing).with_sales_materialized,
        load_code_map,
        lambda: upsert_manual_rates(warehouse, landing.table("exchange_rates")),
    )
    promote(warehouse, staging, FIRST_LOAD_DATE, sales_before=FIRST_LOAD_DATE)
    promote(warehouse, staging, SECOND_LOAD_DATE)
