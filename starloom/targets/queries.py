"""Queries on sales targets and the underlying sales history."""

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.landing import Landing
from starloom.storage.warehouse import Warehouse
from starloom.targets import planning, reports


def scenario_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return balanced-scenario targets for every customer, product and month with sales."""
    warehouse = Warehouse.scratch(spark)
    planning.write_scenario_targets(warehouse, _read_fact_history(spark, folder))
    return warehouse.read("sales_targets")


def fixed_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Write next-year and retrospective targets from base-year sales and read them back."""
    warehouse = Warehouse.scratch(spark)
    planning.set_fixed_targets(warehouse, _read_fact_history(spark, folder))
    return warehouse.read("sales_targets").select(
        *planning.TARGET_KEY, "sold_usd", "target_usd"
    )


def target_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the fixed targets by month, by year and overall."""
    summary = planning.summarise_targets(
        planning.fixed_targets(_read_fact_history(spark, folder))
    )
    return summary.select(
        "period", "target_count", "total_usd", "avg_usd", "min_usd", "max_usd"
    )


def top_customers_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customer names by total fixed target for next year."""
    landing = Landing(spark, folder)
    targets = planning.fixed_targets(landing.table("fact_history"))
    return reports.get_top_customers(
        targets, landing.table("store_customers"), planning.BASE_YEAR + 1
    )


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's monthly sales with the fixed targets."""
    return reports.attainment(_read_fact_history(spark, folder))


def customer_order_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count, total spend and average order value per customer account."""
    landing = Landing(spark, folder)
    return reports.compute_customer_statistics(
        landing.table("fact_history"), landing.table("store_customers")
    )


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by month, product category, customer country and channel."""
    landing = Landing(spark, folder)
    return reports.aggregate_monthly_sales(
        landing.table("fact_history"),
        landing.products(),
        landing.table("store_customers"),
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct order, customer and product counts by month, by year and overall."""
    return reports.estimate_distinct_counts(_read_fact_history(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per channel."""
    return reports.estimate_order_value_quantiles(_read_fact_history(spark, folder))


def _read_fact_history(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).table("fact_history")
