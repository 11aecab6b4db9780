"""Queries that stream all landing data into a scratch warehouse and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from starloom.baskets.itemsets import basket_lines
from starloom.baskets.rules import MEASURES, RULE_KEY, mine_rules
from starloom.baskets.store import active_rules, publish_rules
from starloom.currency.queries import classify_feed_outcomes
from starloom.currency.rates import upsert_manual_rates
from starloom.sources.landing import BRIEF_DOCUMENTS_TABLE, Landing
from starloom.storage.warehouse import Warehouse
from starloom.streaming import baskets, dimensions, sales
from starloom.streaming.changelog import read_current_rows


def rate_daily_update_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Apply the daily feed responses and return the stored rates with the outcome for each."""
    landing, warehouse = _open_landing_and_warehouse(spark, landing_dir)
    upsert_manual_rates(warehouse, landing.table("exchange_rates"))
    dimensions.daily_rates(landing.stream("rate_responses")).catch_up(warehouse)
    return classify_feed_outcomes(warehouse, landing.table("exchange_rates"))


def stream_customer_dimension(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one customer per email address, with attributes from the earliest loaded account."""
    landing, warehouse = _open_landing_and_warehouse(spark, landing_dir)
    dimensions.customer_dimension(landing.stream("store_customers")).catch_up(warehouse)
    return read_current_rows(warehouse, "live_customers").drop(
        "first_loaded_at", "batch_id"
    )


def stream_document_facts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return deduplicated line item facts in USD from the order documents."""
    landing, warehouse = _open_landing_and_warehouse(spark, landing_dir)
    sales.document_facts(
        landing.stream("doc_orders", declared=BRIEF_DOCUMENTS_TABLE),
        landing.customers(),
        landing.products(),
        landing.table("exchange_rates"),
    ).catch_up(warehouse)
    return warehouse.read("document_facts")


def stream_order_detail_match(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return every order in the header or detail stream, and whether both sides have arrived."""
    landing, warehouse = _open_landing_and_warehouse(spark, landing_dir)
    streams = landing.stream("store_orders"), landing.stream("store_order_details")
    sales.order_assembly(*streams).catch_up(warehouse)
    return read_current_rows(warehouse, "assembled_orders").drop("batch_id")


def stream_daily_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return sales totals by day and channel in USD and CRC."""
    landing, warehouse = _open_landing_and_warehouse(spark, landing_dir)
    job = sales.daily_sales(
        landing.stream("fact_history"), landing.table("exchange_rates")
    )
    job.catch_up(warehouse)
    return read_current_rows(warehouse, "daily_sales").drop("batch_id")


def stream_order_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the order header from the latest request for each order."""
    landing, warehouse = _open_landing_and_warehouse(spark, landing_dir)
    sales.order_requests(landing.stream("api_requests")).catch_up(warehouse)
    return read_current_rows(warehouse, "requested_orders").drop(
        "received_at", "batch_id"
    )


def stream_cart_recommendations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one response per cart request, using the rules published before the stream started."""
    landing, warehouse = _open_landing_and_warehouse(spark, landing_dir)
    publish_rules(warehouse, mine_rules(basket_lines(landing.table("fact_history"))))
    job = baskets.cart_answers(landing.stream("api_requests"), active_rules(warehouse))
    job.catch_up(warehouse)
    return warehouse.read("cart_answers")


def stream_rules_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the active association rules after all sales have been processed."""
    landing, warehouse = _open_landing_and_warehouse(spark, landing_dir)
    baskets.rule_refresh(landing.stream("fact_history")).catch_up(warehouse)
    return active_rules(warehouse).select(*RULE_KEY, "basket_count", *MEASURES)


def _open_landing_and_warehouse(
    spark: SparkSession, landing_dir: str
) -> tuple[Landing, Warehouse]:
    return Landing(spark, landing_dir), Warehouse.scratch(spark)
