"""Full rebuild of the star schema from all staged data, replacing it in a single commit."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.currency.conversion import convert_at_daily_rate
from starloom.currency.rates import promote_rates
from starloom.errors import NotReadyError
from starloom.functions.money import total
from starloom.functions.vocabulary import ORDER_KEY, PRODUCT_KEY, channel_id
from starloom.operators.joins import split_hot_keys, no_broadcast, lookup
from starloom.operators.ranking import number_rows
from starloom.plans.reset import reset_dependent_state
from starloom.session import materialize, run_concurrently
from starloom.sources.staging import Staging
from starloom.star import (
    calendar,
    categories,
    channels,
    customers,
    facts,
    products,
    sales,
)
from starloom.star.orders import with_order_id
from starloom.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


class Valuation:
    """Strategy for assigning USD amounts, channel IDs and order IDs to accepted sales lines."""

    def value(self, lines: DataFrame, rates: DataFrame) -> DataFrame:
        """Add USD amounts and `channel_id`."""
        return convert_at_daily_rate(lines, rates).withColumn(
            "channel_id", channel_id("channel")
        )

    def write_orders(
        self, tx: Transaction, lines: DataFrame, staging: Staging
    ) -> DataFrame:
        """Write the order dimension and return the `order_id` for each source order key."""
        order_totals = lines.groupBy(*ORDER_KEY).agg(
            total("line_total_usd").alias("total_usd")
        )
        orders = number_rows(order_totals, ORDER_KEY, "order_id")
        tx.replace(dim_order=orders, order_tracking=orders)
        return orders


@dataclass(frozen=True)
class StarDraft:
    """The star schema `tables` and `accepted` sales lines that are independent of the valuation."""

    tables: dict[str, DataFrame]
    accepted: DataFrame


def draft_star(staging: Staging, period: calendar.Period | None = None) -> StarDraft:
    """Assign customer and product surrogate keys, and validate all staged lines against them.

    Wide natural keys are replaced with surrogate keys as early as possible. The email address is
    joined back only for rejected lines.
    """
    (dim_customer, account_keys), product_tables = run_concurrently(
        staging.sales.sparkSession,
        lambda: _build_customers(staging),
        lambda: _build_product_tables(staging),
    )
    product_numbers = product_tables["product_map"].select(
        *PRODUCT_KEY, "product_number"
    )
    has_customer = F.col("customer_key").isNotNull()
    is_rejected = F.col("reason").isNotNull()
    conformed = materialize(sales.conform(staging, account_keys))
    hot_key_lines, other_lines = (
        sales.validate_sales(*join_inputs, period, has_customer)
        for join_inputs in split_hot_keys(conformed, product_numbers, PRODUCT_KEY)
    )
    other_lines = other_lines.withColumn(
        "product_key", F.when(is_rejected, F.col("product_key"))
    )
    lines = hot_key_lines.unionByName(materialize(other_lines))
    customer_emails = no_broadcast(
        dim_customer.selectExpr("customer_key", "email AS address")
    )
    rejected = lookup(
        lines.filter(is_rejected), customer_emails, "customer_key"
    ).withColumn("email", F.coalesce("address", "email"))
    tables = product_tables | {"dim_customer": dim_customer, "fact_rejects": rejected}
    accepted = lines.filter(~is_rejected).select(
        *sales.ORDER_COLUMNS,
        "customer_key",
        "line_key",
        "quantity",
        "product_number",
        "unit_price",
    )
    return StarDraft(tables, accepted)


def rebuild_star(
    warehouse: Warehouse,
    staging: Staging | None = None,
    valuation: Valuation | None = None,
    period: calendar.Period | None = None,
    draft: StarDraft | None = None,
) -> dict[str, object]:
    """Rebuild the dimensions, product code mapping, sales facts and rejects; return a report.

    `staging` defaults to the warehouse's own staging tables. Nothing is committed if staging has
    neither customers nor sales, or if the new star schema fails validation. Surrogate keys depend
    only on the natural keys, so the rebuild is deterministic. Dimensions are built first, so sales
    lines need only one join each to customers, products and orders.

    If `period` is given, the date dimension covers that range and sales outside it are rejected.
    Otherwise it contains only dates with sales. Rebuilds with the same staging data and period can
    reuse a `draft`.
    """
    if period and period[0] > period[1]:
        raise ValueError(
            f"the period starts on {period[0]}, after its end on {period[1]}"
        )
    valuation = valuation or Valuation()
    with warehouse.transaction() as tx:
        staging = staging or Staging(tx)
        if staging.accounts.isEmpty() and staging.sales.isEmpty():
            raise NotReadyError(
                "staging has neither customers nor sales; extract a store first"
            )
        reset_dependent_state(tx)
        star_draft, *_ = run_concurrently(
            tx.spark,
            lambda: draft or draft_star(staging, period),
            lambda: promote_rates(tx),
            lambda: tx.replace(dim_channel=channels.build_seed_channels(tx.spark)),
        )
        run_concurrently(
            tx.spark,
            lambda: tx.replace(**star_draft.tables),
            lambda: _write_sales(tx, star_draft.accepted, staging, valuation, period),
        )
        report, _ = run_concurrently(
            tx.spark,
            lambda: facts.summarize_star_schema(tx, "fact_rejects"),
            lambda: facts.validate_star_schema(tx),
        )
    log.info("rebuilt the star: %s", report)
    return report


def _write_sales(
    tx: Transaction,
    accepted: DataFrame,
    staging: Staging,
    valuation: Valuation,
    period: calendar.Period | None,
) -> None:
    """Write the date dimension, orders and sales facts. USD amounts are added after the joins."""
    rates = tx.read("dim_exchange_rate")
    order_ids, _ = run_concurrently(
        tx.spark,
        lambda: valuation.write_orders(tx, valuation.value(accepted, rates), staging),
        lambda: _write_calendar(tx, accepted, period),
    )
    lines = valuation.value(with_order_id(accepted, order_ids), rates)
    tx.replace(fact_sales=facts.fact_rows(lines.withColumn("mapped", F.lit(True)), tx))


def _write_calendar(
    tx: Transaction, accepted: DataFrame, period: calendar.Period | None
) -> None:
    if period:
        tx.replace(dim_time=calendar.build_base_calendar(tx.spark, *period))
    else:
        tx.truncate("dim_time")
        calendar.insert_missing_dates(tx, accepted.select("order_date"))


def _build_customers(staging: Staging) -> tuple[DataFrame, DataFrame]:
    """Return the customer dimension and each account's `customer_key` (its email if unmatched)."""
    accounts = materialize(staging.accounts)
    dim_customer = customers.build_customer_dimension(accounts)
    customer_keys = no_broadcast(dim_customer.select("email", "customer_key"))
    account_keys = lookup(sales.get_account_emails(accounts), customer_keys, "email")
    return dim_customer, account_keys.withColumn(
        "email", F.expr("IF(customer_key IS NULL, email, NULL)")
    )


def _build_product_tables(staging: Staging) -> dict[str, DataFrame]:
    """Return the category and product dimensions and the code mapping, keyed by table name."""
    unified_products, dim_category = run_concurrently(
        staging.products.sparkSession,
        lambda: products.build_unified_products(staging),
        lambda: categories.build_category_dimension(staging),
    )
    code_map = materialize(products.map_products_by_name(staging, unified_products))
    return {
        "dim_category": dim_category,
        "dim_product": categories.with_category_id(
            unified_products, dim_category
        ).withColumnRenamed("sku", "code"),
        "product_map": code_map.withColumns(
            {"activo": F.lit(True), "is_default": F.lit(False)}
        ),
    }
