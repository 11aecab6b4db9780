"""Reproduce the outgoing system's behavior in a star schema for reconciliation during cutover.

That system stored one order per distinct total instead of one per order, applied no currency
conversion to those totals or to the REST store's lines, and recognized only three channels, for
the two SQL stores only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.currency.conversion import convert_at_daily_rate
from starloom.functions.money import USD, total
from starloom.functions.text import or_default
from starloom.functions.vocabulary import (
    LINE_KEY,
    ORDER_KEY,
    REST,
    SQL_STORES,
    channel_id,
)
from starloom.operators.joins import no_broadcast, lookup
from starloom.operators.ranking import number_rows
from starloom.plans.rebuild import Valuation
from starloom.session import materialize
from starloom.sources.staging import Staging
from starloom.star.orders import compute_order_totals
from starloom.storage.warehouse import Transaction, Warehouse

KNOWN_CHANNELS = ("WEB", "TIENDA", "APP")

# The outgoing system assigned this order id to all lines whose order had no positive total.
FALLBACK_ORDER_ID = 1


class OutgoingValuation(Valuation):
    """Compute line amounts and assign order ids using the outgoing system's logic."""

    def value(self, lines: DataFrame, rates: DataFrame) -> DataFrame:
        source = F.col("source_system")
        assumed_currency = F.when(source == REST, USD).otherwise(F.col("currency"))
        is_known_channel = source.isin(*SQL_STORES) & F.col("channel").isin(
            *KNOWN_CHANNELS
        )
        channel = F.when(is_known_channel, F.col("channel")).otherwise(
            KNOWN_CHANNELS[0]
        )
        return convert_at_daily_rate(lines, rates, assumed_currency).withColumn(
            "channel_id", channel_id(channel)
        )

    def write_orders(
        self, tx: Transaction, lines: DataFrame, staging: Staging
    ) -> DataFrame:
        totals = materialize(compute_order_totals(staging))
        distinct_totals = totals.select("total_amount").distinct()
        order_ids = number_rows(distinct_totals, ["total_amount"], "order_id")
        tx.truncate("order_tracking")
        tx.replace(
            dim_order=order_ids.selectExpr(
                "order_id",
                "string(total_amount) AS order_key",
                "total_amount AS total_usd",
            )
        )
        orders_with_totals = (
            lines.select(*ORDER_KEY)
            .distinct()
            .join(no_broadcast(totals), list(ORDER_KEY), "left")
        )
        return lookup(
            orders_with_totals, no_broadcast(order_ids), "total_amount"
        ).select(
            *ORDER_KEY, or_default("order_id", FALLBACK_ORDER_ID).alias("order_id")
        )


def compare_stars(current: Warehouse, outgoing: Warehouse) -> DataFrame:
    """Reconcile two star schemas, returning totals and mismatched line counts per store and month."""
    compare_cols = ("order_id", "channel_id", "line_total_usd")
    outgoing_facts = outgoing.read("fact_sales").selectExpr(
        *LINE_KEY, *(f"{name} AS old_{name}" for name in compare_cols)
    )
    joined_df = current.read("fact_sales").join(
        no_broadcast(outgoing_facts), list(LINE_KEY)
    )
    order_metrics = materialize(
        joined_df.groupBy(
            "source_system", "sale_month", "order_id", "old_order_id"
        ).agg(
            F.count("*").alias("lines"),
            total("line_total_usd").alias("usd"),
            total("old_line_total_usd").alias("old_usd"),
            F.expr("count_if(line_total_usd <> old_line_total_usd) AS other_amount"),
            F.expr("count_if(channel_id <> old_channel_id) AS other_channel"),
        )
    )
    is_merged = F.min("order_id") < F.max("order_id")
    merged_flags = order_metrics.groupBy("old_order_id").agg(is_merged.alias("merged"))
    return (
        lookup(order_metrics, no_broadcast(merged_flags), "old_order_id")
        .groupBy("source_system", "sale_month")
        .agg(
            F.sum("lines").alias("fact_lines"),
            F.count("*").alias("orders"),
            F.count_distinct("old_order_id").alias("parity_orders"),
            F.count_if("merged").alias("merged_orders"),
            total("usd").alias("total_usd"),
            total("old_usd").alias("parity_total_usd"),
            F.sum("other_amount").alias("lines_with_other_amount"),
            F.sum("other_channel").alias("lines_with_other_channel"),
        )
    )
