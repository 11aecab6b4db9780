"""Queries on exchange rates and on sales in two currencies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.currency import conversion, rates
from starloom.functions.money import (
    CRC,
    USD,
    convert_to_cents_at_rate,
    from_cents,
    total,
)
from starloom.functions.text import or_default, upper_key
from starloom.functions.vocabulary import month_label
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.operators.merge import INSERTED, KEPT, UPDATED, upsert
from starloom.operators.ranking import top_n_rows
from starloom.sources import rate_feed
from starloom.sources.documents import order_currency
from starloom.sources.landing import Landing
from starloom.storage.warehouse import Warehouse

HISTORY_START = date(2023, 1, 1)
HISTORY_END = date(2025, 12, 31)

NUM_EXAMPLE_SALES = 10


def rate_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed history into the stored rates and return each rate with its upsert outcome."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rates.upsert_manual_rates(warehouse, landing.table("exchange_rates"))
    rates.load_history(warehouse, landing.table("rate_responses"))
    return classify_feed_outcomes(warehouse, landing.table("exchange_rates"))


def classify_feed_outcomes(
    warehouse: Warehouse, previous_rates: DataFrame
) -> DataFrame:
    """Label each staged rate as inserted, updated or kept, relative to `previous_rates`."""
    existing_keys = previous_rates.select(*rates.RATE_KEY, F.lit(True).alias("known"))
    outcome = (
        F.when(F.col("response_id").isNull(), KEPT)
        .when(F.col("known"), UPDATED)
        .otherwise(INSERTED)
    )
    staged_rates = warehouse.read("staging_rates").join(
        existing_keys, list(rates.RATE_KEY), "left"
    )
    return staged_rates.select(
        *rates.RATE_KEY, "rate", "origin", outcome.alias("outcome")
    )


def rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective daily rate for each currency pair, with its age in days."""
    calendar = rates.forward_fill_daily_rates(
        Landing(spark, data_dir).table("exchange_rates")
    )
    return calendar.select(
        *rates.CURRENCY_PAIR_KEY,
        "calendar_date",
        "quoted_on",
        "rate",
        "age_days",
        "is_latest",
    )


def rate_fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan three years of fetch windows, counting the days and CRC orders missing a rate in each."""
    landing = Landing(spark, data_dir)
    crc_orders = landing.orders("order_date", "currency").filter(
        upper_key("currency") == CRC
    )
    return rates.plan_fetch_windows(
        landing.table("exchange_rates"), crc_orders, HISTORY_START, HISTORY_END
    )


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical sales with and without a same-day CRC rate, by month and overall."""
    daily_sales = _daily_sales_with_rate(Landing(spark, data_dir))
    periods = F.array(or_default(month_label("sale_date"), "unknown"), F.lit("all"))
    counts = (
        daily_sales.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.expr("sum(IF(rate IS NULL, 0, sale_count)) AS with_rate"),
        )
    )
    return counts.selectExpr(
        "*",
        "sale_count - with_rate AS without_rate",
        "100 * with_rate / sale_count AS with_rate_pct",
    )


def daily_sales_both_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily historical sales totals in USD and CRC, for dates that have a rate."""
    daily_sales = _daily_sales_with_rate(Landing(spark, data_dir)).filter(
        "rate IS NOT NULL"
    )
    return daily_sales.withColumn(
        "total_crc", from_cents(convert_to_cents_at_rate("total_usd", "rate"))
    )


def latest_sales_both_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest historical sales that have a rate, in USD and CRC, for spot checks."""
    landing = Landing(spark, data_dir)
    sales = conversion.convert_to_colones(
        landing.table("fact_history"), landing.table("exchange_rates")
    )
    amount_cols = (
        "unit_price_usd",
        "line_total_usd",
        "rate",
        "unit_price_crc",
        "line_total_crc",
    )
    latest_sales = top_n_rows(sales, [F.desc("sale_id")], NUM_EXAMPLE_SALES)
    return latest_sales.select(
        "rank_no", "sale_id", "sale_date", "product_id", *amount_cols
    )


def fx_exact_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order lines to USD at the order date's rate, flagging unconvertible lines."""
    landing = Landing(spark, data_dir)
    lines = conversion.convert_at_daily_rate(
        _load_lines_with_order_date(landing), landing.table("exchange_rates")
    )
    return lines.select(
        "detail_id",
        "currency",
        "order_date",
        "rate",
        "unit_price_usd",
        "line_total_usd",
        "fx_missing",
    )


def fx_asof_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order lines in any currency to USD at the latest rate as of the order date."""
    landing = Landing(spark, data_dir)
    lines = conversion.convert_at_asof_rate(
        _load_lines_with_order_date(landing), landing.table("exchange_rates")
    )
    return lines.select(
        "detail_id", "currency", "order_date", "rate_date", "rate", "line_total_usd"
    )


def fx_pair_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order total to USD and every quoted currency, as of the order date."""
    landing = Landing(spark, data_dir)
    stored_rates = landing.table("exchange_rates")
    target_currencies = {
        USD,
        *(
            currency
            for (currency,) in stored_rates.select("from_currency").distinct().collect()
        ),
    }
    orders = landing.orders("currency", "order_date", "total_amount").selectExpr(
        "order_id",
        "upper(trim(currency)) AS currency",
        "order_date",
        "total_amount AS amount",
    )
    return conversion.convert_to_currency(
        orders, stored_rates, F.explode(F.lit(sorted(target_currencies)))
    ).select(
        *("order_id", "target_currency", "currency", "order_date", "amount"),
        *("source_rate", "target_rate", "converted_amount"),
    )


def fx_strict_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total in USD, or its rejection reason."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    orders = landing.orders("order_date", "currency", "total_amount")
    conversion.convert_orders(warehouse, orders, landing.table("exchange_rates"))
    results = union_all(map(warehouse.read, ("converted_orders", "unconverted_orders")))
    return results.select("order_id", "order_date", "rate", "status", "total_usd")


def rate_revision_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document-store orders whose USD value is restated or backfilled by the feed history."""
    landing = Landing(spark, data_dir)
    old_rates = landing.table("exchange_rates")
    elements = rate_feed.parse_feed_responses(
        landing.table("rate_responses"), rate_feed.HISTORY_KIND
    )
    new_rates = upsert(
        old_rates,
        rates.to_staging_rows(rate_feed.get_historical_rates(elements)),
        rates.RATE_KEY,
        ["rate"],
    )
    crc_orders = (
        landing.documents("fecha", "moneda", "total")
        .filter(order_currency() == CRC)
        .withColumn("order_date", F.col("fecha").cast("date"))
    )
    return conversion.find_restated_orders(crc_orders, old_rates, new_rates).select(
        "order_key",
        "order_date",
        "old_rate",
        "new_rate",
        "old_usd",
        "new_usd",
        "change_usd",
    )


def _daily_sales_with_rate(landing: Landing) -> DataFrame:
    daily_sales = (
        landing.table("fact_history")
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("sale_count"), total("line_total_usd").alias("total_usd")
        )
    )
    return rates.with_daily_rate(
        daily_sales, landing.table("exchange_rates"), "sale_date"
    )


def _load_lines_with_order_date(landing: Landing) -> DataFrame:
    orders = landing.orders("currency", "order_date")
    orders = orders.withColumn("currency", F.upper(F.trim("currency")))
    details = landing.details("order_id", "quantity", "unit_price")
    return lookup(details, orders, "order_id", "inner")
