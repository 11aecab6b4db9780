"""Exchange rate loading and lookups.

A rate is units of `from_currency` per unit of `to_currency`, so conversion divides by it. A pair
has at most one rate per day, so per-pair work scales with the number of days, not sales volume.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import CRC, USD
from starloom.operators.frames import single_row_frame
from starloom.operators.joins import lookup
from starloom.operators.merge import upsert, upsert_dimension
from starloom.operators.ranking import last_per_key
from starloom.session import materialize
from starloom.sources import rate_feed
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CURRENCY_PAIR_KEY = ("from_currency", "to_currency")
RATE_KEY = ("rate_date", *CURRENCY_PAIR_KEY)
FEED_ORIGIN = "BCCR"

# A feed request covers its start date plus at most this many days.
FETCH_SPAN_DAYS = 180


def filter_crc_to_usd_rates(rates: DataFrame) -> DataFrame:
    """Return only the CRC-to-USD rates."""
    return rates.filter((F.col("from_currency") == CRC) & (F.col("to_currency") == USD))


def with_daily_rate(
    df: DataFrame, rates: DataFrame, date_col: str = "order_date"
) -> DataFrame:
    """Add the CRC `rate` for each row's exact date, plus `rate_id` if `rates` has that column.

    The rates are safe to broadcast: a single currency pair has at most one narrow row per day.
    """
    rate_cols = [name for name in ("rate", "rate_id") if name in rates.columns]
    daily_rates = filter_crc_to_usd_rates(rates).select(
        F.col("rate_date").alias(date_col), *rate_cols
    )
    return df.join(F.broadcast(daily_rates), date_col, "left")


def with_asof_rate(
    df: DataFrame,
    rates: DataFrame,
    currency_col: str = "currency",
    target_currency: Column | None = None,
) -> DataFrame:
    """Add the latest `rate` on or before `order_date`, and its `rate_date`.

    The currency pair is `currency_col` to `target_currency` (USD by default). Forward-filling the
    rates reduces the as-of join to two equi-joins and avoids sorting the sales by currency. The
    rate is 1 when both currencies match, and otherwise null if no rate exists as of that date.
    """
    quotes = rates.filter("from_currency <> to_currency")
    if target_currency is None:
        quotes = quotes.filter(F.col("to_currency") == USD)
        target_currency = F.lit(USD)
    last_quote_dates = quotes.groupBy(*CURRENCY_PAIR_KEY).agg(
        F.max("rate_date").alias("last_day")
    )
    calendar = forward_fill_daily_rates(quotes).selectExpr(
        *CURRENCY_PAIR_KEY, "calendar_date", "quoted_on AS rate_date", "rate"
    )
    keyed_df = df.withColumns(
        {"from_currency": F.col(currency_col), "to_currency": target_currency}
    )
    clamped_df = lookup(keyed_df, last_quote_dates, CURRENCY_PAIR_KEY).withColumn(
        "calendar_date", F.expr("IF(order_date > last_day, last_day, order_date)")
    )
    return (
        lookup(clamped_df, calendar, [*CURRENCY_PAIR_KEY, "calendar_date"])
        .withColumn("rate", F.expr("IF(from_currency = to_currency, 1, rate)"))
        .drop(*CURRENCY_PAIR_KEY, "last_day", "calendar_date")
    )


def forward_fill_daily_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each currency pair's rate to every day between its first and last quote."""
    next_quote_date = F.lead("rate_date").over(
        Window.partitionBy(*CURRENCY_PAIR_KEY).orderBy("rate_date")
    )
    daily_rates = rates.withColumn("next_quote", next_quote_date).selectExpr(
        *CURRENCY_PAIR_KEY,
        "explode(sequence(rate_date, coalesce(next_quote - 1, rate_date))) AS calendar_date",
        "rate_date AS quoted_on",
        "rate",
        "next_quote IS NULL AS is_latest",
    )
    return daily_rates.withColumn("age_days", F.datediff("calendar_date", "quoted_on"))


def get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest quote for each currency pair."""
    return last_per_key(
        rates.select(*RATE_KEY, "rate"), CURRENCY_PAIR_KEY, ["rate_date"]
    )


def get_latest_rate(
    rates: DataFrame, from_currency: str = CRC, to_currency: str = USD
) -> DataFrame:
    """Return the latest quote for a currency pair, or no rows if the pair is unknown."""
    return get_latest_rates(_filter_currency_pair(rates, from_currency, to_currency))


def get_rates_between(
    rates: DataFrame,
    start_date: date,
    end_date: date,
    from_currency: str = CRC,
    to_currency: str = USD,
) -> DataFrame:
    """Return a pair's quotes from `start_date` to `end_date` inclusive, sorted by date."""
    quotes = _filter_currency_pair(rates, from_currency, to_currency)
    quotes_in_range = quotes.filter(F.col("rate_date").between(start_date, end_date))
    return quotes_in_range.select("rate_date", "rate").orderBy("rate_date")


def plan_fetch_windows(
    rates: DataFrame, orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Split a date range into fetch windows, counting the days and orders missing a rate in each.

    `orders` must contain one row per CRC order, with its `order_date`.
    """
    date_spine = single_row_frame(rates.sparkSession).select(
        F.posexplode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
            "place", "order_date"
        )
    )
    daily_order_counts = orders.groupBy("order_date").agg(F.count("*").alias("orders"))
    return (
        with_daily_rate(
            date_spine.join(daily_order_counts, "order_date", "left"), rates
        )
        .groupBy(F.floor(F.col("place") / (FETCH_SPAN_DAYS + 1)).alias("window"))
        .agg(
            F.min("order_date").alias("window_start"),
            F.max("order_date").alias("window_end"),
            F.expr("CAST(count(*) AS int) AS day_count"),
            F.expr("CAST(count_if(rate IS NULL) AS int) AS missing_days"),
            F.expr(
                "coalesce(sum(orders) FILTER (WHERE rate IS NULL), 0) AS waiting_orders"
            ),
        )
        .drop("window")
    )


def upsert_manual_rates(warehouse: Warehouse, rates: DataFrame) -> None:
    """Upsert manually entered rates into staging without overwriting rates from the feed."""
    with warehouse.transaction() as tx:
        stored_rates = tx.read("staging_rates")
        manual_rates = rates.select(*RATE_KEY, "rate", "origin").join(
            stored_rates.filter("response_id IS NOT NULL"), list(RATE_KEY), "left_anti"
        )
        tx.replace(
            staging_rates=upsert(
                stored_rates, manual_rates, RATE_KEY, ["rate", "origin"]
            )
        )


def load_history(warehouse: Warehouse, responses: DataFrame) -> dict[str, int]:
    """Load the feed's history responses and return counts of skipped bodies and elements."""
    elements = materialize(
        rate_feed.parse_feed_responses(responses, rate_feed.HISTORY_KIND)
    )
    upsert_observations(warehouse, rate_feed.get_historical_rates(elements))
    skipped_counts = rate_feed.count_skipped_elements(elements)
    if skipped_counts:
        log.warning("skipped in the rate history: %s", skipped_counts)
    return skipped_counts


def upsert_observations(warehouse: Warehouse, observations: DataFrame) -> None:
    """Upsert one observation per date into staging and promote the result in one transaction.

    Each stored rate records its source response and is only overwritten by a newer one, so the
    load is idempotent and responses can be applied in any order.
    """
    with warehouse.transaction() as tx:
        stored_rates = tx.read("staging_rates")
        stored_versions = filter_crc_to_usd_rates(stored_rates).selectExpr(
            "rate_date", "fetched_at AS stored_at", "response_id AS stored_id"
        )
        newer_observations = observations.join(
            stored_versions, "rate_date", "left"
        ).filter(
            "stored_id IS NULL OR fetched_at > stored_at "
            "OR (fetched_at = stored_at AND response_id > stored_id)"
        )
        incoming_rates = to_staging_rows(newer_observations).withColumn(
            "updated_at", tx.stamp
        )
        update_cols = ["rate", "origin", "fetched_at", "response_id", "updated_at"]
        tx.replace(
            staging_rates=upsert(stored_rates, incoming_rates, RATE_KEY, update_cols)
        )
        promote_rates(tx)


def to_staging_rows(observations: DataFrame) -> DataFrame:
    """Map observations to the staging table schema."""
    return observations.select(
        "rate_date",
        F.lit(CRC).alias("from_currency"),
        F.lit(USD).alias("to_currency"),
        "rate",
        F.lit(FEED_ORIGIN).alias("origin"),
        "fetched_at",
        "response_id",
    )


def promote_rates(warehouse: Warehouse) -> None:
    """Merge staged rates into the dimension, preserving the surrogate keys that facts reference."""
    with warehouse.transaction() as tx:
        staged_rates = tx.read("staging_rates").select(*RATE_KEY, "rate")
        merged_rates = upsert_dimension(
            tx.read("dim_exchange_rate"), staged_rates, RATE_KEY, "rate_id", ["rate"]
        )
        tx.replace(dim_exchange_rate=merged_rates)


def _filter_currency_pair(
    rates: DataFrame, from_currency: str, to_currency: str
) -> DataFrame:
    return rates.filter(
        (F.col("from_currency") == from_currency)
        & (F.col("to_currency") == to_currency)
    )
