"""Currency conversion for order lines and orders, with lenient, strict and as-of variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.currency.rates import with_daily_rate, with_asof_rate
from starloom.errors import DataError
from starloom.functions.money import (
    CRC,
    MONEY_TYPE,
    PRICE_TYPE,
    USD,
    convert_to_cents_at_rate,
    convert_amount,
    convert_amount_if,
    from_cents,
    line_amount,
)
from starloom.functions.text import ColumnOrName, as_column, or_default
from starloom.session import materialize
from starloom.storage.warehouse import Warehouse

STATUS_OK = "ok"


def convert_at_daily_rate(
    lines: DataFrame, rates: DataFrame, currency: ColumnOrName = "currency"
) -> DataFrame:
    """Add `unit_price_usd` and `line_total_usd` using the rate for each line's exact date.

    Only CRC lines with a rate for that date are converted. Any other non-USD line keeps its
    original amounts and is flagged with `fx_missing` so that it can be restated later.
    """
    currency = as_column(currency)
    is_crc = currency == CRC
    has_usd_amount = (currency == USD) | (is_crc & F.col("rate").isNotNull())
    return with_daily_rate(lines, rates).withColumns(
        {
            "unit_price_usd": convert_amount_if(is_crc, "unit_price", "rate").cast(
                PRICE_TYPE
            ),
            "line_total_usd": convert_amount_if(is_crc, line_amount(), "rate"),
            "fx_missing": ~or_default(has_usd_amount, False),
        }
    )


def convert_at_asof_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `line_total_usd` for any currency using its as-of rate; null if no rate is available."""
    lines_with_rate = with_asof_rate(lines, rates)
    return lines_with_rate.withColumn(
        "line_total_usd", convert_amount(line_amount(), "rate")
    )


def convert_to_currency(
    df: DataFrame, rates: DataFrame, target_currency: Column
) -> DataFrame:
    """Convert each `amount` from its `currency` to `target_currency` at rates as of `order_date`.

    Adds `target_currency`, both currencies' USD rates (`source_rate` and `target_rate`), and
    `converted_amount`, which is rounded once and is null if rates are missing. A direct rate for
    the pair takes precedence over the USD cross rate, and identical currencies need no rate.
    """
    df = df.withColumn("target_currency", target_currency)
    currency_pairs = {
        "source_rate": ("currency", None),
        "target_rate": ("target_currency", None),
        "pair_rate": ("currency", F.col("target_currency")),
    }
    for rate_column, pair in currency_pairs.items():
        df_with_rate = with_asof_rate(df, rates, *pair)
        df = df_with_rate.withColumnRenamed("rate", rate_column).drop("rate_date")
    cents = convert_amount(
        convert_to_cents_at_rate("amount", "target_rate"), "source_rate", scale=0
    )
    amount = F.coalesce(convert_amount("amount", "pair_rate"), from_cents(cents))
    return df.withColumn("converted_amount", amount).drop("pair_rate")


def convert_orders_strict(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add a validation `status` to each order, and populate `total_usd` only for valid orders."""
    status = (
        F.when(F.col("total_amount").isNull(), "bad_amount")
        .when(F.col("order_date").isNull(), "bad_date")
        .when(F.col("rate").isNull(), "no_rate")
        .when(F.col("currency").isin(USD, CRC), STATUS_OK)
        .otherwise("unknown_currency")
    )
    total_usd = convert_amount_if(F.col("currency") == CRC, "total_amount", "rate")
    validated = with_daily_rate(orders, rates).withColumn("status", status)
    return validated.withColumn(
        "total_usd", F.when(F.col("status") == STATUS_OK, total_usd)
    )


def convert_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    rates: DataFrame,
    fail_on_reject: bool = False,
) -> None:
    """Run the strict conversion and write converted and rejected orders to separate tables.

    With `fail_on_reject`, any rejected order raises `DataError` and neither table is modified.
    """
    validated = materialize(convert_orders_strict(orders, rates))
    rejects = validated.filter(F.col("status") != STATUS_OK)
    first_reject = rejects.first() if fail_on_reject else None
    if first_reject:
        raise DataError(
            f"order {first_reject.order_id} cannot be converted: {first_reject.status}"
        )
    with warehouse.transaction() as tx:
        tx.replace(
            converted_orders=validated.filter(F.col("status") == STATUS_OK),
            unconverted_orders=rejects,
        )


def convert_to_colones(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the CRC price and total to USD sales, dropping rows with no rate for their `sale_date`."""
    return with_crc_amounts(
        with_daily_rate(sales, rates, "sale_date").filter("rate IS NOT NULL")
    )


def with_crc_amounts(sales: DataFrame) -> DataFrame:
    """Add `unit_price_crc` and `line_total_crc` by multiplying the USD amounts by `rate`."""
    return sales.withColumns(
        {
            f"{prefix}_crc": from_cents(
                convert_to_cents_at_rate(f"{prefix}_usd", "rate")
            )
            for prefix in ("unit_price", "line_total")
        }
    )


def find_restated_orders(
    orders: DataFrame, old_rates: DataFrame, new_rates: DataFrame
) -> DataFrame:
    """Return the CRC orders whose `total` in USD changes or first becomes available at `new_rates`."""
    with_old_rate = with_daily_rate(orders, old_rates).withColumnRenamed(
        "rate", "old_rate"
    )
    with_both_rates = with_daily_rate(with_old_rate, new_rates).withColumnRenamed(
        "rate", "new_rate"
    )
    return (
        with_both_rates.filter("NOT (new_rate <=> old_rate)")
        .withColumns(
            {
                "old_usd": convert_amount("total", "old_rate"),
                "new_usd": convert_amount("total", "new_rate"),
            }
        )
        .filter("new_usd IS NOT NULL AND NOT (new_usd <=> old_usd)")
        .withColumn(
            "change_usd", (F.col("new_usd") - F.col("old_usd")).cast(MONEY_TYPE)
        )
    )
