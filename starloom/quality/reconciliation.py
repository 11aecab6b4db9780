"""Reconcile staged sales lines against loaded facts and audit their USD amounts.

`lines` are conformed sales lines with a rejection `reason`, null for lines a rebuild accepts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.currency.conversion import convert_at_daily_rate
from starloom.functions.money import (
    CRC,
    convert_to_cents_at_rate,
    from_cents,
    line_amount,
    total,
)
from starloom.functions.text import or_default


def daily_reconciliation(lines: DataFrame) -> DataFrame:
    """Compare staged and loaded lines and units by source and day; count orders with rejects."""
    order_day = or_default(F.col("order_date").cast("string"), "unknown").alias(
        "order_day"
    )
    order_stats = lines.groupBy("source_system", order_day, "order_key").agg(
        F.expr("count(*) AS staged_lines"),
        F.expr("sum(quantity) AS staged_units"),
        F.expr("count_if(reason IS NULL) AS fact_lines"),
        F.expr("sum(quantity) FILTER (WHERE reason IS NULL) AS fact_units"),
    )
    sum_columns = ("staged_lines", "staged_units", "fact_lines", "fact_units")
    return order_stats.groupBy("source_system", "order_day").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns),
        F.expr("count(*) AS staged_orders"),
        F.expr("count_if(fact_lines = 0) AS lost_orders"),
        F.expr(
            "count_if(fact_lines > 0 AND fact_lines < staged_lines) AS partial_orders"
        ),
        F.expr("sum(staged_lines) = sum(fact_lines) AS balanced"),
    )


def conversion_audit(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare staged, loaded and round-trip converted amounts by source and currency.

    `worst_gap` is the largest absolute error on a single line after converting to USD and back.
    """
    is_accepted = F.col("reason").isNull()
    is_accepted_crc = is_accepted & (F.col("currency") == CRC)
    round_trip_cents = F.when(
        is_accepted_crc, convert_to_cents_at_rate("line_total_usd", "rate")
    )
    converted = convert_at_daily_rate(lines, rates).withColumns(
        {"amount": line_amount(), "back": round_trip_cents}
    )
    return converted.groupBy("source_system", "currency").agg(
        F.count("*").alias("staged_lines"),
        total("amount").alias("staged_amount"),
        F.count_if(is_accepted).alias("fact_lines"),
        total(F.when(is_accepted, F.col("amount"))).alias("fact_amount"),
        total(F.when(is_accepted, F.col("line_total_usd"))).alias("fact_usd"),
        F.count_if(is_accepted & F.col("rate").isNotNull()).alias("rated_lines"),
        F.count_if(is_accepted & F.col("fx_missing")).alias("unconverted_lines"),
        from_cents(F.sum("back")).alias("back_converted"),
        from_cents(F.max(F.abs(F.col("back") - F.col("amount") * 100))).alias(
            "worst_gap"
        ),
    )
