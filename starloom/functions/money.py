"""Exact money arithmetic. Every result is rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName, as_column, or_default

MONEY_TYPE = "decimal(38,2)"
PRICE_TYPE = "decimal(18,2)"

USD = "USD"
CRC = "CRC"

# Values below MAX_LONG_SAFE_AMOUNT fit in a long when scaled to micros (millionths).
MICROS_PER_UNIT = 10**6
MAX_LONG_SAFE_AMOUNT = 2**63 // MICROS_PER_UNIT


def divide_rounded(amount: Column, divisor: Column, scale: int = 2) -> Column:
    """Divide decimals of up to six places and round the exact quotient to `scale` places.

    Spark implicitly rounds a high-precision quotient to six places, and double rounding can be off
    by one in the last place. The quotient is therefore truncated to `scale + 1` places and rounded
    once. Operands that fit in a long use integer division, which is several times faster than
    decimal division.
    """
    scaled_amount = amount * 10 ** (scale + 1)
    long_operands = (
        (operand * MICROS_PER_UNIT).cast("bigint")
        for operand in (scaled_amount, divisor)
    )
    truncated = F.when(
        (F.abs(scaled_amount) < MAX_LONG_SAFE_AMOUNT)
        & (F.abs(divisor) < MAX_LONG_SAFE_AMOUNT),
        F.call_function("div", *long_operands),
    ).otherwise(
        ((scaled_amount - scaled_amount % divisor) / divisor).cast("decimal(30,0)")
    )
    return (truncated * Decimal(1).scaleb(-scale - 1)).cast(f"decimal(38,{scale})")


def convert_amount(amount: ColumnOrName, rate: ColumnOrName, scale: int = 2) -> Column:
    """Divide an amount by its exchange rate, returning null if the rate is null."""
    return divide_rounded(as_column(amount), as_column(rate), scale)


def convert_amount_if(
    condition: Column, amount: ColumnOrName, rate: ColumnOrName, scale: int = 2
) -> Column:
    """Divide an amount by its rate if `condition` holds and a rate exists, else pass it through."""
    amount, rate = as_column(amount), as_column(rate)
    return F.when(
        condition & rate.isNotNull(), divide_rounded(amount, rate, scale)
    ).otherwise(amount.cast(f"decimal(38,{scale})"))


def convert_to_cents_at_rate(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply an amount by a rate, in cents so the exact result fits Spark's six decimal places."""
    return as_column(amount) * 100 * as_column(rate)


def from_cents(cents: Column) -> Column:
    """Round to whole cents and convert to a monetary amount."""
    return (F.round(cents) * Decimal("0.01")).cast(MONEY_TYPE)


def line_amount(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "unit_price"
) -> Column:
    """Multiply quantity by price, returning null if either is null."""
    return as_column(quantity) * as_column(price)


def total(amount: ColumnOrName) -> Column:
    """Sum an amount over a group, returning 0 if there are no non-null values."""
    return or_default(F.sum(amount), 0).cast(MONEY_TYPE)


def average_amount(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total amount by a count and round to cents, returning null if the count is 0."""
    count = as_column(count)
    return F.when(
        count > 0, divide_rounded(as_column(amount), count.cast("decimal(20,0)"))
    )
