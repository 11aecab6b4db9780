"""Conform sales lines from all stores to a common schema and validate them for the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import CRC, USD
from starloom.functions.text import lower_key, or_default, upper_key
from starloom.functions.vocabulary import (
    DOCUMENTS,
    MYSQL,
    PRODUCT_KEY,
    channel_name,
    is_valid_email,
)
from starloom.operators.joins import no_broadcast, lookup
from starloom.sources.staging import Staging
from starloom.star.calendar import REPORTING_PERIOD, Period
from starloom.star.products import get_mappable_products

SALE_COLUMNS = (
    "source_system",
    "order_key",
    "product_key",
    "email",
    "channel",
    "quantity",
    "unit_price",
    "currency",
    "order_date",
)

# Columns usually shared by an order's lines. Keeping them adjacent improves shuffle compression.
ORDER_COLUMNS = ("source_system", "order_key", "channel", "currency", "order_date")

# Stores whose lines default to CRC when the currency is missing; all others default to USD.
CRC_STORES = (MYSQL, DOCUMENTS)


def get_account_emails(accounts: DataFrame) -> DataFrame:
    """Return each account's store, `account_key` and trimmed, lowercased `email`."""
    return accounts.select(
        "source_system",
        F.col("source_key").alias("account_key"),
        lower_key("email").alias("email"),
    )


def conform(staging: Staging, accounts: DataFrame | None = None) -> DataFrame:
    """Return all staged lines with the customer's email and a normalized currency and channel.

    `accounts` may be the output of `get_account_emails` with extra columns, which are added in
    the same join.
    """
    accounts = get_account_emails(staging.accounts) if accounts is None else accounts
    return conform_lines(staging.sales, accounts)


def conform_lines(staged_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Conform the given subset of staged lines; see `conform`."""
    join_keys = ["source_system", "account_key"]
    extra_columns = [
        name for name in accounts.columns if name not in (*join_keys, "email")
    ]
    default_currency = F.when(F.col("source_system").isin(*CRC_STORES), CRC).otherwise(
        USD
    )
    lines = staged_lines.withColumnRenamed("customer_key", "account_key").withColumns(
        {
            "currency": F.coalesce(upper_key("currency"), default_currency),
            "channel": channel_name("channel"),
        }
    )
    lines = lines.select(
        "account_key",
        *ORDER_COLUMNS,
        "line_key",
        "product_key",
        "quantity",
        "unit_price"
    )
    return lookup(lines, no_broadcast(accounts), join_keys).select(
        *SALE_COLUMNS, "line_key", *extra_columns
    )


def validate_sales(
    sales: DataFrame,
    products: DataFrame,
    period: Period | None,
    has_customer: Column | None = None,
) -> DataFrame:
    """Add product columns and a rejection `reason` (null if valid) to each conformed line.

    `products` has one row per `source_system` and `product_key` known to the warehouse. If `period`
    is None, the date range check is skipped. `has_customer` defaults to checking for a valid email.
    """
    in_period = F.col("order_date").between(*period) if period else F.lit(True)
    has_customer = is_valid_email("email") if has_customer is None else has_customer
    joined = lookup(
        sales, products.withColumn("known_product", F.lit(True)), PRODUCT_KEY
    )
    reason = (
        F.when(~_is_positive("quantity"), "bad_quantity")
        .when(~_is_positive("unit_price"), "bad_price")
        .when(F.col("known_product").isNull(), "unknown_product")
        .when(~has_customer, "unknown_customer")
        .when(F.col("order_date").isNull(), "bad_date")
        .when(~in_period, "outside_calendar")
    )
    return joined.withColumn("reason", reason).drop("known_product")


def get_validated_sales(
    staging: Staging, period: Period | None = REPORTING_PERIOD
) -> DataFrame:
    """Conform and validate all staged lines. No dimension needs to be built first."""
    return validate_sales(
        conform(staging),
        no_broadcast(get_mappable_products(staging).select(*PRODUCT_KEY)),
        period,
    )


def _is_positive(column_name: str) -> Column:
    return or_default(F.col(column_name) > 0, False)
