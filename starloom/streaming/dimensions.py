"""Streaming jobs that maintain the customer and exchange rate dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.currency.rates import upsert_observations
from starloom.functions.text import lower_key
from starloom.functions.vocabulary import is_valid_email
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.operators.ranking import number_rows
from starloom.session import materialize, run_concurrently
from starloom.sources import rate_feed
from starloom.storage.warehouse import Transaction
from starloom.streaming.changelog import (
    append_batch,
    read_current_rows,
    append_changes,
    filter_new_rows,
)
from starloom.streaming.runner import StreamJob

CUSTOMER_KEYS_MARKER = "customer_keys"


def customer_dimension(accounts_df: DataFrame) -> StreamJob:
    """Build a job that upserts one customer per email address from a stream of accounts.

    Customer attributes come from the account with the earliest `loaded_at`, even if it arrives out
    of order. A `customer_key` never changes once assigned.
    """
    stream_df = accounts_df.withColumn("email", lower_key("email")).select(
        "customer_id", "source_system", "email", "name", "country", "loaded_at"
    )

    def apply_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.distinct()
        valid_df = filter_new_rows(
            tx,
            "customer_accounts",
            batch_df.filter(is_valid_email("email")),
            "customer_id",
        )
        rejected_df = filter_new_rows(
            tx,
            "rejected_accounts",
            batch_df.filter(~is_valid_email("email")),
            "customer_id",
        )
        valid_df = materialize(valid_df)
        existing_df = read_current_rows(tx, "live_customers", valid_df)
        customers_df = _assign_surrogate_keys(
            tx, _merge_accounts(existing_df, valid_df)
        )
        key_lookup_df = customers_df.select("email", "customer_key")
        run_concurrently(
            tx.spark,
            lambda: append_changes(tx, "live_customers", customers_df, batch_id),
            lambda: append_batch(
                tx,
                customer_accounts=lookup(valid_df, key_lookup_df, "email"),
                rejected_accounts=rejected_df.withColumn("reason", F.lit("no_address")),
            ),
        )

    return StreamJob("customer_dimension", stream_df, apply_batch)


def daily_rates(responses_df: DataFrame) -> StreamJob:
    """Build a job that upserts and promotes the exchange rate from each daily feed response."""

    def apply_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        upsert_observations(tx, rate_feed.daily_rates(batch_df))

    stream_df = rate_feed.parse_feed_responses(responses_df, rate_feed.DAILY_KIND)
    return StreamJob("daily_rates", stream_df, apply_batch)


def _merge_accounts(existing_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    attribute_cols = ("first_customer_id", "first_loaded_at", "name", "country")
    incoming_df = accounts_df.withColumnsRenamed(
        {"customer_id": "first_customer_id", "loaded_at": "first_loaded_at"}
    ).withColumn("account_count", F.lit(1))
    sort_key = F.struct(
        F.col("first_loaded_at").isNull(), "first_loaded_at", "first_customer_id"
    )
    return (
        union_all([existing_df, incoming_df])
        .groupBy("email")
        .agg(
            F.min_by(F.struct(*attribute_cols), sort_key).alias("first"),
            F.sum("account_count").alias("account_count"),
            F.max("customer_key").alias("customer_key"),
        )
        .select("email", "first.*", "account_count", "customer_key")
    )


def _assign_surrogate_keys(tx: Transaction, customers_df: DataFrame) -> DataFrame:
    customers_df = materialize(customers_df)
    is_new = F.col("customer_key").isNull()
    max_key = (tx.mark(CUSTOMER_KEYS_MARKER) or {"given": 0})["given"]
    new_customers_df = number_rows(
        customers_df.filter(is_new), ["email"], "customer_key", max_key + 1
    )
    tx.set_mark(CUSTOMER_KEYS_MARKER, {"given": max_key + new_customers_df.count()})
    return customers_df.filter(~is_new).unionByName(new_customers_df)
