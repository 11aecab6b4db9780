"""The customer dimension: source accounts deduplicated to one customer per email address."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import lower_key, or_default
from starloom.functions.vocabulary import (
    UNKNOWN_NAME,
    SQL_STORES,
    gender_by_initial,
    gender_by_word,
    is_valid_email,
    store_priority,
)
from starloom.operators.joins import no_broadcast, lookup
from starloom.operators.merge import find_new_members, upsert_dimension
from starloom.operators.ranking import first_per_key, number_rows
from starloom.session import materialize
from starloom.storage.warehouse import Warehouse

_ATTRIBUTE_COLUMNS = ("name", "gender", "country", "created_on", "source_system")


def filter_valid_emails(accounts: DataFrame) -> DataFrame:
    """Trim and lowercase emails, keeping only the accounts with a valid one."""
    return accounts.withColumn("email", lower_key("email")).filter(
        is_valid_email("email")
    )


def build_customer_dimension(accounts: DataFrame) -> DataFrame:
    """Build the dimension from the most recently created account for each email."""
    newest_first = [F.col("created_on").isNull(), -F.unix_date("created_on")]
    latest_accounts = first_per_key(
        filter_valid_emails(accounts).select(
            "email", "source_key", *_ATTRIBUTE_COLUMNS
        ),
        "email",
        [*newest_first, "name", "source_system", "source_key"],
        count_as="candidate_count",
    )
    customers = latest_accounts.withColumn("gender", gender_by_initial("gender")).drop(
        "source_key"
    )
    return number_rows(customers, ["email"], "customer_key")


def upsert_customers(
    warehouse: Warehouse, accounts: DataFrame, run_date: date, run_no: int
) -> None:
    """Upsert customers by email, using the account from the highest-priority store.

    Name, country, gender and source system are overwritten (SCD Type 1). The surrogate key,
    creation date and `first_run` are set on insert and never updated.
    """
    deduplicated = first_per_key(
        filter_valid_emails(accounts).select(
            "email", "customer_id", "source_key", *_ATTRIBUTE_COLUMNS
        ),
        "email",
        [store_priority(), F.col("customer_id").isNull(), "customer_id", "source_key"],
    )
    is_sql_store = F.col("source_system").isin(*SQL_STORES)
    incoming = deduplicated.drop("customer_id", "source_key").withColumns(
        {
            "name": or_default("name", UNKNOWN_NAME),
            "gender": F.when(is_sql_store, gender_by_word("gender")).otherwise("O"),
            "created_on": or_default("created_on", run_date),
            "first_run": F.lit(run_no),
        }
    )
    with warehouse.transaction() as tx:
        update_columns = ["name", "country", "gender", "source_system"]
        existing, incoming = tx.read("dim_customer"), materialize(incoming)
        tx.replace(
            dim_customer=upsert_dimension(
                existing, incoming, "email", "customer_key", update_columns
            )
        )


def get_or_create_customers(
    warehouse: Warehouse, accounts: DataFrame, run_no: int
) -> DataFrame:
    """Map each account's `customer_id` to a `customer_key`, inserting any missing customers.

    Existing customers are not updated. An account without a valid email becomes a separate
    customer with a placeholder address in a reserved domain.
    """
    email = lower_key("email")
    placeholder_email = F.concat("customer_id", F.lit("@accounts.invalid"))
    keyed = materialize(
        accounts.withColumn(
            "email", F.when(is_valid_email(email), email).otherwise(placeholder_email)
        ).select("email", "customer_id", *_ATTRIBUTE_COLUMNS)
    )
    incoming = first_per_key(keyed, "email", ["customer_id"]).withColumns(
        {"gender": gender_by_word("gender"), "first_run": F.lit(run_no)}
    )
    with warehouse.transaction() as tx:
        tx.append(
            dim_customer=find_new_members(
                tx.read("dim_customer"), incoming, "email", "customer_key"
            )
        )
        customer_keys = tx.read("dim_customer").select("email", "customer_key")
    return lookup(keyed, no_broadcast(customer_keys), "email").select(
        "customer_id", "customer_key"
    )
