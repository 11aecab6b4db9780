"""Incrementally load the REST store by date range, tracking completed dates in a ledger."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.currency.conversion import convert_at_daily_rate
from starloom.errors import DataError
from starloom.functions.money import CRC, USD
from starloom.functions.text import date_text, or_default
from starloom.functions.vocabulary import LINE_KEY, REST, UNKNOWN
from starloom.operators.frames import single_row_frame, union_all
from starloom.operators.joins import no_broadcast, lookup
from starloom.session import materialize, run_concurrently
from starloom.sources.landing import Landing, cast_order_details
from starloom.star import calendar, channels, customers, facts, orders, products
from starloom.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

RUN_MARKER = "ledger"
HEADER_COLUMNS = ("source_system", "customer_id", "channel", "currency", "order_date")


def load_date_range(
    warehouse: Warehouse,
    landing: Landing,
    start: date,
    end: date,
    today: date | None = None,
    strict: bool = False,
    ledger_file: str | None = None,
) -> int:
    """Load orders for the days from `start` to `end` not yet in the ledger; return the day count.

    Dimensions, facts and the ledger are committed atomically, so each day is loaded exactly once
    even if the job is interrupted. Invalid order details are quarantined. If `strict`, they fail
    the run instead, as does a service code past S9999. `ledger_file` is the path to a text file of
    additional completed dates, one per line.
    """
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    if end >= (today or date.today()):
        raise ValueError(f"the range must end before today, as {end} is not over yet")
    with warehouse.transaction() as tx:
        pending_days = materialize(get_pending_days(tx, start, end, ledger_file))
        day_count = pending_days.count()
        if not day_count:
            log.info("every day from %s to %s is already loaded", start, end)
            return 0
        run_no = (tx.mark(RUN_MARKER) or {"run_no": 0})["run_no"] + 1
        headers = materialize(
            _filter_pending_days(
                landing.orders(*HEADER_COLUMNS), "order_date", pending_days
            )
        )
        validated_df = materialize(
            _validate_details(landing, headers, tx.read("dim_exchange_rate"))
        )
        rejected_df = validated_df.filter("reason IS NOT NULL")
        first_reject = rejected_df.first() if strict else None
        if first_reject:
            raise DataError(
                f"detail {first_reject.line_key} cannot be loaded: {first_reject.reason}"
            )

        in_month_range = F.col("sale_month").between(f"{start:%Y-%m}", f"{end:%Y-%m}")
        existing_facts = no_broadcast(tx.read("fact_sales").filter(in_month_range))
        lines = validated_df.filter("reason IS NULL").join(
            existing_facts, list(LINE_KEY), "left_anti"
        )
        lines = materialize(lines)
        accounts = _get_required_members(
            landing.customers(), "customer_id", "created_on", pending_days, headers
        )
        listings = _get_required_members(
            landing.products(),
            "product_id",
            "registered_on",
            pending_days,
            validated_df,
        )
        accepted_count, customer_keys, product_numbers, *_ = run_concurrently(
            tx.spark,
            lines.count,
            lambda: customers.get_or_create_customers(tx, accounts, run_no),
            lambda: _resolve_product_numbers(tx, listings, run_no, strict),
            lambda: orders.accumulate_order_totals(tx, lines, run_no),
            lambda: channels.insert_missing_channels(
                tx, validated_df.select("channel")
            ),
            lambda: calendar.insert_missing_dates(tx, pending_days),
        )
        lines = lookup(lines, no_broadcast(customer_keys), "customer_id")
        lines = lookup(lines, no_broadcast(product_numbers), "product_id")
        lines = orders.with_order_id(
            facts.with_channel_id(lines, tx), tx.read("order_tracking")
        )
        lines = lines.withColumnsRenamed(
            {"customer_id": "store_customer_id", "product_id": "store_product_id"}
        )
        ledger_entries = pending_days.selectExpr(
            "string(day) AS entry", f"{run_no} AS run_no"
        )
        run_concurrently(
            tx.spark,
            lambda: facts.append_facts(tx, lines, accepted_count, run_no),
            lambda: tx.append(fact_rejects=rejected_df, load_ledger=ledger_entries),
        )
        tx.set_mark(RUN_MARKER, {"run_no": run_no})
    log.info("run %d loaded %d days", run_no, day_count)
    return day_count


def get_pending_days(
    warehouse: Warehouse, start: date, end: date, ledger_file: str | None = None
) -> DataFrame:
    """Return each `day` in the range that is not in the ledger, ignoring unparseable entries."""
    spark = warehouse.spark
    entries = warehouse.read("load_ledger").select("entry")
    if ledger_file:
        entries = entries.union(spark.read.text(ledger_file))
    requested_days = single_row_frame(spark).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    loaded_days = entries.select(date_text(F.trim("entry")).alias("day"))
    return requested_days.join(loaded_days, "day", "left_anti")


def dimension_arrivals(landing: Landing) -> DataFrame:
    """Return the date on which daily loads first need each customer and product, with the reason.

    The reason is 'registered' for a member registered on time, 'pulled' for a late-arriving member
    loaded early because an order references it, or 'missing' for one absent from its source store.
    """
    headers = landing.orders("source_system", "customer_id", "order_date")
    headers = headers.filter(F.col("source_system") == REST).dropna(subset="order_date")
    details = landing.table("store_order_details").select("order_id", "product_id")
    references = union_all(
        [
            headers.selectExpr(
                "'customer' AS entity", "customer_id AS entity_id", "order_date"
            ),
            lookup(details, headers, "order_id", "inner").selectExpr(
                "'product' AS entity", "product_id AS entity_id", "order_date"
            ),
        ]
    )
    first_references = (
        references.dropna(subset="entity_id")
        .groupBy("entity", "entity_id")
        .agg(F.min("order_date").alias("first_used"))
    )
    accounts = landing.customers()
    listings = landing.products()
    members = (
        accounts.selectExpr("'customer'", "customer_id", "created_on", "source_system")
        .union(
            listings.selectExpr(
                "'product'", "product_id", "registered_on", "source_system"
            )
        )
        .toDF("entity", "entity_id", "registered_on", "source_system")
    )
    is_registered_in_rest = (F.col("source_system") == REST) & F.col(
        "registered_on"
    ).isNotNull()
    reason = (
        F.when(F.col("source_system").isNull(), "missing")
        .when(F.expr("registered_on IS NULL OR registered_on > first_used"), "pulled")
        .otherwise("registered")
    )
    return (
        first_references.join(members, ["entity", "entity_id"], "full")
        .filter(F.col("first_used").isNotNull() | is_registered_in_rest)
        .select(
            "entity",
            "entity_id",
            "registered_on",
            "first_used",
            F.least("registered_on", "first_used").alias("enters_on"),
            reason.alias("reason"),
        )
    )


def _filter_pending_days(
    df: DataFrame, date_col: str, pending_days: DataFrame
) -> DataFrame:
    """Filter to REST store rows on pending days. One row per day is small enough to broadcast."""
    rest_df = df.filter(F.col("source_system") == REST)
    return rest_df.join(F.broadcast(pending_days.toDF(date_col)), date_col, "left_semi")


def _get_required_members(
    members: DataFrame,
    key: str,
    date_col: str,
    pending_days: DataFrame,
    references: DataFrame,
) -> DataFrame:
    """Return the members registered on a pending day or referenced by those days' orders."""
    required_keys = (
        _filter_pending_days(members, date_col, pending_days)
        .select(key)
        .union(references.select(key))
    )
    return members.join(no_broadcast(required_keys.distinct()), key, "left_semi")


def _validate_details(
    landing: Landing, headers: DataFrame, rates: DataFrame
) -> DataFrame:
    details = landing.table("store_order_details")
    details = cast_order_details(
        lookup(details, no_broadcast(headers), "order_id", "left_semi")
    )
    details = details.select(
        "detail_id", "order_id", "product_id", "quantity", "unit_price"
    )
    lines = lookup(details.distinct(), no_broadcast(headers), "order_id", "inner")
    emails = landing.table("store_customers").selectExpr(
        "customer_id", "email", "true AS known"
    )
    product_keys = landing.products().selectExpr(
        "product_id", "source_key AS product_key"
    )
    lines = lookup(
        lookup(lines, no_broadcast(emails), "customer_id"),
        no_broadcast(product_keys),
        "product_id",
    )
    lines = convert_at_daily_rate(lines, rates)
    reject_reason = (
        F.when(F.col("known").isNull(), "unknown_customer")
        .when(F.col("product_key").isNull(), "unknown_product")
        .when(F.col("quantity").isNull(), "bad_quantity")
        .when(F.col("unit_price").isNull(), "bad_price")
        .when(~or_default(F.col("currency").isin(USD, CRC), False), "unknown_currency")
        .when(F.col("rate").isNull(), "no_rate")
    )
    return lines.withColumns(
        {
            "line_key": F.col("detail_id").cast("string"),
            "order_key": F.col("order_id").cast("string"),
            "channel": or_default("channel", UNKNOWN),
            "reason": reject_reason,
        }
    ).drop("detail_id", "order_id", "known")


def _resolve_product_numbers(
    tx: Transaction, listings: DataFrame, run_no: int, strict: bool
) -> DataFrame:
    product_codes = products.get_or_create_products(
        tx, materialize(listings), run_no, lasting=True
    )
    overflow_codes = product_codes.filter(
        f"outcome = 'generated' AND length(code) > 1 + {products.SERVICE_DIGITS}"
    )
    if strict and (first_overflow := overflow_codes.first()):
        raise DataError(
            f"product {first_overflow.product_id} needs a service code past S9999"
        )
    return facts.with_product_number(product_codes, tx).select(
        "product_id", "product_number"
    )
