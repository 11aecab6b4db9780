"""Order dimension: order totals, stable surrogate keys, and matching by total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import MONEY_TYPE, line_amount, total
from starloom.functions.text import ColumnOrName
from starloom.functions.vocabulary import GRAPH, ORDER_KEY, SQL_STORES
from starloom.operators.joins import no_broadcast, lookup
from starloom.operators.merge import find_new_members, upsert
from starloom.session import materialize, run_concurrently
from starloom.sources.staging import Staging
from starloom.storage.warehouse import Transaction, Warehouse


def compute_order_totals(staging: Staging) -> DataFrame:
    """Return positive order totals in source currency, from the header or summed from the lines."""
    summed_totals = (
        staging.sales.filter(F.col("source_system").isin(*SQL_STORES, GRAPH))
        .groupBy(*ORDER_KEY)
        .agg(F.sum(line_amount()).cast(MONEY_TYPE).alias("total_amount"))
    )
    header_totals = staging.orders.select(
        *ORDER_KEY, F.col("total_amount").cast(MONEY_TYPE)
    )
    return summed_totals.unionByName(header_totals).filter("total_amount > 0")


def upsert_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    run_no: int,
    order: Sequence[ColumnOrName] = ORDER_KEY,
) -> None:
    """Upsert orders and their `total_usd`, given one row per store and `order_key`.

    New orders are assigned the next surrogate keys, sorted by `order`. The keys are persisted in
    the tracking table, so they are stable across reloads. New orders are appended, and existing
    rows are rewritten only if at least one total has changed.
    """
    orders = orders.select(*ORDER_KEY, "total_usd")
    with warehouse.transaction() as tx:
        new_orders, _ = run_concurrently(
            tx.spark,
            lambda: find_new_members(
                tx.read("order_tracking"), orders, ORDER_KEY, "order_id", order
            ),
            lambda: _update_changed_totals(tx, orders),
        )
        tx.append(
            order_tracking=new_orders.withColumn("first_run", F.lit(run_no)),
            dim_order=new_orders,
        )


def accumulate_order_totals(
    warehouse: Warehouse, lines: DataFrame, run_no: int
) -> None:
    """Upsert the orders of newly loaded lines, adding their USD amounts to any existing total."""
    with warehouse.transaction() as tx:
        increments = lines.groupBy(*ORDER_KEY).agg(
            total("line_total_usd").alias("added_usd")
        )
        totals = increments.join(
            no_broadcast(tx.read("dim_order")), list(ORDER_KEY), "left"
        ).selectExpr(*ORDER_KEY, "added_usd + coalesce(total_usd, 0) AS total_usd")
        upsert_orders(tx, materialize(totals), run_no)


def with_order_id(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the surrogate key `order_id`, looked up by store and `order_key`."""
    return lookup(df, no_broadcast(orders.select(*ORDER_KEY, "order_id")), ORDER_KEY)


def match_totals_within_cent(orders: DataFrame) -> DataFrame:
    """Match each order's `amount` to the stored totals that differ by less than a cent.

    The stored totals are the distinct positive amounts rounded to cents. Only an amount's floor and
    ceiling in cents can match, so the band join runs as two equi-joins instead of a nested loop.
    """
    bands = orders.selectExpr(
        "*",
        f"CAST(floor(amount, 2) AS {MONEY_TYPE}) AS below",
        f"CAST(nullif(ceil(amount, 2), floor(amount, 2)) AS {MONEY_TYPE}) AS above",
    )
    totals = (
        bands.selectExpr(
            "amount", "explode(array_compact(array(below, above))) AS stored_total"
        )
        .groupBy("stored_total")
        .agg(
            F.count("*").alias("sharing_orders"),
            F.expr(
                "bool_or(amount > 0 AND round(amount, 2) = stored_total) AS is_stored"
            ),
        )
        .filter("is_stored")
        .selectExpr("stored_total", "struct(stored_total, sharing_orders) AS match")
    )
    for bound in ("below", "above"):
        bands = lookup(bands, totals.toDF(bound, f"match_{bound}"), bound)
    matches = bands.withColumn(
        "matches", F.array_compact(F.array("match_below", "match_above"))
    )
    return matches.selectExpr(
        *orders.columns, "size(matches) AS match_count", "inline_outer(matches)"
    ).fillna({"sharing_orders": 0})


def _update_changed_totals(tx: Transaction, orders: DataFrame) -> None:
    dim_order = tx.read("dim_order")
    existing_totals = dim_order.selectExpr(*ORDER_KEY, "total_usd AS stored_usd")
    changed_orders = orders.join(no_broadcast(existing_totals), list(ORDER_KEY)).filter(
        "total_usd <> stored_usd"
    )
    if not changed_orders.isEmpty():
        tx.replace(
            dim_order=upsert(dim_order, changed_orders, ORDER_KEY, ["total_usd"])
        )
