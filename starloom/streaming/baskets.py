"""Streaming jobs that refresh association rules and serve cart recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.baskets import recommend
from starloom.baskets.itemsets import basket_lines, mine_itemsets_from_counts
from starloom.baskets.rules import (
    DEFAULT_THRESHOLDS,
    RULE_KEY,
    Thresholds,
    generate_rules,
)
from starloom.baskets.store import publish_rules
from starloom.operators.frames import union_all
from starloom.operators.joins import anti_join
from starloom.session import materialize, run_concurrently
from starloom.sources import requests
from starloom.storage.warehouse import Transaction
from starloom.streaming.changelog import (
    append_batch,
    read_current_rows,
    append_changes,
    read_matching_rows,
    filter_new_rows,
)
from starloom.streaming.runner import StreamJob

BASKETS_MARKER = "baskets"


def rule_refresh(
    sales_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> StreamJob:
    """Build a job that updates baskets and item counts and publishes a rule version per refresh.

    Each batch updates only its own baskets and items. Support is relative to all baskets, so a
    refresh mines frequent itemsets over the full history, and is skipped if no basket has changed.
    """

    def apply_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = materialize(
            read_matching_rows(tx, "basket_lines", batch_df, "basket")
        )
        new_df = materialize(
            anti_join(batch_df.distinct(), existing_df, ("basket", "item"))
        )
        if new_df.isEmpty():
            return
        count_dfs = [
            read_current_rows(tx, "item_counts", new_df),
            new_df.withColumn("basket_count", F.lit(1)),
        ]
        counts_df = (
            union_all(count_dfs)
            .groupBy("item")
            .agg(F.sum("basket_count").alias("basket_count"))
        )
        new_basket_count, *_ = run_concurrently(
            tx.spark,
            anti_join(new_df.select("basket").distinct(), existing_df, "basket").count,
            lambda: append_batch(tx, basket_lines=new_df),
            lambda: append_changes(tx, "item_counts", counts_df, batch_id),
        )
        marker = tx.mark(BASKETS_MARKER) or {"count": 0}
        tx.set_mark(
            BASKETS_MARKER,
            {"count": marker["count"] + new_basket_count, "mined": False},
        )

    def refresh(tx: Transaction) -> None:
        marker = tx.mark(BASKETS_MARKER)
        if marker and not marker["mined"]:
            lines_df = tx.read("basket_lines")
            counts_df = read_current_rows(tx, "item_counts")
            itemsets = mine_itemsets_from_counts(
                lines_df, counts_df, marker["count"], thresholds.support
            )
            publish_rules(
                tx, generate_rules(itemsets, thresholds), retire_when_empty=True
            )
            tx.set_mark(BASKETS_MARKER, {**marker, "mined": True})

    return StreamJob(
        "rule_refresh", basket_lines(sales_df), apply_batch, refresh=refresh
    )


def cart_answers(requests_df: DataFrame, rules_df: DataFrame) -> StreamJob:
    """Build a job that writes one response per cart request.

    Each response holds the best matching rule, or a status explaining why there is none.
    """
    status = (
        F.when(F.col("cart_size") == 0, "invalid")
        .when(F.col("score").isNull(), "no_rule")
        .otherwise("ok")
    )

    def apply_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        new_carts_df = materialize(
            filter_new_rows(tx, "cart_answers", batch_df.distinct(), "request_id")
        )
        top_rules_df = recommend.for_carts(new_carts_df, rules_df).select(
            "request_id", *RULE_KEY, "score"
        )
        responses_df = new_carts_df.withColumn("cart_size", F.size("cart")).join(
            top_rules_df, "request_id", "left"
        )
        append_batch(tx, cart_answers=responses_df.withColumn("status", status))

    carts_df = requests.carts(requests_df).withColumn("top_n", F.lit(1))
    return StreamJob("cart_answers", carts_df, apply_batch)
