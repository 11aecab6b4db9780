"""Versioned association rule store: each refresh adds a version, and only the latest is active."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.baskets.itemsets import compute_basket_size_stats, mine_frequent_itemsets
from starloom.baskets.rules import (
    DEFAULT_THRESHOLDS,
    RULE_KEY,
    Thresholds,
    generate_rules,
    with_product_names,
    with_rounded_measures,
)
from starloom.operators.merge import get_next_id
from starloom.operators.ranking import number_rows
from starloom.session import run_concurrently
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Table partition that holds the latest version. Inactive versions are appended outside it.
ACTIVE = "active"


def refresh_rules(
    warehouse: Warehouse,
    lines: DataFrame,
    products: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, object]:
    """Mine and publish rules from all baskets; return basket size stats and itemset and rule counts.

    `products` maps `product_id` to a name; if omitted, rules are stored without product names.
    """
    itemsets, size_stats = run_concurrently(
        warehouse.spark,
        lambda: mine_frequent_itemsets(lines, thresholds.support),
        compute_basket_size_stats(lines).first,
    )
    rules = generate_rules(itemsets, thresholds)
    if products is not None:
        rules = with_product_names(rules, products)
    rule_count, itemsets_by_size = run_concurrently(
        warehouse.spark, lambda: publish_rules(warehouse, rules), itemsets.count_by_size
    )
    report = {
        **size_stats.asDict(),
        "itemsets_by_size": itemsets_by_size,
        "rules": rule_count,
    }
    log.info("rule refresh: %s", report)
    return report


def publish_rules(
    warehouse: Warehouse,
    rules: DataFrame,
    run_at: datetime | None = None,
    retire_when_empty: bool = False,
) -> int:
    """Atomically deactivate the stored rules and write `rules` as active; return the new rule count.

    An empty rule set usually indicates missing data, so it leaves the store unchanged unless
    `retire_when_empty` is set.
    """
    with warehouse.transaction() as tx:
        first_id = get_next_id(tx.read("association_rules"), "rule_id")
        numbered_rules = with_rounded_measures(
            number_rows(rules, RULE_KEY, "rule_id", first_id)
        )
        rule_count = numbered_rules.count()
        if rule_count or retire_when_empty:
            run_timestamp = (
                F.lit(run_at.isoformat()).cast("timestamp_ntz") if run_at else tx.stamp
            )
            new_rules = numbered_rules.withColumns(
                {"run_at": run_timestamp, "active": F.lit(True)}
            )
            deactivate_rules(tx)
            tx.replace(ACTIVE, association_rules=new_rules)
    return rule_count


def deactivate_rules(warehouse: Warehouse) -> None:
    """Mark the active rules as inactive without rewriting earlier versions."""
    with warehouse.transaction() as tx:
        if tx.writes("association_rules", ACTIVE):
            tx.append(
                association_rules=active_rules(tx).withColumn("active", F.lit(False))
            )
            tx.truncate("association_rules", ACTIVE)


def active_rules(warehouse: Warehouse) -> DataFrame:
    """Read the active (latest) version of the rules."""
    return warehouse.read("association_rules", ACTIVE)


def compute_store_statistics(warehouse: Warehouse) -> DataFrame:
    """Return one row with total and active rule counts and summary measures of the active rules."""
    return warehouse.read("association_rules").selectExpr(
        "count(*) AS total_rules",
        "count_if(active) AS active_rules",
        "date(max(run_at)) AS last_update",
        "avg(double(support)) FILTER (WHERE active) AS avg_support",
        "avg(double(confidence)) FILTER (WHERE active) AS avg_confidence",
        "avg(double(lift)) FILTER (WHERE active) AS avg_lift",
        "max(lift) FILTER (WHERE active) AS max_lift",
        "min(support) FILTER (WHERE active) AS min_support",
    )
