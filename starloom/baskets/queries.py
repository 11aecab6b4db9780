"""Queries on baskets, rules and recommendations."""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.baskets import (
    completion,
    evaluation,
    itemsets,
    pairs,
    recommend,
    rules,
    shops,
    store,
)
from starloom.baskets.rules import DEFAULT_THRESHOLDS, MEASURES, RULE_KEY
from starloom.functions.text import format_id_list
from starloom.functions.vocabulary import ORDER_KEY, PRODUCT_KEY
from starloom.operators.frames import union_all
from starloom.session import materialize, run_concurrently
from starloom.sources import requests
from starloom.sources.landing import Landing
from starloom.sources.staging import LandedStaging
from starloom.star import calendar, products, sales
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

NAME_COLUMNS = ("antecedent_names", "consequent_names")

# Baskets on or after this date are held out for testing.
HOLDOUT_START = date(2025, 7, 1)

# Refresh timestamps used to replay the rule store's history. The last refresh uses all the data.
REFRESH_TIMES = (datetime(2024, 12, 29), datetime(2025, 6, 29), datetime(2026, 2, 1))


def basket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket and product counts, basket size statistics and a mining readiness flag."""
    stats = itemsets.compute_basket_statistics(
        _load_basket_lines(Landing(spark, data_dir))
    )
    size_columns = "min_size", "max_size", "avg_size", "single_baskets"
    return stats.select("basket_count", "product_count", *size_columns, "ready")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets with at least 1% support."""
    frequent = itemsets.mine_frequent_itemsets(
        _load_basket_lines(Landing(spark, data_dir)), DEFAULT_THRESHOLDS.support
    )
    return frequent.with_support().select(
        format_id_list("items").alias("product_ids"),
        "set_size",
        "basket_count",
        "support",
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets from all baskets, collapsing identical ones into weighted rows."""
    frequent = itemsets.mine_weighted_itemsets(
        _load_basket_lines(Landing(spark, data_dir)), DEFAULT_THRESHOLDS.support
    )
    return frequent.with_support().select(
        format_id_list("items").alias("product_ids"),
        "set_size",
        F.col("support").alias("approx_support"),
    )


def pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bought-together rules between single products, including long-tail products."""
    mined_rules = rules.with_measures(
        pairs.mine_pair_rules(_load_basket_lines(Landing(spark, data_dir)))
    )
    return mined_rules.selectExpr(
        "antecedent AS antecedent_id",
        "consequent AS consequent_id",
        "basket_count AS pair_count",
        *MEASURES,
    )


def association_rules_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rule store from all baskets and return the active rules."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store.refresh_rules(warehouse, _load_basket_lines(landing), landing.products())
    return store.active_rules(warehouse).select(*RULE_KEY, *NAME_COLUMNS, *MEASURES)


def rule_version_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule store statistics after three refreshes over a growing sales history."""
    history = Landing(spark, data_dir).table("fact_history")
    warehouse = Warehouse.scratch(spark)
    snapshots = [
        history.filter(F.col("sale_date") < refresh_time.date())
        for refresh_time in REFRESH_TIMES[:-1]
    ]
    mining_jobs = (
        partial(rules.mine_rules, itemsets.basket_lines(df))
        for df in (*snapshots, history)
    )
    for refresh_time, mined_rules in zip(
        REFRESH_TIMES, run_concurrently(spark, *mining_jobs), strict=True
    ):
        store.publish_rules(warehouse, mined_rules, refresh_time)
    return store.compute_store_statistics(warehouse)


def cross_source_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from the sales of all five stores, mapping each product to its canonical SKU."""
    staging = LandedStaging(Landing(spark, data_dir))
    code_map = products.map_products_by_name(
        staging, products.build_unified_products(staging)
    )
    skus = code_map.select(*PRODUCT_KEY, "sku_oficial")
    validated = sales.validate_sales(
        sales.conform(staging), skus, calendar.REPORTING_PERIOD
    )
    lines = validated.filter("reason IS NULL").select(
        F.struct(*ORDER_KEY).alias("basket"), F.col("sku_oficial").alias("item")
    )
    return rules.with_measures(rules.mine_rules(materialize(lines))).selectExpr(
        "antecedent_ids AS antecedent_skus",
        "consequent_ids AS consequent_skus",
        "basket_count",
        *MEASURES,
    )


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rules for each ranking: lift, confidence and support."""
    named_rules = _mine_named_rules(Landing(spark, data_dir))
    rankings = union_all(
        recommend.get_top_rules(named_rules, ranking) for ranking in recommend.RANKINGS
    )
    return rankings.select("ordered_by", "rank_no", *RULE_KEY, *NAME_COLUMNS, *MEASURES)


def rule_threshold_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate rules that are kept and those rejected for low confidence or lift."""
    frequent = itemsets.mine_frequent_itemsets(
        _load_basket_lines(Landing(spark, data_dir)), DEFAULT_THRESHOLDS.support
    )
    return rules.compute_threshold_funnel(frequent)


def products_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue products that trigger a rule and can therefore show recommendations."""
    landing = Landing(spark, data_dir)
    trigger_products = materialize(
        shops.products_with_rules(rules.mine_rules(_load_basket_lines(landing)))
    )
    return (
        landing.products()
        .select("product_id", "name")
        .join(trigger_products, "product_id")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 rules for each catalogue product that triggers at least one rule."""
    landing = Landing(spark, data_dir)
    recommendations = recommend.recommend_for_products(_mine_named_rules(landing))
    return recommendations.join(
        landing.products().select("product_id"), "product_id"
    ).select("product_id", "rank_no", *RULE_KEY, "consequent_names", *MEASURES)


def cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top rules each requested cart triggers that recommend only items not in it."""
    landing = Landing(spark, data_dir)
    carts = requests.carts(landing.table("api_requests"))
    return recommend.for_carts(carts, _mine_named_rules(landing)).select(
        "request_id", "rank_no", *RULE_KEY, "consequent_names", *MEASURES, "score"
    )


def cart_recommendations_contained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top rules whose antecedent is fully contained in each requested cart."""
    landing = Landing(spark, data_dir)
    carts = requests.carts(landing.table("api_requests"))
    return recommend.for_carts_containing(
        carts, materialize(_mine_rounded_rules(landing))
    ).select("request_id", "rank_no", *RULE_KEY, *MEASURES, "score")


def recommendations_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recommendations as JSON for the shop backed by the document store and read them back."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    shops.export_recommendations(
        warehouse, landing.products(), _mine_named_rules(landing)
    )
    return warehouse.read("recommendation_export").selectExpr(
        "product_id",
        "warehouse_id",
        "size(recommendations) AS recommendation_count",
        "transform(recommendations, r -> struct(r.consequent_ids, r.confidence, r.lift)) "
        "AS recommendations",
    )


def sku_round_robin_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign SKUs round-robin so that each shop product shows recommendations."""
    landing = Landing(spark, data_dir)
    mined_rules = rules.mine_rules(_load_basket_lines(landing))
    sku_updates = shops.rotate_skus(
        Warehouse.scratch(spark), landing.products(), mined_rules
    )
    return sku_updates.select(
        "product_id", "source_system", "old_sku", "new_sku", "skipped"
    )


def rule_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from the training baskets and validate each rule on the holdout baskets."""
    history = Landing(spark, data_dir).table("fact_history")
    train_lines, test_lines = evaluation.split_by_date(history, HOLDOUT_START)
    mined_rules = materialize(rules.mine_rules(train_lines))
    return evaluation.validate_rules(
        mined_rules, test_lines, DEFAULT_THRESHOLDS.confidence
    )


def basket_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five predictions for each test basket's held-out item, with a hit flag."""
    history = Landing(spark, data_dir).table("fact_history")
    warehouse = Warehouse.scratch(spark)
    train_lines, test_lines = evaluation.split_by_date(history, HOLDOUT_START)
    _, (holdout_items, carts) = run_concurrently(
        spark,
        lambda: completion.train(warehouse, train_lines),
        lambda: evaluation.hold_out_last_item(test_lines),
    )
    baseline_results = evaluation.with_hit_flag(
        holdout_items, completion.predict_popular(warehouse, carts)
    )
    results, baseline_hit_rate = run_concurrently(
        spark,
        lambda: materialize(
            evaluation.with_hit_flag(
                holdout_items, completion.predict(warehouse, carts)
            )
        ),
        lambda: evaluation.compute_hit_rate(baseline_results),
    )
    log.info(
        "hit rate %s; best sellers alone %s",
        evaluation.compute_hit_rate(results),
        baseline_hit_rate,
    )
    return results.withColumnRenamed("basket", "order_id")


def _load_basket_lines(landing: Landing) -> DataFrame:
    return itemsets.basket_lines(landing.table("fact_history"))


def _mine_rounded_rules(landing: Landing) -> DataFrame:
    return rules.with_rounded_measures(rules.mine_rules(_load_basket_lines(landing)))


def _mine_named_rules(landing: Landing) -> DataFrame:
    return materialize(
        rules.with_product_names(_mine_rounded_rules(landing), landing.products())
    )
