"""Time-based holdout evaluation for association rules and basket completion."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.baskets.recommend import compute_basket_signatures, match_rules
from starloom.baskets.rules import RULE_KEY, ratio_at_least
from starloom.functions.text import or_default
from starloom.operators.joins import lookup
from starloom.session import materialize


def split_by_date(sales: DataFrame, holdout_start: date) -> tuple[DataFrame, DataFrame]:
    """Split sales into training and test basket lines, keeping `sale_id`.

    Each basket is assigned to one split by its earliest sale date. Baskets with no dates go to the
    training set.
    """
    lines = sales.filter("quantity > 0").selectExpr(
        "order_id AS basket", "product_id AS item", "sale_id", "sale_date"
    )
    is_holdout = or_default(F.min("sale_date") >= holdout_start, False)
    basket_splits = lines.groupBy("basket").agg(is_holdout.alias("held_out"))
    flagged = materialize(lookup(lines.drop("sale_date"), basket_splits, "basket"))
    return flagged.filter("NOT held_out").drop("held_out"), flagged.filter(
        "held_out"
    ).drop("held_out")


def validate_rules(
    rules: DataFrame, test_lines: DataFrame, min_confidence: float
) -> DataFrame:
    """Compute each rule's confidence on the test baskets and check it against `min_confidence`."""
    signature_counts = (
        compute_basket_signatures(test_lines, ["basket"], rules)
        .groupBy("shape")
        .count()
    )
    is_hit = F.size(F.array_except("consequent", "shape")) == 0
    test_counts = (
        match_rules(signature_counts, rules, whole_antecedent=True)
        .groupBy(*RULE_KEY)
        .agg(
            F.sum("count").alias("test_triggers"),
            F.sum(F.when(is_hit, F.col("count"))).alias("test_hits"),
        )
    )
    evaluated = rules.join(test_counts, list(RULE_KEY), "left").fillna(
        0, ["test_triggers", "test_hits"]
    )
    triggers = F.col("test_triggers")
    hits = F.col("test_hits")
    return evaluated.select(
        *RULE_KEY,
        (F.col("basket_count") / F.col("antecedent_count")).alias("train_confidence"),
        triggers,
        hits,
        F.try_divide(hits, triggers).alias("test_confidence"),
        ((triggers > 0) & ratio_at_least(hits, triggers, min_confidence)).alias(
            "holds"
        ),
    )


def hold_out_last_item(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hold out the last item sold from each basket with at least two distinct items.

    Returns the held-out item (`hidden_id`) per basket and the remaining distinct cart lines.
    """
    holdout_items = materialize(
        lines.groupBy("basket")
        .agg(
            F.max_by("item", "sale_id").alias("hidden_id"),
            F.expr("min(item) < max(item) AS ok"),
        )
        .filter("ok")
        .drop("ok")
    )
    carts = lookup(lines, holdout_items, "basket", "inner").filter("item <> hidden_id")
    return holdout_items, materialize(carts.select("basket", "item").distinct())


def with_hit_flag(holdout_items: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Add `recommended_ids` (empty if none) and a `hit` flag for each basket's held-out item."""
    return (
        holdout_items.join(recommendations, "basket", "left")
        .withColumn("recommended_ids", F.coalesce("recommended_ids", F.array()))
        .withColumn("hit", F.array_contains("recommended_ids", F.col("hidden_id")))
    )


def compute_hit_rate(results: DataFrame) -> float | None:
    """Return the hit rate for the output of `with_hit_flag`, or None if there are no baskets."""
    return results.agg(F.avg(F.col("hit").cast("int"))).first()[0]
