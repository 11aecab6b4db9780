"""Mine bought-together pairs across the whole catalogue without self-joining the largest baskets.

A consequent must co-occur with its antecedent in at least t baskets, so it is still found if fewer
than t of the antecedent's baskets are deferred. For each item, the largest baskets are deferred and
candidate pairs are generated from the rest. Only those candidates are then looked up in the
deferred baskets. Counts are exact, and the cost of a very large order is roughly linear in its size
rather than quadratic.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.baskets.rules import meets_thresholds
from starloom.operators.joins import blocked_join, lookup
from starloom.operators.ranking import row_number_per_key
from starloom.session import materialize, run_concurrently

# Baskets up to this size are cheaper to expand into pairs than to defer.
MAX_SMALL_BASKET_SIZE = 32

PAIR_KEY = ("antecedent", "consequent")


def mine_pair_rules(
    lines: DataFrame,
    min_pair_count: int = 5,
    min_confidence: float = 0.3,
    min_lift: float = 1.0,
    small_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Mine item-to-item rules with the count columns of `generate_rules` but no minimum support."""
    spark = lines.sparkSession
    lines = materialize(lines.distinct())
    basket_sizes, eligible_items = run_concurrently(
        spark,
        lambda: materialize(lines.groupBy("basket").agg(F.count("*").alias("size"))),
        lambda: materialize(
            _find_eligible_items(lines, min_pair_count, min_confidence)
        ),
    )
    num_baskets = basket_sizes.count()
    eligible_lines = lookup(lines, eligible_items, "item", "inner")
    eligible_lines = materialize(
        lookup(eligible_lines, basket_sizes.filter("size > 1"), "basket", "inner")
    )

    large_lines = row_number_per_key(
        eligible_lines.filter(F.col("size") > small_basket),
        "item",
        [F.desc("size"), "basket"],
        "place",
    )
    # Deferring at most t / 2 baskets keeps the candidate set small for best sellers.
    is_deferred = F.col("place") <= F.greatest(
        F.lit(min_pair_count - 1), F.floor(F.col("needed") / 2)
    )
    pairs = _count_small_basket_pairs(
        eligible_lines.filter(F.col("size") <= small_basket)
    ).unionByName(
        _count_large_basket_pairs(
            large_lines.filter(~is_deferred),
            eligible_lines.filter(F.col("size") > small_basket),
        )
    )
    pair_counts = _add_deferred_basket_counts(
        pairs.groupBy(*PAIR_KEY).agg(F.count("*").alias("basket_count")),
        large_lines.filter(is_deferred).selectExpr("basket", "item AS antecedent"),
        eligible_lines.filter(F.col("size") > small_basket).selectExpr(
            "basket", "item AS consequent"
        ),
        eligible_items.selectExpr("item AS antecedent", "needed"),
    )
    for side in PAIR_KEY:
        item_counts = eligible_items.selectExpr(
            f"item AS {side}", f"item_count AS {side}_count"
        )
        pair_counts = lookup(pair_counts, item_counts, side, "inner")
    return pair_counts.withColumn("baskets", F.lit(num_baskets).cast("bigint")).filter(
        (F.col("basket_count") >= min_pair_count)
        & meets_thresholds(min_confidence, min_lift)
    )


def _find_eligible_items(
    lines: DataFrame, min_pair_count: int, min_confidence: float
) -> DataFrame:
    """Return items frequent enough to form a rule, with their minimum pair count as `needed`."""
    numerator, denominator = Fraction(str(min_confidence)).as_integer_ratio()
    ceil_expr = f"(item_count * {numerator} + {denominator - 1}) div {denominator}"
    return (
        lines.groupBy("item")
        .agg(F.count("*").alias("item_count"))
        .filter(F.col("item_count") >= min_pair_count)
        .selectExpr("*", f"greatest({min_pair_count}, {ceil_expr}) AS needed")
    )


def _count_small_basket_pairs(lines: DataFrame) -> DataFrame:
    """Generate item pairs from small baskets, skipping consequents too rare to reach `needed`."""
    baskets = lines.groupBy("basket").agg(
        F.collect_list(F.struct("item", "item_count", "needed")).alias("members")
    )
    return (
        baskets.selectExpr("explode(members) AS a", "members")
        .selectExpr("a", "explode(members) AS b")
        .filter("a.item <> b.item AND b.item_count >= a.needed")
        .selectExpr("a.item AS antecedent", "b.item AS consequent")
    )


def _count_large_basket_pairs(
    probe_lines: DataFrame, large_lines: DataFrame
) -> DataFrame:
    """Generate item pairs from non-deferred large baskets, using a blocked join to avoid skew."""
    pairs = blocked_join(
        probe_lines.selectExpr("basket", "item AS antecedent", "needed"),
        large_lines.selectExpr("basket", "item AS consequent", "item_count"),
        "basket",
    )
    return pairs.filter("antecedent <> consequent AND item_count >= needed").select(
        *PAIR_KEY
    )


def _add_deferred_basket_counts(
    partial_counts: DataFrame,
    deferred_lines: DataFrame,
    large_lines: DataFrame,
    min_counts: DataFrame,
) -> DataFrame:
    """Add co-occurrences from deferred baskets to each pair that can still reach its threshold."""
    deferred_counts = deferred_lines.groupBy("antecedent").agg(
        F.count("*").alias("spare")
    )
    min_counts = min_counts.join(deferred_counts, "antecedent", "left").selectExpr(
        "antecedent", "needed - coalesce(spare, 0) AS needed"
    )
    candidates = materialize(
        lookup(partial_counts, min_counts, "antecedent", "inner")
        .filter("basket_count >= needed")
        .drop("needed")
    )
    probes = lookup(deferred_lines, candidates.select(*PAIR_KEY), "antecedent", "inner")
    matches = lookup(probes, large_lines, ["basket", "consequent"], "left_semi")
    combined = candidates.unionByName(
        matches.selectExpr(*PAIR_KEY, "1L AS basket_count")
    )
    return combined.groupBy(*PAIR_KEY).agg(F.sum("basket_count").alias("basket_count"))
