"""Product and cart recommendations from association rules with rounded measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.baskets.rules import RULE_KEY, RULE_SIDES
from starloom.errors import DataError
from starloom.operators.joins import lookup, semi_join
from starloom.operators.ranking import top_n_per_key, top_n_rows
from starloom.session import materialize

DEFAULT_NUM_RECOMMENDATIONS = 10
DEFAULT_TOP_RULES = 20

# Sort columns for each ranking, all in descending order.
RANKINGS = {
    "Lift": ("lift", "confidence"),
    "Confidence": ("confidence", "lift"),
    "Support": ("support", "lift"),
}
DEFAULT_RANKING = "Lift"


def rule_sort_order(*measures: str) -> list[Column]:
    """Build a descending sort order on `measures`, breaking ties by the rule key."""
    return [*map(F.desc, measures), *map(F.asc, RULE_KEY)]


def get_top_rules(
    rules: DataFrame, ordered_by: str = DEFAULT_RANKING, limit: int = DEFAULT_TOP_RULES
) -> DataFrame:
    """Return the top rules for a ranking. Unknown rankings fall back to 'Lift'."""
    ranking = ordered_by if ordered_by in RANKINGS else DEFAULT_RANKING
    top_rules = top_n_rows(rules, rule_sort_order(*RANKINGS[ranking]), limit)
    return top_rules.withColumn("ordered_by", F.lit(ranking))


def recommend_for_products(
    rules: DataFrame, limit: int = DEFAULT_NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top rules by lift, with `rank_no`, for each `product_id` in any antecedent."""
    product_rules = rules.withColumn("product_id", F.explode("antecedent"))
    return top_n_per_key(
        product_rules, "product_id", rule_sort_order("lift", "confidence"), limit
    )


def recommend_for_product(
    rules: DataFrame,
    products: DataFrame,
    product_id: int,
    limit: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return a product's top rules, if any. Raises `DataError` if the product does not exist."""
    if products.filter(F.col("product_id") == product_id).isEmpty():
        raise DataError(f"product {product_id} does not exist")
    product_rules = rules.filter(
        F.array_contains("antecedent", F.lit(product_id).cast("bigint"))
    )
    return top_n_rows(product_rules, rule_sort_order("lift", "confidence"), limit)


def for_carts(carts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each cart's `top_n` rules by score.

    A rule matches if the cart contains at least one antecedent item and no consequent items.
    """
    return _rank_cart_rules(
        carts, rules, whole_antecedent=False, order=rule_sort_order("score", "lift")
    )


def for_carts_containing(carts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each cart's `top_n` rules by lift, requiring the full antecedent to be in the cart."""
    return _rank_cart_rules(
        carts, rules, whole_antecedent=True, order=rule_sort_order("lift", "confidence")
    )


def compute_basket_signatures(
    lines: DataFrame, basket_key: Sequence[str], rules: DataFrame
) -> DataFrame:
    """Compute each basket's signature (`shape`): its sorted items that appear in any rule.

    Signature length is bounded by the number of frequent items, and many baskets share a signature,
    so rules are matched once per signature. Baskets with none of these items are dropped.
    """
    rule_items = rules.select(F.explode(F.concat(*RULE_SIDES)).alias("item"))
    matched_lines = semi_join(lines, rule_items, "item")
    return matched_lines.groupBy(*basket_key).agg(
        F.sort_array(F.collect_set("item")).alias("shape")
    )


def match_rules(
    signatures: DataFrame, rules: DataFrame, whole_antecedent: bool
) -> DataFrame:
    """Join signatures to rules whose antecedent they overlap, or contain if `whole_antecedent`.

    The join key is the item. Only the first shared item is kept, to avoid duplicate matches.
    """
    if whole_antecedent:
        rule_index = rules.withColumn("item", F.col("antecedent")[0])
        is_match = F.size(F.array_except("antecedent", "shape")) == 0
    else:
        rule_index = rules.withColumn("item", F.explode("antecedent"))
        is_match = F.col("item") == F.array_min(
            F.array_intersect("antecedent", "shape")
        )
    probes = signatures.withColumn("item", F.explode("shape"))
    return lookup(probes, rule_index, "item", "inner").filter(is_match).drop("item")


def _rank_cart_rules(
    carts: DataFrame, rules: DataFrame, whole_antecedent: bool, order: Sequence[Column]
) -> DataFrame:
    lines = carts.select("request_id", "top_n", F.explode("cart").alias("item"))
    requests = materialize(
        compute_basket_signatures(lines, ["request_id", "top_n"], rules)
    )
    signatures = requests.groupBy("shape").agg(F.max("top_n").alias("longest_list"))
    scored_rules = rules.withColumn("score", F.col("lift") * F.col("confidence"))
    matches = match_rules(signatures, scored_rules, whole_antecedent)
    if not whole_antecedent:
        matches = matches.filter(~F.arrays_overlap("shape", "consequent"))
    rank = F.row_number().over(Window.partitionBy("shape").orderBy(*order))
    ranked_rules = matches.withColumn("rank_no", rank).filter("rank_no <= longest_list")
    recommendations = lookup(requests, ranked_rules, "shape", "inner").filter(
        "rank_no <= top_n"
    )
    return recommendations.drop("shape", "longest_list", "top_n")
