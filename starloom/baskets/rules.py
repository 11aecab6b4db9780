"""Association rules between itemsets of any size."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.baskets.itemsets import Itemsets, mine_frequent_itemsets
from starloom.functions.money import divide_rounded
from starloom.functions.text import ColumnOrName, as_column, format_id_list
from starloom.operators.joins import lookup

MEASURE_TYPE = "decimal(10,6)"
MEASURES = ("support", "confidence", "lift")
RULE_KEY = ("antecedent_ids", "consequent_ids")
RULE_SIDES = ("antecedent", "consequent")

MAX_NAMES_LENGTH = 1000


@dataclass(frozen=True)
class Thresholds:
    """Minimum support, confidence and lift required to keep a rule."""

    support: float = 0.01
    confidence: float = 0.3
    lift: float = 1.0

    def __post_init__(self):
        # Lift can reach 1 / support, and MEASURE_TYPE allows only four integer digits.
        if not 0.0001 < self.support <= 1:
            raise ValueError(
                "support must be above 0.0001 and at most 1; pair rules go lower"
            )
        if not 0 <= self.confidence <= 1 or self.lift < 0:
            raise ValueError(
                "confidence must lie between 0 and 1, and lift cannot be negative"
            )


DEFAULT_THRESHOLDS = Thresholds()


def mine_rules(
    lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine association rules from basket lines. See `generate_rules`."""
    return generate_rules(mine_frequent_itemsets(lines, thresholds.support), thresholds)


def generate_rules(
    itemsets: Itemsets, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Generate all `antecedent` -> `consequent` rules from the itemsets that meet the thresholds.

    Spark's built-in rule generation only supports single-item consequents. Confidence cannot
    increase as a consequent grows, so multi-item consequents are built only from items that pass
    the threshold individually. Both sides of a rule are themselves frequent, so their counts come
    from joins with the itemsets. The output contains raw counts rather than ratios.
    """
    meets_confidence = ratio_at_least(
        *_measure_ratios()["confidence"], thresholds.confidence
    )
    candidates = (
        itemsets.sets.filter("size(items) > 1")
        .selectExpr("*", "explode(items) AS item")
        .selectExpr("*", "array_remove(items, item) AS antecedent")
        .join(itemsets.sets.toDF("antecedent", "antecedent_count"), "antecedent")
        .filter(meets_confidence)
        .groupBy("items", "basket_count")
        .agg(F.sort_array(F.collect_list("item")).alias("passing"))
        .selectExpr(
            "*", "explode(sequence(1L, shiftleft(1L, size(passing)) - 1)) AS mask"
        )
        .selectExpr(
            "*",
            "filter(passing, (item, place) -> getbit(mask, place) = 1) AS consequent",
        )
        .selectExpr(
            "array_except(items, consequent) AS antecedent",
            "consequent",
            "basket_count",
            f"{itemsets.baskets}L AS baskets",
        )
    )
    for side in RULE_SIDES:
        candidates = lookup(
            candidates, itemsets.sets.toDF(side, f"{side}_count"), side, "inner"
        )
    rules = candidates.filter(meets_thresholds(thresholds.confidence, thresholds.lift))
    return rules.withColumns(
        {f"{side}_ids": format_id_list(side) for side in RULE_SIDES}
    )


def compute_threshold_funnel(
    itemsets: Itemsets, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize candidate rule counts and confidence by filter outcome, for threshold tuning."""
    candidates = generate_rules(
        itemsets, Thresholds(thresholds.support, confidence=0, lift=0)
    )
    outcome = (
        F.when(~meets_thresholds(thresholds.confidence, lift=0), "low_confidence")
        .when(~meets_thresholds(confidence=0, lift=thresholds.lift), "low_lift")
        .otherwise("kept")
    )
    return (
        with_measures(candidates)
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("rule_count"),
            F.min("confidence").alias("min_confidence"),
            F.avg("confidence").alias("avg_confidence"),
            F.max("confidence").alias("max_confidence"),
        )
    )


def meets_thresholds(confidence: float, lift: float) -> Column:
    """Build a predicate that checks a rule's minimum confidence and lift using exact arithmetic."""
    ratios = _measure_ratios()
    return ratio_at_least(*ratios["confidence"], confidence) & ratio_at_least(
        *ratios["lift"], lift
    )


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check `numerator / denominator >= threshold` exactly, avoiding floating-point error."""
    ratio = Fraction(str(threshold))
    return numerator * ratio.denominator >= denominator * ratio.numerator


def with_measures(rules: DataFrame) -> DataFrame:
    """Add support, confidence and lift as doubles."""
    ratios = _measure_ratios().items()
    return rules.withColumns(
        {
            name: num.cast("double") / denom.cast("double")
            for name, (num, denom) in ratios
        }
    )


def with_rounded_measures(rules: DataFrame) -> DataFrame:
    """Add support, confidence and lift rounded to six decimal places for storage and ranking."""
    ratios = _measure_ratios().items()
    return rules.withColumns(
        {
            name: divide_rounded(num, denom, scale=6).cast(MEASURE_TYPE)
            for name, (num, denom) in ratios
        }
    )


def with_product_names(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Add antecedent and consequent product names in ID order, using the ID for missing names."""
    rule_items = rules.withColumn("product_id", F.explode(F.concat(*RULE_SIDES)))
    named_items = lookup(
        rule_items, products.select("product_id", "name"), "product_id"
    )
    product_expr = (
        "struct(product_id, coalesce(name, concat('ID:', product_id)) AS name)"
    )
    name_list_exprs = (
        f"sort_array(collect_list({product_expr}) FILTER (WHERE array_contains({side}, product_id))).name"
        for side in RULE_SIDES
    )
    return named_items.groupBy(*rules.columns).agg(
        *(
            F.expr(
                f"left(array_join({names}, ', '), {MAX_NAMES_LENGTH}) AS {side}_names"
            )
            for side, names in zip(RULE_SIDES, name_list_exprs, strict=True)
        )
    )


def _measure_ratios() -> dict[str, tuple[Column, Column]]:
    joint_count, antecedent_count, consequent_count, num_baskets = map(
        _to_wide_decimal,
        ("basket_count", "antecedent_count", "consequent_count", "baskets"),
    )
    return {
        "support": (joint_count, num_baskets),
        "confidence": (joint_count, antecedent_count),
        "lift": (joint_count * num_baskets, antecedent_count * consequent_count),
    }


def _to_wide_decimal(count: ColumnOrName) -> Column:
    """Cast a count to decimal, because the product of two counts can overflow a long."""
    return as_column(count).cast("decimal(18,0)")
