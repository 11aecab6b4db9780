"""Basket statistics and frequent itemset mining.

The input is `lines`, a DataFrame of (`basket`, `item`) rows. Duplicates do not affect the results.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.session import materialize

# Minimum dataset size required for mining.
MIN_BASKETS_FOR_MINING = 100
MIN_PRODUCTS_FOR_MINING = 10

# Number of buckets in the MinHash sketch that estimates the basket count (about 1.6% error).
SKETCH_SLOTS = 4096

# Safety factor applied to the estimated basket count when pruning infrequent items.
PRUNING_MARGIN = 0.9


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets (sorted `items` and `basket_count`) and the total number of `baskets`."""

    sets: DataFrame
    baskets: int

    def with_support(self) -> DataFrame:
        """Return the itemsets with `set_size` and `support` (the fraction of baskets) added."""
        return self.sets.withColumns(
            {
                "set_size": F.size("items"),
                "support": F.col("basket_count") / max(self.baskets, 1),
            }
        )

    def count_by_size(self) -> dict[int, int]:
        """Return the number of itemsets of each size."""
        return dict(sorted(self.sets.groupBy(F.size("items")).count().collect()))


def basket_lines(sales: DataFrame) -> DataFrame:
    """Convert sales to lines with one basket per order, excluding returns and zero quantities."""
    return sales.filter("quantity > 0").selectExpr(
        "order_id AS basket", "product_id AS item"
    )


def compute_basket_size_stats(lines: DataFrame) -> DataFrame:
    """Return one row with total and single-item basket counts and the min, max and mean size."""
    sizes = lines.groupBy("basket").agg(F.count_distinct("item").alias("size"))
    return sizes.selectExpr(
        "count(*) AS basket_count",
        "int(min(size)) AS min_size",
        "int(max(size)) AS max_size",
        "avg(size) AS avg_size",
        "count_if(size = 1) AS single_baskets",
    )


def compute_basket_statistics(lines: DataFrame) -> DataFrame:
    """Return `compute_basket_size_stats` plus the product count and a `ready` flag for mining."""
    product_count = lines.agg(F.count_distinct("item")).scalar()
    is_ready = (F.col("basket_count") >= MIN_BASKETS_FOR_MINING) & (
        F.col("product_count") >= MIN_PRODUCTS_FOR_MINING
    )
    return (
        compute_basket_size_stats(lines)
        .withColumn("product_count", product_count)
        .withColumn("ready", is_ready)
    )


def mine_frequent_itemsets(
    lines: DataFrame, min_support: float, expected: int | None = None
) -> Itemsets:
    """Mine itemsets of any size that meet `min_support`, using an exact threshold comparison.

    Infrequent items are pruned before lines are grouped into baskets. At most about (mean lines per
    basket / `min_support`) items remain, which bounds basket size even for very large orders.
    The pruning threshold is derived from the `expected` basket count (a sketch estimate by
    default), so the lines are shuffled only once. If the threshold turns out to be too high, the
    baskets are rebuilt using the exact count.
    """
    return _mine_pruned_baskets(
        *_build_pruned_baskets(lines, Fraction(str(min_support)), expected)
    )


def mine_itemsets_from_counts(
    lines: DataFrame, item_counts: DataFrame, num_baskets: int, min_support: float
) -> Itemsets:
    """Mine frequent itemsets given a precomputed `basket_count` per item and total basket count.

    The lines are scanned once, and only the lines of frequent items are shuffled.
    """
    min_count = _min_support_count(Fraction(str(min_support)), num_baskets)
    frequent_items = item_counts.filter(F.col("basket_count") >= min_count).select(
        "item"
    )
    grouped = lookup(lines, materialize(frequent_items), "item", "left_semi").groupBy(
        "basket"
    )
    pruned = materialize(
        grouped.agg(F.collect_set("item").alias("items")).select("items")
    )
    return _mine_pruned_baskets(
        pruned, num_baskets, pruned.filter("size(items) > 1").count(), min_count
    )


def mine_weighted_itemsets(lines: DataFrame, min_support: float) -> Itemsets:
    """Mine the same itemsets as `mine_frequent_itemsets` from deduplicated, weighted baskets.

    This is fast when few items are frequent, which makes it useful for tuning thresholds. Most
    baskets are identical after pruning, so duplicates are collapsed into one weighted row. Itemsets
    are then extended one item at a time, using only the distinct baskets that contain them.
    """
    pruned, num_baskets, _, min_count = _build_pruned_baskets(
        lines, Fraction(str(min_support))
    )
    weighted = pruned.groupBy(F.sort_array("items").alias("rest")).agg(
        F.count("*").alias("weight")
    )
    prefixes = weighted.withColumn("items", F.slice("rest", 1, 0))
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = materialize(
            prefixes.selectExpr("*", "posexplode(rest) AS (place, item)")
            .groupBy(
                F.expr("array_append(items, item) AS items"),
                F.expr("slice(rest, place + 2, size(rest)) AS rest"),
            )
            .agg(F.sum("weight").alias("weight"))
        )
        counts = candidates.groupBy("items").agg(F.sum("weight").alias("basket_count"))
        levels.append(materialize(counts.filter(F.col("basket_count") >= min_count)))
        prefixes = candidates.join(levels[-1], "items", "left_semi")
    return Itemsets(union_all(levels), num_baskets)


def _min_support_count(min_support: Fraction, num_baskets: int) -> int:
    return max(math.ceil(min_support * num_baskets), 1)


def _build_pruned_baskets(
    lines: DataFrame, min_support: Fraction, expected: int | None = None
) -> tuple[DataFrame, int, int, int]:
    """Group lines into one row per basket, keeping only potentially frequent `items`.

    Returns the pruned baskets (including empty ones), the total basket count, the number of baskets
    that still have multiple items, and the minimum support count.
    """
    item_counts, estimate = _count_items_and_baskets(lines)
    min_lines = math.floor(
        min_support * (estimate if expected is None else expected) * PRUNING_MARGIN
    )
    while True:
        candidate_items = item_counts.filter(F.col("lines") >= min_lines).selectExpr(
            "item", "item AS common"
        )
        grouped = lookup(lines, materialize(candidate_items), "item").groupBy("basket")
        pruned = materialize(
            grouped.agg(F.collect_set("common").alias("items")).select("items")
        )
        num_baskets, num_multi_item = pruned.selectExpr(
            "count(*)", "count_if(size(items) > 1)"
        ).first()
        if (min_count := _min_support_count(min_support, num_baskets)) >= min_lines:
            return pruned, num_baskets, num_multi_item, min_count
        min_lines = min_count


def _count_items_and_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Count the `lines` per item and estimate the number of distinct baskets in a single scan."""
    slot_expr = f"pmod(xxhash64(basket), {SKETCH_SLOTS})"
    hash_expr = "xxhash64(basket) / pow(2, 64) + 0.5"
    counts = materialize(
        lines.selectExpr(
            f"stack(2, item, -1L, 0D, NULL, {slot_expr}, {hash_expr}) AS (item, slot, hash)"
        )
        .groupBy("item", "slot")
        .agg(F.count("*").alias("lines"), F.min("hash").alias("least"))
    )
    filled_slots, min_hash_sum = (
        counts.filter("slot >= 0").agg(F.count("*"), F.sum("least")).first()
    )
    estimate = (
        SKETCH_SLOTS
        * filled_slots
        / ((min_hash_sum or 0) + SKETCH_SLOTS - filled_slots)
    )
    return counts.filter("slot < 0"), round(estimate)


def _mine_pruned_baskets(
    pruned: DataFrame, num_baskets: int, num_multi_item: int, min_count: int
) -> Itemsets:
    itemsets = (
        pruned.selectExpr("explode(items) AS item").groupBy(F.array("item")).count()
    )
    if num_multi_item >= min_count:
        itemsets = itemsets.union(
            _mine_multi_item_sets(pruned, num_multi_item, min_count)
        )
    frequent = itemsets.toDF("items", "basket_count").filter(
        F.col("basket_count") >= min_count
    )
    return Itemsets(materialize(frequent), num_baskets)


def _mine_multi_item_sets(
    baskets: DataFrame, num_multi_item: int, min_count: int
) -> DataFrame:
    """Run FP-Growth on the multi-item baskets to find frequent itemsets of two or more items."""
    fp_growth = FPGrowth(
        # Subtract 0.5 so floating-point error cannot drop an itemset exactly at the threshold.
        minSupport=(min_count - 0.5) / num_multi_item,
        numPartitions=len(baskets.inputFiles()),
    )
    itemsets = fp_growth.fit(baskets.filter("size(items) > 1")).freqItemsets
    return itemsets.filter("size(items) > 1").select(F.sort_array("items"), "freq")
