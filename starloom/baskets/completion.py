"""Basket completion model that predicts the products most likely to be missing from a cart.

Candidates are scored by summing the smoothed confidence of the pair rules triggered by the items
in the cart. Best sellers are used as a fallback when there are too few candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.baskets.pairs import mine_pair_rules
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.operators.ranking import number_rows, top_n_per_key
from starloom.session import run_concurrently
from starloom.storage.warehouse import Warehouse

DEFAULT_NUM_RECOMMENDATIONS = 5

# Minimum co-occurrence count and confidence for a pair rule to be included in the model.
MIN_PAIR_COUNT = 3
MIN_CONFIDENCE = 0.1

# Pseudo-count added to the confidence denominator to down-weight rules from rarely sold items.
SMOOTHING = 5

# Weights are fixed-point integers, so their sum does not depend on aggregation order.
VOTE_SCALE = 1_000_000


def train(warehouse: Warehouse, lines: DataFrame) -> None:
    """Compute pair weights and popularity ranks from basket lines and replace the stored model."""
    lines = lines.select("basket", "item")
    item_counts = lines.groupBy("item").agg(
        F.count_distinct("basket").alias("basket_count")
    )
    pair_rules, popularity = run_concurrently(
        warehouse.spark,
        lambda: mine_pair_rules(lines, MIN_PAIR_COUNT, MIN_CONFIDENCE, min_lift=0),
        lambda: number_rows(
            item_counts, [F.desc("basket_count"), "item"], "popularity_rank"
        ),
    )
    pair_weights = pair_rules.selectExpr(
        "antecedent AS item",
        "consequent AS partner",
        f"basket_count * {VOTE_SCALE} div (antecedent_count + {SMOOTHING}) AS weight",
    )
    with warehouse.transaction() as tx:
        tx.replace(completion_partners=pair_weights, completion_popularity=popularity)


def predict(
    warehouse: Warehouse, carts: DataFrame, top_n: int = DEFAULT_NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the stored model's ranked `recommended_ids` for each cart.

    `carts` must contain distinct lines. Items already in the cart are never recommended.
    """
    candidates = lookup(carts, warehouse.read("completion_partners"), "item", "inner")
    candidates = candidates.selectExpr("basket", "partner AS item", "weight")
    return _select_top_candidates(
        carts,
        union_all([candidates, _best_seller_candidates(warehouse, carts, top_n)]),
        top_n,
    )


def predict_popular(
    warehouse: Warehouse, carts: DataFrame, top_n: int = DEFAULT_NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the popularity baseline: the top best sellers not already in each cart."""
    return _select_top_candidates(
        carts, _best_seller_candidates(warehouse, carts, top_n), top_n
    )


def _best_seller_candidates(
    warehouse: Warehouse, carts: DataFrame, top_n: int
) -> DataFrame:
    """Generate enough best sellers per cart to leave `top_n` after excluding the cart's own items.

    Each run of popularity ranks missing from a cart starts at rank 1 or right after a rank in the
    cart. Each line can therefore generate its candidate ranks independently, which avoids
    collecting the lines of a very large cart into a single task.
    """
    popularity = warehouse.read("completion_popularity")
    cart_sizes = carts.groupBy("basket").count()
    cart_ranks = lookup(
        lookup(carts, popularity, "item", "inner"), cart_sizes, "basket", "inner"
    )
    top_ranks = cart_ranks.filter(f"popularity_rank < count + {top_n}").select(
        "basket", "popularity_rank"
    )
    start_ranks = top_ranks.union(cart_sizes.selectExpr("basket", "0L"))
    next_ranks_expr = f"sequence(popularity_rank + 1, popularity_rank + {top_n})"
    candidate_ranks = start_ranks.selectExpr(
        "basket", f"explode({next_ranks_expr}) AS popularity_rank"
    )
    best_sellers = lookup(candidate_ranks, popularity, "popularity_rank", "inner")
    return best_sellers.selectExpr("basket", "item", "popularity_rank", "0L AS weight")


def _select_top_candidates(
    carts: DataFrame, candidates: DataFrame, top_n: int
) -> DataFrame:
    scored = (
        union_all([candidates, carts.withColumn("in_cart", F.lit(True))])
        .groupBy("basket", "item")
        .agg(
            F.sum("weight").alias("score"),
            F.min("popularity_rank").alias("popularity_rank"),
            F.max("in_cart").alias("in_cart"),
        )
        .filter("in_cart IS NULL")
    )
    sort_order = [F.desc("score"), F.asc_nulls_last("popularity_rank"), "item"]
    ranked_items = F.sort_array(F.collect_list(F.struct("rank_no", "item")))
    top_candidates = top_n_per_key(scored, "basket", sort_order, top_n)
    return top_candidates.groupBy("basket").agg(
        ranked_items["item"].alias("recommended_ids")
    )
