"""Tests for itemset and rule mining, the rule store and the basket completion model."""

import json
import random
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from starloom.baskets import (
    completion,
    itemsets,
    pairs,
    queries,
    recommend,
    rules,
    shops,
    store,
)
from starloom.errors import DataError
from tests.support import write_landing_file, create_df, collect_tuples


def create_basket_lines(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "basket bigint, item bigint", rows)


def generate_baskets(count: int, seed: int) -> list[list[int]]:
    """Generate baskets from a popular item, one of 30 bundles and noise. Items may repeat."""
    rng, baskets = random.Random(seed), []
    for _ in range(count):
        bundle_start = 10 + 3 * rng.randrange(30)
        items = [1] * (rng.random() < 0.4) + rng.choices(
            range(2, 300), k=rng.randint(0, 2)
        )
        items += [
            item for item in range(bundle_start, bundle_start + 3) if rng.random() < 0.8
        ] or [2]
        baskets.append(rng.sample(items, len(items)))
    return baskets


def count_subsets(baskets: list[list[int]]) -> Counter:
    deduplicated_baskets = [sorted(set(items)) for items in baskets]
    return Counter(
        subset
        for items in deduplicated_baskets
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    )


def write_baskets(landing_dir, baskets: list[list[int]], holdout_start: int) -> str:
    lines = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    sales = [
        {
            "sale_id": sale_id,
            "order_id": basket_id,
            "product_id": item,
            "quantity": 1,
            "sale_date": date(2025, 7, 1) if basket_id >= holdout_start else None,
        }
        for sale_id, (basket_id, item) in enumerate(lines)
    ]
    returned_sale = {
        "sale_id": len(lines),
        "order_id": holdout_start,
        "product_id": 1,
        "quantity": -1,
    }
    write_landing_file(landing_dir, "fact_history", [*sales, returned_sale])
    return str(landing_dir)


def test_mined_rules_match_brute_force(spark, like_a_cluster):
    baskets = generate_baskets(400, seed=1)
    counts = {
        items: n
        for items, n in count_subsets(baskets).items()
        if n * 100 >= len(baskets)
    }
    expected = [
        (list(antecedent), list(consequent), joint_count)
        for items, joint_count in counts.items()
        for size in range(1, len(items))
        for antecedent in combinations(items, size)
        for consequent in [tuple(item for item in items if item not in antecedent)]
        if Fraction(joint_count, counts[antecedent]) >= Fraction(3, 10)
        and joint_count * len(baskets) >= counts[antecedent] * counts[consequent]
    ]
    assert any(len(consequent) > 1 for _, consequent, _ in expected)
    assert min(joint_count for *_, joint_count in expected) * 100 == len(baskets)
    rules_df = rules.mine_rules(create_basket_lines(spark, baskets))
    assert collect_tuples(
        rules_df, "antecedent", "consequent", "basket_count"
    ) == sorted(expected)


def test_overestimated_basket_count_does_not_drop_itemsets(spark):
    lines_df = create_basket_lines(spark, [[1, 2], [1, 2], [1], [3]])
    result = itemsets.mine_frequent_itemsets(lines_df, 0.5, expected=1000)
    assert (result.baskets, collect_tuples(result.sets)) == (
        4,
        [([1], 3), ([1, 2], 2), ([2], 2)],
    )


@pytest.mark.parametrize(
    "baskets", [[], [[1], [1, 1], [2]]], ids=["none", "single items"]
)
def test_baskets_without_pairs_produce_no_rules(spark, baskets):
    assert collect_tuples(rules.mine_rules(create_basket_lines(spark, baskets))) == []


def test_pair_rule_counts_include_large_baskets(spark, like_a_cluster):
    rng = random.Random(2)
    baskets = generate_baskets(300, seed=2) + [list(range(1, 300))] * 2
    baskets += [rng.sample(range(1, 60), rng.randint(5, 30)) for _ in range(25)]
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in permutations(set(items), 2)
    )
    expected = [
        (a, b, count)
        for (a, b), count in pair_counts.items()
        if count >= 5
        and count * 10 >= item_counts[a] * 3
        and count * len(baskets) >= item_counts[a] * item_counts[b]
    ]
    rules_df = pairs.mine_pair_rules(
        create_basket_lines(spark, baskets), small_basket=4
    )
    assert collect_tuples(
        rules_df, "antecedent", "consequent", "basket_count"
    ) == sorted(expected)


def test_approx_itemset_support_is_within_tolerance(spark, tmp_path):
    baskets = generate_baskets(1000, seed=3)
    exact_support = {
        ",".join(map(str, items)): n / 1000
        for items, n in count_subsets(baskets).items()
    }
    itemsets_df = queries.approx_frequent_itemsets(
        spark, write_baskets(tmp_path, baskets, 0)
    )
    approx_support = dict(collect_tuples(itemsets_df, "product_ids", "approx_support"))
    assert {
        items for items, support in exact_support.items() if support >= 0.012
    } <= set(approx_support)
    for items, support in approx_support.items():
        assert (
            exact_support[items] >= 0.008
            and abs(support - exact_support[items]) <= 0.002
        )


def test_weighted_itemset_counts_are_exact(spark):
    baskets = generate_baskets(12_000, seed=4)
    expected = [
        (list(items), n) for items, n in count_subsets(baskets).items() if n >= 60
    ]
    result = itemsets.mine_weighted_itemsets(create_basket_lines(spark, baskets), 0.005)
    assert (result.baskets, collect_tuples(result.sets)) == (
        len(baskets),
        sorted(expected),
    )


def test_threshold_funnel_includes_low_confidence_candidates(spark):
    lines_df = create_basket_lines(spark, [[1, 2], [1, 3], [3]] + [[1]] * 197)
    funnel_df = rules.compute_threshold_funnel(
        itemsets.mine_frequent_itemsets(lines_df, 0.005), rules.Thresholds(0.005)
    )
    assert collect_tuples(funnel_df, "outcome", "rule_count", "min_confidence") == [
        ("kept", 1, 1.0),
        ("low_confidence", 2, 1 / 199),
        ("low_lift", 1, 0.5),
    ]


def test_completion_model_beats_popularity_baseline_on_holdout(spark, tmp_path):
    train_baskets = generate_baskets(1500, seed=5)
    test_baskets = [*generate_baskets(700, seed=6), [777, 1], [5, 5]]
    item_counts = Counter(item for items in train_baskets for item in set(items))
    best_sellers = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    landing_dir = write_baskets(
        tmp_path, train_baskets + test_baskets, len(train_baskets)
    )
    predictions = queries.basket_completion_model(spark, landing_dir).collect()
    results = {row.order_id: row for row in predictions}
    eval_baskets = {
        n: items
        for n, items in enumerate(test_baskets, len(train_baskets))
        if len(set(items)) > 1
    }
    assert results.keys() == eval_baskets.keys()
    baseline_hits, recommendations_by_cart = 0, {}
    for basket_id, items in eval_baskets.items():
        row, cart = results[basket_id], frozenset(items) - {items[-1]}
        assert row.hidden_id == items[-1] and row.hit == (
            items[-1] in row.recommended_ids
        )
        assert (
            len(row.recommended_ids)
            == len(set(row.recommended_ids) & set(item_counts) - cart)
            == 5
        )
        assert (
            recommendations_by_cart.setdefault(cart, row.recommended_ids)
            == row.recommended_ids
        )
        baseline_hits += (
            items[-1] in [item for item in best_sellers if item not in cart][:5]
        )
    assert sum(row.hit for row in results.values()) >= 2 * baseline_hits


def test_predict_popular_excludes_cart_items(spark, warehouse):
    completion.train(
        warehouse, create_basket_lines(spark, [list(range(1, n)) for n in range(2, 22)])
    )
    carts = [[99], [1, 3, 20], [*range(1, 9), *range(10, 17)], list(range(2, 20))]
    expected = [
        [item for item in range(1, 21) if item not in cart][:5] for cart in carts
    ]
    predictions_df = completion.predict_popular(
        warehouse, create_basket_lines(spark, carts)
    )
    assert collect_tuples(predictions_df) == list(enumerate(expected))


def test_refresh_deactivates_old_rules_only_when_new_rules_are_mined(spark, warehouse):
    summary = store.refresh_rules(
        warehouse, create_basket_lines(spark, [[1, 2], [1, 2, 2], [3]])
    )
    assert (summary["max_size"], summary["itemsets_by_size"], summary["rules"]) == (
        2,
        {1: 3, 2: 1},
        2,
    )
    store.refresh_rules(warehouse, create_basket_lines(spark, [[4, 5]]))
    assert (
        store.refresh_rules(warehouse, create_basket_lines(spark, [[6]]))["rules"] == 0
    )
    assert collect_tuples(
        warehouse.read("association_rules"), "rule_id", "antecedent_ids", "active"
    ) == [
        (1, "1", False),
        (2, "2", False),
        (3, "4", True),
        (4, "5", True),
    ]


def test_stored_rules_can_be_queried_and_exported(spark, warehouse):
    products_df = create_df(
        spark,
        "product_id bigint, name string, source_system string, sku string",
        [
            (5, "Taza", "MongoDB", "SKU-5"),
            (57, None, "MySQL", None),
            (8, "Sal", "MongoDB", None),
        ],
    )
    store.refresh_rules(
        warehouse,
        create_basket_lines(spark, [[5, 57], [5, 57], [57], [8]]),
        products_df,
    )
    rules_df = store.active_rules(warehouse)
    assert collect_tuples(
        recommend.recommend_for_product(rules_df, products_df, 5), "consequent_names"
    ) == [("ID:57",)]
    assert (
        collect_tuples(recommend.recommend_for_product(rules_df, products_df, 8)) == []
    )
    with pytest.raises(DataError, match="product 6"):
        recommend.recommend_for_product(rules_df, products_df, 6)
    top_rules_df = recommend.get_top_rules(rules_df, "no such ranking", limit=1)
    assert collect_tuples(top_rules_df, "ordered_by", "antecedent_ids") == [
        ("Lift", "5")
    ]

    exported_df = spark.read.text(
        shops.export_recommendations(warehouse, products_df, rules_df)
    )
    documents = {
        doc["product_id"]: doc
        for doc in (json.loads(*line) for line in collect_tuples(exported_df))
    }
    assert documents[8]["recommendations"] == []
    assert [entry["support"] for entry in documents[5]["recommendations"]] == [0.5]


@pytest.mark.parametrize("wrong", [{"support": 0}, {"confidence": 1.5}, {"lift": -1}])
def test_invalid_thresholds_raise_value_error(wrong):
    with pytest.raises(ValueError):
        rules.Thresholds(**wrong)
