"""DuckDB reference SQL for the basket, association rule and recommendation queries."""

from starloom.functions.sql import (
    parse_integer,
    json_property,
    divide_rounded,
    distinct_requests,
    trimmed,
)
from starloom.star.sql import VALIDATED_SALES

RULE_ORDER = "antecedent_ids, consequent_ids"


def _basket_lines(condition: str = "true") -> str:
    return f"""(
        SELECT DISTINCT order_id AS basket, product_id AS item FROM fact_history
        WHERE quantity > 0 AND {condition}
    )"""


def _frequent_itemsets(lines_sql: str) -> str:
    """Build SQL that extends itemsets one item at a time per basket, with 1% minimum support."""
    return f"""(
        WITH RECURSIVE lines AS MATERIALIZED {lines_sql},
        frequent AS MATERIALIZED (
            SELECT basket, item, baskets, count(*) OVER (PARTITION BY item) AS basket_count
            FROM (SELECT *, (SELECT count(DISTINCT basket) FROM lines) AS baskets FROM lines)
            QUALIFY basket_count * 100 >= baskets
        ), held AS (
            SELECT basket, [item] AS items, item AS last, baskets, basket_count AS holders
            FROM frequent
            UNION ALL
            SELECT basket, list_append(items, item), item, held.baskets,
                count(*) OVER (PARTITION BY items, item) AS grown
            FROM held JOIN frequent USING (basket)
            WHERE item > last
            QUALIFY grown * 100 >= held.baskets
        )
        SELECT DISTINCT items, holders AS basket_count, baskets FROM held
    )"""


def _candidate_rules(lines_sql: str) -> str:
    """Build SQL for candidate rules by joining each frequent itemset to its proper subsets."""
    return f"""(
        WITH sets AS MATERIALIZED {_frequent_itemsets(lines_sql)}
        SELECT a.items AS antecedent, c.items AS consequent,
            array_to_string(a.items, ',') AS antecedent_ids,
            array_to_string(c.items, ',') AS consequent_ids,
            s.basket_count, s.baskets, a.basket_count AS triggers, c.basket_count AS outcomes
        FROM sets s
        JOIN sets a ON len(a.items) < len(s.items) AND list_has_all(s.items, a.items)
        JOIN sets c ON c.items = list_filter(s.items, lambda x: NOT list_contains(a.items, x))
    )"""


_MEETS_MIN_CONFIDENCE = "basket_count * 10 >= triggers * 3"
_MEETS_MIN_LIFT = "basket_count * baskets >= triggers * outcomes"


def _rules(lines_sql: str) -> str:
    return f"(SELECT * FROM {_candidate_rules(lines_sql)} WHERE {_MEETS_MIN_CONFIDENCE} AND {_MEETS_MIN_LIFT})"


def rounded_rules(condition: str = "true") -> str:
    """Build SQL for rules mined from sales matching `condition`, rounded to six decimal places."""
    return f"""(
        SELECT *, CAST({divide_rounded("basket_count", "baskets", 6)} AS decimal(10,6)) AS support,
            CAST({divide_rounded("basket_count", "triggers", 6)} AS decimal(10,6)) AS confidence,
            CAST({divide_rounded("basket_count * baskets", "triggers * outcomes", 6)} AS decimal(10,6))
                AS lift
        FROM {_rules(_basket_lines(condition))}
    )"""


def _names(side: str) -> str:
    return f"""(
        SELECT left(string_agg(coalesce(name, 'ID:' || id), ', ' ORDER BY id), 1000)
        FROM unnest({side}) AS listed(id) LEFT JOIN store_products ON product_id = id
    ) AS {side}_names"""


_NAMED_RULES = (
    f"(SELECT *, {_names('antecedent')}, {_names('consequent')} FROM {rounded_rules()})"
)

_PRODUCT_RULES = f"""(
    SELECT *, CAST(row_number() OVER (
        PARTITION BY id ORDER BY lift DESC, confidence DESC, {RULE_ORDER}) AS int) AS rank_no
    FROM (SELECT unnest(antecedent) AS id, * FROM {_NAMED_RULES})
    QUALIFY rank_no <= 10
)"""

CARTS = f"""(
    SELECT request_id,
        coalesce(list_distinct([
            try_cast(token AS bigint) FOR token IN string_split({json_property("body", "productIds")}, ',')
            IF regexp_full_match({trimmed("token")}, '[0-9]{{1,18}}')]), []) AS cart,
        if({parse_integer(json_property("body", "topN"))} > 0, {parse_integer(json_property("body", "topN"))},
            10) AS top_n
    FROM {distinct_requests("cart")}
)"""

SCORE = "CAST(CAST(lift AS decimal(20,6)) * confidence AS decimal(21,12))"
ADDS_TO_CART = "list_has_any(cart, antecedent) AND NOT list_has_any(cart, consequent)"

BASKET_STATISTICS = f"""
SELECT count(*) AS basket_count, (SELECT count(DISTINCT item) FROM {_basket_lines()}) AS product_count,
    CAST(min(size) AS int) AS min_size, CAST(max(size) AS int) AS max_size, avg(size) AS avg_size,
    count(*) FILTER (WHERE size = 1) AS single_baskets,
    count(*) >= 100 AND (SELECT count(DISTINCT item) FROM {_basket_lines()}) >= 10 AS ready
FROM (SELECT count(*) AS size FROM {_basket_lines()} GROUP BY basket)
"""

FREQUENT_ITEMSETS = f"""
SELECT array_to_string(items, ',') AS product_ids, CAST(len(items) AS int) AS set_size,
    basket_count, basket_count / baskets AS support
FROM {_frequent_itemsets(_basket_lines())}
"""

PAIR_RULES = f"""
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS holders,
        count(DISTINCT basket) OVER () AS baskets
    FROM {_basket_lines()}
)
SELECT a.item AS antecedent_id, c.item AS consequent_id, count(*) AS pair_count,
    count(*) / a.baskets AS support, count(*) / a.holders AS confidence,
    count(*) * a.baskets / (a.holders * c.holders) AS lift
FROM lines a JOIN lines c ON a.basket = c.basket AND a.item <> c.item
GROUP BY a.item, c.item, a.baskets, a.holders, c.holders
HAVING count(*) >= 5 AND count(*) * 10 >= a.holders * 3
    AND count(*) * a.baskets >= a.holders * c.holders
"""

ASSOCIATION_RULES_REFRESH = f"""
SELECT {RULE_ORDER}, antecedent_names, consequent_names, support, confidence, lift
FROM {_NAMED_RULES}
"""

RULE_VERSION_STATISTICS = f"""
WITH stored AS (
    SELECT *, run_date = max(run_date) OVER () AS active
    FROM (
        SELECT DATE '2024-12-29' AS run_date, * FROM {rounded_rules("sale_date < '2024-12-29'")}
        UNION ALL SELECT DATE '2025-06-29', * FROM {rounded_rules("sale_date < '2025-06-29'")}
        UNION ALL SELECT DATE '2026-02-01', * FROM {rounded_rules()}
    )
)
SELECT (SELECT count(*) FROM stored) AS total_rules, count(*) AS active_rules,
    max(run_date) AS last_update, avg(support) AS avg_support, avg(confidence) AS avg_confidence,
    avg(lift) AS avg_lift, max(lift) AS max_lift, min(support) AS min_support
FROM stored WHERE active
"""

_FACT_LINES = f"""(
    SELECT DISTINCT [source_system, order_key] AS basket, sku_oficial AS item
    FROM {VALIDATED_SALES} WHERE reason IS NULL
)"""

CROSS_SOURCE_RULES = f"""
SELECT antecedent_ids AS antecedent_skus, consequent_ids AS consequent_skus, basket_count,
    basket_count / baskets AS support, basket_count / triggers AS confidence,
    basket_count * baskets / (triggers * outcomes) AS lift
FROM {_rules(_FACT_LINES)}
"""

TOP_RULES = f"""
SELECT ordered_by,
    CAST(row_number() OVER (
        PARTITION BY ordered_by
        ORDER BY CASE ordered_by WHEN 'Lift' THEN [lift, confidence]
            WHEN 'Confidence' THEN [confidence, lift] ELSE [support, lift] END DESC, {RULE_ORDER}
    ) AS int) AS rank_no,
    * EXCLUDE (ordered_by)
FROM (SELECT unnest(['Lift', 'Confidence', 'Support']) AS ordered_by, *
    FROM ({ASSOCIATION_RULES_REFRESH}))
QUALIFY rank_no <= 20
"""

PRODUCT_RECOMMENDATIONS = f"""
SELECT product_id, rank_no, {RULE_ORDER}, consequent_names, support, confidence, lift
FROM {_PRODUCT_RULES} JOIN store_products ON product_id = id
"""

CART_RECOMMENDATIONS = f"""
SELECT request_id,
    CAST(row_number() OVER (
        PARTITION BY request_id ORDER BY {SCORE} DESC, lift DESC, {RULE_ORDER}) AS int) AS rank_no,
    {RULE_ORDER}, consequent_names, support, confidence, lift, {SCORE} AS score
FROM {CARTS} JOIN {_NAMED_RULES} ON {ADDS_TO_CART}
QUALIFY rank_no <= top_n
"""

CART_RECOMMENDATIONS_CONTAINED = f"""
SELECT request_id,
    CAST(row_number() OVER (
        PARTITION BY request_id ORDER BY lift DESC, confidence DESC,
            {RULE_ORDER}) AS int) AS rank_no,
    {RULE_ORDER}, support, confidence, lift, {SCORE} AS score
FROM {CARTS} JOIN {rounded_rules()} ON list_has_all(cart, antecedent)
QUALIFY rank_no <= top_n
"""

_DIGITS = "regexp_replace(sku, '[^0-9]', '', 'g')"

RECOMMENDATIONS_JSON_EXPORT = f"""
SELECT product_id, warehouse_id, CAST(count(id) AS int) AS recommendation_count,
    coalesce(list(struct_pack(consequent_ids, confidence, lift) ORDER BY rank_no)
        FILTER (WHERE id IS NOT NULL), []) AS recommendations
FROM (
    SELECT product_id,
        if(length({_DIGITS}) <= 18, nullif(try_cast({_DIGITS} AS bigint), 0), NULL) AS warehouse_id
    FROM store_products WHERE source_system = 'MongoDB'
)
LEFT JOIN {_PRODUCT_RULES} ON id = warehouse_id
GROUP BY product_id, warehouse_id
"""

SKU_ROUND_ROBIN_UPDATE = f"""
WITH valid AS (
    SELECT list(DISTINCT id ORDER BY id) AS ids
    FROM (SELECT unnest(antecedent) AS id FROM {rounded_rules()})
), offers AS (
    SELECT *, ids[1 + (row_number() OVER (PARTITION BY source_system ORDER BY source_key) - 1)
            % len(ids)] AS offered,
        ids IS NULL OR coalesce(
            source_system = 'MongoDB' AND list_contains(ids, try_cast({_DIGITS} AS bigint)), false)
            AS skipped
    FROM (SELECT *, (SELECT ids FROM valid) AS ids FROM store_products)
    WHERE source_system IN ('MongoDB', 'SUPABASE')
)
SELECT product_id, source_system, sku AS old_sku,
    if(skipped, sku, if(source_system = 'MongoDB', 'SKU-', '') || offered) AS new_sku, skipped
FROM offers
"""

_IS_HOLDOUT = """order_id IN (
    SELECT order_id FROM fact_history WHERE quantity > 0
    GROUP BY order_id HAVING min(sale_date) >= '2025-07-01'
)"""

RULE_HOLDOUT_VALIDATION = f"""
SELECT *, test_hits / nullif(test_triggers, 0) AS test_confidence,
    test_triggers > 0 AND test_hits * 10 >= test_triggers * 3 AS holds
FROM (
    SELECT {RULE_ORDER}, basket_count / triggers AS train_confidence, count(items) AS test_triggers,
        count(items) FILTER (WHERE list_has_all(items, consequent)) AS test_hits
    FROM {_rules(_basket_lines(f"NOT {_IS_HOLDOUT}"))}
    LEFT JOIN (SELECT list(item) AS items FROM {_basket_lines(_IS_HOLDOUT)} GROUP BY basket)
        ON list_has_all(items, antecedent)
    GROUP BY 1, 2, 3
)
"""

RULE_THRESHOLD_FUNNEL = f"""
SELECT CASE WHEN NOT ({_MEETS_MIN_CONFIDENCE}) THEN 'low_confidence' WHEN NOT ({_MEETS_MIN_LIFT}) THEN 'low_lift'
        ELSE 'kept' END AS outcome,
    count(*) AS rule_count, min(basket_count / triggers) AS min_confidence,
    avg(basket_count / triggers) AS avg_confidence, max(basket_count / triggers) AS max_confidence
FROM {_candidate_rules(_basket_lines())}
GROUP BY outcome
"""

PRODUCTS_WITH_RULES = f"""
SELECT product_id, name, count(*) AS rule_count
FROM (SELECT unnest(antecedent) AS product_id FROM {_rules(_basket_lines())})
JOIN store_products USING (product_id)
GROUP BY product_id, name
"""
