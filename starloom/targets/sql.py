"""DuckDB reference SQL for the sales target and report queries."""

from starloom.functions.sql import label, to_money, divide_rounded, total, trimmed

FIXED_TARGETS = f"""
SELECT customer_id, product_id, target_year, target_month, sold_usd,
    {to_money("sold_usd * if(target_year = 2025, 1.15, 0.90)")} AS target_usd
FROM (
    SELECT customer_id, product_id, unnest([2025, 2024]) AS target_year,
        CAST(month(sale_date) AS int) AS target_month, {total("line_total_usd")} AS sold_usd
    FROM fact_history
    WHERE year(sale_date) = 2024
    GROUP BY customer_id, product_id, month(sale_date)
    HAVING sum(line_total_usd) > 0
)
"""

# Scenario targets without the noise, since any uniformly distributed noise is valid.
SCENARIO_TARGET_BOUNDS = f"""
SELECT *, {to_money("sold_usd * 1.05 * (1 + 0.05 * target_month) * 0.80")} AS min_usd,
    {to_money("sold_usd * 1.05 * (1 + 0.05 * target_month) * 1.20")} AS stretch_usd
FROM (
    SELECT customer_id, product_id, CAST(year(sale_date) AS int) AS target_year,
        CAST(month(sale_date) AS int) AS target_month, {total("line_total_usd")} AS sold_usd,
        count(DISTINCT order_id) AS order_count
    FROM fact_history WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3, 4
)
"""

TARGET_SUMMARY = f"""
SELECT period, count(*) AS target_count, {total("target_usd")} AS total_usd,
    {divide_rounded("sum(target_usd)", "count(*)")} AS avg_usd,
    min(target_usd) AS min_usd, max(target_usd) AS max_usd
FROM (
    SELECT target_usd, unnest(
        [printf('%d-%02d', target_year, target_month), CAST(target_year AS varchar),
            'all']) AS period
    FROM ({FIXED_TARGETS})
)
GROUP BY period
"""

TOP_CUSTOMERS_BY_TARGET = f"""
SELECT CAST(row_number() OVER (ORDER BY total_usd DESC, name_key) AS int) AS rank_no, *
FROM (
    SELECT lower({trimmed("name")}) AS name_key, {total("target_usd")} AS total_usd
    FROM ({FIXED_TARGETS}) JOIN store_customers USING (customer_id)
    WHERE target_year = 2025 AND name IS NOT NULL
    GROUP BY 1
)
QUALIFY rank_no <= 5
"""

TARGET_ATTAINMENT = f"""
SELECT customer_id, target_month, {total("t.target_usd")} AS target_usd,
    {total("actual")} AS actual_usd, count(t.target_usd) AS targeted_products,
    count(*) FILTER (WHERE actual >= t.target_usd) AS products_met,
    CAST(coalesce(sum(actual), 0) AS double) / CAST(sum(t.target_usd) AS double) AS attainment
FROM (FROM ({FIXED_TARGETS}) WHERE target_year = 2025) t
FULL JOIN (
    SELECT customer_id, product_id, CAST(month(sale_date) AS int) AS target_month,
        sum(line_total_usd) AS actual
    FROM fact_history WHERE year(sale_date) = 2025 GROUP BY 1, 2, 3
) USING (customer_id, product_id, target_month)
GROUP BY customer_id, target_month
"""

CUSTOMER_ORDER_STATISTICS = f"""
SELECT *, {divide_rounded("total_spent", "greatest(total_orders, 1)")} AS avg_order_value
FROM (
    SELECT customer_id, name, count(DISTINCT order_id) AS total_orders,
        {total("line_total_usd")} AS total_spent
    FROM store_customers LEFT JOIN fact_history USING (customer_id)
    GROUP BY customer_id, name
)
"""

MONTHLY_SALES_BY_CATEGORY = f"""
SELECT coalesce(strftime(sale_date, '%Y-%m'), 'UNKNOWN') AS sale_month,
    {label("category")} AS category, {label("country")} AS country, {label("channel")} AS channel,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, CAST(sum(quantity) AS bigint) AS units,
    {total("line_total_usd")} AS total_usd
FROM fact_history
LEFT JOIN store_products USING (product_id)
LEFT JOIN store_customers USING (customer_id)
GROUP BY 1, 2, 3, 4
"""
