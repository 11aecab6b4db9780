"""DuckDB reference queries for the expected warehouse contents after each load plan."""

from starloom.baskets.sql import CROSS_SOURCE_RULES
from starloom.currency.sql import FX_MISSING
from starloom.functions.sql import (
    DAILY_RATES,
    DETAILS,
    LINE_AMOUNT,
    ORDERS,
    channel_id,
    channel_type,
    parse_date,
    to_usd,
    lower_key,
    to_money,
    total,
    upper_key,
)
from starloom.star.sql import (
    CONFORM_SALES,
    DIM_CATEGORY,
    DIM_CUSTOMER_LATEST,
    DIM_ORDER_TOTALS,
    DIM_PRODUCT_UNIFIED,
    FACT_SALES_REJECTS,
    VALIDATED_SALES,
    STORED_CODE_MAP,
)

_USD_COLUMNS = f"""CAST({to_usd("unit_price")} AS decimal(18,2)) AS unit_price_usd,
    {to_usd(LINE_AMOUNT)} AS line_total_usd"""

WAREHOUSE_FULL_REBUILD = f"""
SELECT *, sum(line_total_usd) OVER (PARTITION BY source_system, order_key) AS order_total_usd
FROM (
    SELECT source_system, order_key, sku_oficial AS sku, email, order_date,
        {channel_id("channel")} AS channel_id, quantity, {_USD_COLUMNS}, rate,
            {FX_MISSING} AS fx_missing
    FROM {VALIDATED_SALES} LEFT JOIN {DAILY_RATES} ON rate_date = order_date
    WHERE reason IS NULL
)
"""

WAREHOUSE_PARITY_REBUILD = f"""
WITH totals AS ({DIM_ORDER_TOTALS}), lines AS (
    SELECT source_system, order_key, strftime(order_date, '%Y-%m') AS sale_month,
        coalesce(total_amount, (SELECT min(total_amount) FROM totals)) AS old_order,
        {to_usd(LINE_AMOUNT)} AS usd,
        if(source_system = 'SUPABASE', {to_money(LINE_AMOUNT)}, usd) AS old_usd,
        {channel_id("channel")} AS channel_id,
        if(source_system IN ('MSSQL_SRC', 'MySQL') AND channel_id <= 3, channel_id,
            1) AS old_channel
    FROM {VALIDATED_SALES}
    LEFT JOIN {DAILY_RATES} ON rate_date = order_date
    LEFT JOIN totals USING (source_system, order_key)
    WHERE reason IS NULL
)
SELECT source_system, sale_month, count(*) AS fact_lines, count(DISTINCT order_key) AS orders,
    count(DISTINCT old_order) AS parity_orders,
    count(DISTINCT order_key) FILTER (WHERE sharing > 1) AS merged_orders,
    {total("usd")} AS total_usd, {total("old_usd")} AS parity_total_usd,
    count(*) FILTER (WHERE usd <> old_usd) AS lines_with_other_amount,
    count(*) FILTER (WHERE channel_id <> old_channel) AS lines_with_other_channel
FROM (
    SELECT *, count(DISTINCT (source_system, order_key)) OVER (PARTITION BY old_order) AS sharing
    FROM lines
)
GROUP BY source_system, sale_month
"""

WAREHOUSE_PROMOTION_RUN = f"""
WITH lines AS (
    SELECT * REPLACE (coalesce(quantity, 0) AS quantity, coalesce(unit_price, 0) AS unit_price),
        min(order_date) OVER (PARTITION BY source_system, order_key) >= '2025-01-01' AS second_run
    FROM ({CONFORM_SALES})
    WHERE email LIKE '%@%' AND product_key IS NOT NULL AND order_date IS NOT NULL
)
SELECT l.source_system, order_key,
    dense_rank() OVER (ORDER BY second_run, l.source_system, order_key) AS order_id,
    coalesce(sku_oficial, product_key) AS sku, sku_oficial IS NOT NULL AS mapped, email, channel,
    order_date, quantity, {_USD_COLUMNS}
FROM lines l
LEFT JOIN ({STORED_CODE_MAP}) m ON m.source_system = l.source_system AND source_code = product_key
LEFT JOIN {DAILY_RATES} ON rate_date = order_date
"""

LEGACY_STAR_MIGRATION = f"""
SELECT sale_id, customer_id, email, product_id,
    if(place > 1 OR code LIKE '%#%', code || '#' || product_id, code) AS product_code, sale_date,
    {channel_id(upper_key("channel"))} AS channel_id, order_number, order_total_usd, quantity,
    unit_price_usd, line_total_usd, discount_pct
FROM (
    SELECT *, dense_rank() OVER (ORDER BY order_id) AS order_number,
        sum(line_total_usd) OVER (PARTITION BY order_id) AS order_total_usd
    FROM fact_history
)
JOIN (
    SELECT {lower_key("email")} AS email, min(customer_id) AS customer_id FROM store_customers
    WHERE active AND email LIKE '%@%' GROUP BY 1
) USING (customer_id)
JOIN (
    SELECT product_id, coalesce(sku, codigo_alt, codigo_mongo, source_key) AS code,
        row_number() OVER (PARTITION BY code ORDER BY product_id) AS place
    FROM store_products WHERE active
) USING (product_id)
WHERE sale_date IS NOT NULL
"""

WAREHOUSE_CHANGEOVER_RUN = f"""
SELECT 'LEGACY' AS source_system, CAST(h.order_id AS varchar) AS order_key,
    order_number AS order_id, sale_id AS legacy_sale_id, email,
    m.customer_id AS legacy_customer_id, product_code, m.product_id AS legacy_product_id,
    m.sale_date, m.quantity, m.unit_price_usd, m.line_total_usd
FROM ({LEGACY_STAR_MIGRATION}) m JOIN fact_history h USING (sale_id)
UNION ALL
SELECT source_system, order_key, order_id + (SELECT count(DISTINCT order_id) FROM fact_history),
    NULL, email, customer_id, sku, product_id, order_date, quantity, unit_price_usd, line_total_usd
FROM ({WAREHOUSE_PROMOTION_RUN})
LEFT JOIN (
    SELECT {lower_key("email")} AS email, min(customer_id) AS customer_id FROM store_customers
    WHERE active GROUP BY 1
) USING (email)
LEFT JOIN (
    SELECT product_id, if(code LIKE '%#%' OR product_id > min(product_id) OVER (PARTITION BY code),
        code || '#' || product_id, code) AS sku
    FROM (
        SELECT product_id, coalesce(sku, codigo_alt, codigo_mongo, source_key) AS code
        FROM store_products WHERE active
    )
) USING (sku)
"""

_TIMES_RATE = "CAST({} AS decimal(20,2)) * rate".format

WAREHOUSE_LOAD_VERIFICATION = f"""
SELECT coalesce(strftime(order_date, '%Y-%m-%d'), 'all') AS period, count(*) AS fact_count,
    count(rate) AS with_rate, count(*) - count(rate) AS without_rate,
    count(*) FILTER (WHERE fx_missing) AS unconverted_count,
    100 * count(rate) / nullif(count(*), 0) AS with_rate_pct,
    {total("line_total_usd")} AS total_usd,
    sum(line_total_usd) FILTER (WHERE rate IS NOT NULL) AS rated_usd, avg(rate) AS avg_rate,
    {to_money(f"sum({_TIMES_RATE('line_total_usd')})")} AS total_crc,
    min(DATE '2026-02-01' - order_date) AS min_lag_days,
    max(DATE '2026-02-01' - order_date) AS max_lag_days, least(count(*), 1) AS load_stamps
FROM ({WAREHOUSE_FULL_REBUILD})
GROUP BY ROLLUP (order_date)
"""

DEAREST_CONVERTED_SALES = f"""
SELECT source_system,
    row_number() OVER (
        PARTITION BY source_system
        ORDER BY unit_price_usd DESC, line_total_usd DESC, quantity DESC, order_key, sku
    ) AS rank_no,
    order_key, sku, name AS product_name, order_date, quantity, unit_price_usd, line_total_usd,
    rate, {to_money(_TIMES_RATE("unit_price_usd"))} AS unit_price_crc,
    {to_money(_TIMES_RATE("line_total_usd"))} AS line_total_crc
FROM (
    SELECT source_system, order_key, sku_oficial AS sku, order_date, quantity, {_USD_COLUMNS}, rate
    FROM {VALIDATED_SALES} JOIN {DAILY_RATES} ON rate_date = order_date
    WHERE reason IS NULL AND currency = 'CRC'
)
JOIN ({DIM_PRODUCT_UNIFIED}) USING (sku)
QUALIFY rank_no <= 10
"""

INCREMENTAL_LEDGER_LOAD = f"""
SELECT detail_id, order_id, customer_id, product_id, order_date,
    {channel_type("channel")} AS channel_type, quantity, {_USD_COLUMNS}, rate,
    if(year(order_date) = 2024, 1, 2) AS run_no
FROM {ORDERS} o
JOIN {DETAILS} USING (order_id)
JOIN store_customers USING (customer_id)
JOIN store_products USING (product_id)
JOIN {DAILY_RATES} ON rate_date = order_date
WHERE o.source_system = 'SUPABASE' AND order_date BETWEEN '2023-01-01' AND '2026-01-31'
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND currency IN ('USD', 'CRC')
"""

LATE_ARRIVING_DIMENSIONS = f"""
WITH dated AS (
    FROM {ORDERS} WHERE source_system = 'SUPABASE' AND order_date IS NOT NULL
), used AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, min(order_date) AS first_used
    FROM dated GROUP BY 2
    UNION ALL
    SELECT 'product', product_id, min(order_date) FROM dated JOIN {DETAILS} USING (order_id)
    GROUP BY 2
), members AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, source_system,
        {parse_date("created_at")} AS registered_on
    FROM store_customers
    UNION ALL SELECT 'product', product_id, source_system, registered_on FROM store_products
)
SELECT entity, entity_id, registered_on, first_used, least(registered_on, first_used) AS enters_on,
    CASE WHEN source_system IS NULL THEN 'missing'
        WHEN registered_on IS NULL OR registered_on > first_used THEN 'pulled'
        ELSE 'registered' END AS reason
FROM used FULL JOIN members USING (entity, entity_id)
WHERE entity_id IS NOT NULL
    AND (first_used IS NOT NULL OR (source_system = 'SUPABASE' AND registered_on IS NOT NULL))
"""

END_TO_END_REFRESH = f"""
WITH facts AS ({WAREHOUSE_FULL_REBUILD}), targets AS (
    SELECT unnest([{to_money("sum(line_total_usd) * 1.15")},
        {to_money("sum(line_total_usd) * 0.90")}]) AS usd
    FROM facts WHERE year(order_date) = 2024
    GROUP BY email, sku, month(order_date) HAVING sum(line_total_usd) > 0
)
SELECT 'fact_sales' AS table_name, count(*) AS row_count, {total("line_total_usd")} AS total_usd
FROM facts
UNION ALL SELECT 'targets', count(*), {total("usd")} FROM targets
UNION ALL SELECT 'staged_lines', count(*), NULL FROM ({CONFORM_SALES})
UNION ALL SELECT 'dim_customer', count(*), NULL FROM ({DIM_CUSTOMER_LATEST})
UNION ALL SELECT 'dim_category', count(*), NULL FROM ({DIM_CATEGORY})
UNION ALL SELECT 'dim_product', count(*), NULL FROM ({DIM_PRODUCT_UNIFIED})
UNION ALL SELECT 'rejects', count(*), NULL FROM ({FACT_SALES_REJECTS})
UNION ALL SELECT 'rules', count(*), NULL FROM ({CROSS_SOURCE_RULES})
"""
