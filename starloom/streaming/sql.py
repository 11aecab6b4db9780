"""DuckDB reference SQL for the final state of each stream after all input is processed."""

from starloom.baskets.sql import ADDS_TO_CART, CARTS, RULE_ORDER, SCORE, rounded_rules
from starloom.currency.sql import FX_MISSING, merged_rates, observations
from starloom.functions.sql import (
    DAILY_RATES,
    DETAILS,
    DOCUMENT_ITEMS,
    LINE_AMOUNT,
    ORDER_REQUESTS,
    ORDERS,
    parse_amount,
    parse_date,
    to_usd,
    first_non_empty,
    label,
    lower_key,
    to_money,
    json_property,
    total,
)

RATE_DAILY_UPDATE_STREAM = merged_rates(
    f"(SELECT DISTINCT ON (response_id) * FROM {observations('daily')} "
    "ORDER BY rate_date DESC, place)"
)

# Assumes all accounts arrive in one micro-batch, so surrogate keys are assigned in email order.
STREAM_CUSTOMER_DIMENSION = f"""
SELECT email, row_number() OVER (ORDER BY email) AS customer_key, * EXCLUDE (email)
FROM (
    SELECT email, customer_id AS first_customer_id, name, country,
        count(*) OVER (PARTITION BY email) AS account_count
    FROM (SELECT * REPLACE ({lower_key("email")} AS email) FROM store_customers)
    WHERE email LIKE '%@%'
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY loaded_at NULLS LAST, customer_id) = 1
)
"""

STREAM_DOCUMENT_FACTS = f"""
SELECT order_key, item_no, customer_id, product_id, order_date, quantity,
    {to_usd(LINE_AMOUNT)} AS line_total_usd, {FX_MISSING} AS fx_missing
FROM (
    SELECT *, item.cantidad AS quantity, item.precio_unit AS unit_price,
        CAST(fecha AS date) AS order_date, {first_non_empty("moneda", "'CRC'")} AS currency
    FROM {DOCUMENT_ITEMS}
)
JOIN store_customers c ON c.source_system = 'MongoDB' AND c.source_key = client_id
JOIN store_products p ON p.source_system = 'MongoDB' AND p.source_key = item.producto_id
LEFT JOIN {DAILY_RATES} ON rate_date = order_date
WHERE quantity > 0 AND unit_price > 0 AND order_date IS NOT NULL
"""

STREAM_ORDER_DETAIL_MATCH = f"""
SELECT order_id,
    CASE WHEN count(o.source_system) = 0 THEN 'no_header'
        WHEN count(detail_id) = 0 THEN 'no_details'
        ELSE 'matched' END AS status,
    order_date, amount AS header_total, count(detail_id) AS line_count,
    {total(LINE_AMOUNT)} AS lines_total
FROM {ORDERS} o FULL JOIN {DETAILS} USING (order_id)
GROUP BY order_id, order_date, amount
"""

STREAM_DAILY_SALES = f"""
SELECT sale_date, {label("channel")} AS channel, count(*) AS sale_count,
    CAST(sum(quantity) AS bigint) AS units, {total("line_total_usd")} AS total_usd,
    {to_money("sum(line_total_usd) * any_value(rate)")} AS total_crc
FROM fact_history LEFT JOIN {DAILY_RATES} ON rate_date = sale_date
WHERE sale_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_ORDER_REQUESTS = f"""
SELECT DISTINCT ON (order_key) order_key, request_id,
    coalesce(stated, CAST(received_at AS date)) AS order_date, stated IS NULL AS date_defaulted,
    channel, currency, coalesce({parse_amount(json_property("body", "orden.total"))}, 0) AS total
FROM (
    SELECT *, {json_property("body", "orden.fecha")} AS fecha,
        if(regexp_full_match(fecha, '[0-9]{{1,13}}'),
            CAST(epoch_ms(try_cast(fecha AS bigint)) AS date),
            {parse_date("replace(fecha, '/', '-')")}) AS stated
    FROM {ORDER_REQUESTS}
)
ORDER BY received_at DESC, request_id DESC
"""

STREAM_CART_RECOMMENDATIONS = f"""
SELECT DISTINCT ON (request_id) request_id, CAST(len(cart) AS int) AS cart_size,
    CASE WHEN len(cart) = 0 THEN 'invalid' WHEN lift IS NULL THEN 'no_rule' ELSE 'ok' END AS status,
    {RULE_ORDER}, {SCORE} AS score
FROM {CARTS} LEFT JOIN {rounded_rules()} ON {ADDS_TO_CART}
ORDER BY score DESC, lift DESC, {RULE_ORDER}
"""

STREAM_RULES_REFRESH = f"""
SELECT {RULE_ORDER}, basket_count, support, confidence, lift FROM {rounded_rules()}
"""
