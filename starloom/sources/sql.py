"""DuckDB SQL that defines the expected results of the per-store queries."""

from starloom.functions.sql import (
    DETAILS,
    DOCUMENT_ITEMS,
    EDGES,
    ITEM_IDENTIFIER,
    LINE_AMOUNT,
    ORDERS,
    parse_amount,
    parse_date,
    first_non_empty,
    parse_integer,
    to_money,
    nodes,
    json_property,
)

EXTRACT_RELATIONAL_SOURCES = f"""
SELECT detail_id, d.order_id || '-' || p.source_key AS source_key, d.source_system,
    CAST(d.order_id AS varchar) AS order_key, c.source_key AS customer_key,
    p.source_key AS product_key, channel, quantity, unit_price, currency, order_date
FROM {DETAILS} d
JOIN {ORDERS} o USING (order_id)
JOIN store_products p USING (product_id)
LEFT JOIN store_customers c USING (customer_id)
WHERE d.source_system IN ('MSSQL_SRC', 'MySQL')
"""

EXTRACT_REST_SOURCE = f"""
SELECT detail_id, d.source_system, CAST(d.order_id AS varchar) AS order_key,
    c.source_key AS customer_key, p.source_key AS product_key,
    if(o.order_id IS NULL, NULL, coalesce(channel, 'WEB')) AS channel,
    quantity, unit_price, currency, order_date, {to_money(LINE_AMOUNT)} AS subtotal,
    if(o.order_id IS NULL, NULL, 'COMPLETED') AS status,
    if(o.order_id IS NULL, NULL, coalesce(amount, 0)) AS total_amount
FROM {DETAILS} d
LEFT JOIN {ORDERS} o ON o.order_id = d.order_id
LEFT JOIN store_products p USING (product_id)
LEFT JOIN store_customers c USING (customer_id)
WHERE d.source_system = 'SUPABASE'
"""

_DOCUMENT_LINES = f"""
SELECT order_key || '-' || item_no AS source_key, 'MongoDB' AS source_system, order_key,
    client_id AS customer_key, {ITEM_IDENTIFIER} AS product_key, canal AS channel,
    coalesce(item.cantidad, 0) AS quantity, coalesce(item.precio_unit, 0) AS unit_price,
    {first_non_empty("moneda", "'CRC'")} AS currency, CAST(fecha AS date) AS order_date,
    item.descripcion AS product_desc, moneda AS stated_currency
FROM {DOCUMENT_ITEMS}
"""

EXTRACT_DOCUMENT_SOURCE = f"SELECT * EXCLUDE (stated_currency) FROM ({_DOCUMENT_LINES})"

_GRAPH_LINES = f"""
SELECT 'NEO4J' AS source_system, placed.to_key AS order_key, placed.from_key AS customer_key,
    i.to_key AS product_key, {json_property("o.props_json", "canal")} AS channel,
    coalesce(
        nullif({parse_integer(json_property("i.props_json", "cantidad"))}, 0),
        nullif({parse_integer(json_property("i.props_json", "quantity"))}, 0), 1) AS quantity,
    coalesce(
        nullif({parse_amount(json_property("i.props_json", "precio_unit"))}, 0),
        nullif({parse_amount(json_property("i.props_json", "unit_price"))}, 0), 0) AS unit_price,
    {first_non_empty(json_property("i.props_json", "moneda"), "'USD'")} AS currency,
    {json_property("i.props_json", "moneda")} AS stated_currency,
    {parse_date(json_property("o.props_json", "fecha"))} AS order_date,
    (SELECT min(to_key) FROM graph_edges
     WHERE edge_type IN ('PERTENECE_A', 'Perteneciente_A') AND from_key = i.to_key) AS category_key
FROM {EDGES} placed
JOIN {EDGES} i ON i.from_key = placed.to_key
LEFT JOIN {nodes("Orden")} o ON o.node_key = placed.to_key
WHERE placed.edge_type = 'REALIZO' AND i.edge_type IN ('CONTIENE', 'CONTIENTE')
"""

EXTRACT_GRAPH_SOURCE = f"SELECT * EXCLUDE (stated_currency) FROM ({_GRAPH_LINES})"

STAGED_SALES = f"""(
    SELECT *, currency AS stated_currency
    FROM (({EXTRACT_RELATIONAL_SOURCES}) UNION ALL BY NAME ({EXTRACT_REST_SOURCE}))
    UNION ALL BY NAME ({_DOCUMENT_LINES}) UNION ALL BY NAME ({_GRAPH_LINES})
)"""

DOCUMENT_ORDERS_POPULATED = f"""
WITH nested AS (
    SELECT order_key,
        list(struct_pack(
            product_id, name, category, quantity := item.cantidad, unit_price := item.precio_unit
        ) ORDER BY item_no) AS order_items
    FROM {DOCUMENT_ITEMS}
    LEFT JOIN store_products ON source_system = 'MongoDB' AND source_key = item.producto_id
    GROUP BY order_key
)
SELECT order_key, name AS customer_name, email AS customer_email, total, metadatos.cupon AS coupon,
    coalesce(order_items, []) AS order_items
FROM (SELECT DISTINCT * FROM doc_orders)
LEFT JOIN nested USING (order_key)
LEFT JOIN store_customers ON source_system = 'MongoDB' AND source_key = client_id
"""
