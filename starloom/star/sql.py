"""DuckDB reference SQL defining the expected results of the star schema queries."""

from starloom.functions.sql import (
    DAILY_RATES,
    DETAILS,
    DOCUMENT_ITEMS,
    EDGES,
    ITEM_IDENTIFIER,
    LINE_AMOUNT,
    ORDERS,
    channel_name,
    channel_type,
    parse_date,
    to_usd,
    lower_key,
    to_money,
    nodes,
    json_property,
    total,
    trimmed,
    upper_key,
)
from starloom.sources.sql import (
    EXTRACT_GRAPH_SOURCE,
    EXTRACT_RELATIONAL_SOURCES,
    STAGED_SALES,
)

_ACCOUNTS = f"""(
    SELECT source_system, source_key, name, {lower_key("email")} AS email, gender, country,
        {parse_date("created_at")} AS created_on
    FROM store_customers
    UNION ALL
    SELECT 'NEO4J', node_key, {json_property("props_json", "nombre")},
        {lower_key(json_property("props_json", "email"))},
        {json_property("props_json", "genero")}, {json_property("props_json", "pais")}, NULL
    FROM {nodes("Cliente")}
)"""

_LISTINGS = f"""(
    SELECT * FROM (
        SELECT source_system, source_key AS product_key, name, category,
            if(source_system = 'MongoDB', codigo_mongo, source_key) AS source_code
        FROM store_products
        UNION ALL
        SELECT 'NEO4J', node_key, {json_property("n.props_json", "nombre")}, to_key, node_key
        FROM {nodes("Producto")} n
        LEFT JOIN {EDGES} ON edge_type = 'PERTENECE_A' AND from_key = node_key
    )
    WHERE source_code IS NOT NULL AND {trimmed("name")} <> ''
)"""

CONFORM_SALES = f"""
SELECT s.source_system, order_key, product_key, email, {channel_name("channel")} AS channel,
    quantity, unit_price,
    coalesce({upper_key("currency")}, if(s.source_system IN ('MySQL', 'MongoDB'), 'CRC', 'USD'))
        AS currency,
    order_date
FROM {STAGED_SALES} s
LEFT JOIN {_ACCOUNTS} a ON a.source_system = s.source_system AND a.source_key = s.customer_key
"""

DIM_CUSTOMER_LATEST = f"""
SELECT email, row_number() OVER (ORDER BY email) AS customer_key, * EXCLUDE (email)
FROM (
    SELECT email, name,
        CASE WHEN left(gender, 1) IN ('M', 'm') THEN 'M' WHEN left(gender, 1) IN ('F', 'f') THEN 'F'
            ELSE 'O' END AS gender,
        country, created_on, source_system, count(*) OVER (PARTITION BY email) AS candidate_count
    FROM {_ACCOUNTS}
    WHERE email LIKE '%@%'
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY created_on DESC NULLS LAST, name NULLS FIRST, source_system, source_key) = 1
)
"""

DIM_CUSTOMER_PRIORITY_MERGE = f"""
WITH accounts AS (
    SELECT * REPLACE ({lower_key("email")} AS email), {parse_date("created_at")} AS created_on,
        coalesce(list_position(['MSSQL_SRC', 'MySQL', 'SUPABASE'], source_system), 4) AS priority
    FROM store_customers
    WHERE email LIKE '%@%'
), first_run AS (
    SELECT DISTINCT ON (email) email, coalesce(created_on, DATE '2025-01-01') AS inserted_on
    FROM accounts WHERE loaded_at < '2025-01-01' ORDER BY priority, customer_id
), second_run AS (
    SELECT DISTINCT ON (email) * FROM accounts ORDER BY priority, customer_id
)
SELECT email, row_number() OVER (ORDER BY inserted_on IS NULL, email) AS customer_key,
    coalesce(name, 'SIN_NOMBRE') AS name,
    CASE WHEN priority <= 2 AND {lower_key("gender")} IN ('masculino', 'm', 'hombre') THEN 'M'
        WHEN priority <= 2 AND {lower_key("gender")} IN ('femenino', 'f', 'mujer') THEN 'F'
        ELSE 'O' END AS gender,
    country, coalesce(inserted_on, created_on, DATE '2026-02-01') AS created_on,
    if(inserted_on IS NULL, 2, 1) AS first_run
FROM second_run LEFT JOIN first_run USING (email)
"""

DIM_CATEGORY = f"""
SELECT category_key, row_number() OVER (ORDER BY category_key) AS category_id, name
FROM (
    SELECT {lower_key("category")} AS category_key, min({trimmed("category")}) AS name
    FROM (
        SELECT category FROM store_products
        UNION ALL SELECT {json_property("props_json", "nombre")} FROM {nodes("Categoria")}
    )
    GROUP BY 1
)
WHERE category_key IS NOT NULL
"""

DIM_PRODUCT_UNIFIED = f"""
SELECT printf('SKU%05d', product_number) AS sku, *
FROM (
    SELECT row_number() OVER (ORDER BY name_key, category_key NULLS FIRST) AS product_number, *
    FROM (
        SELECT {lower_key("name")} AS name_key, {lower_key("category")} AS category_key,
            min({trimmed("name")}) AS name, min(source_code) AS original_code
        FROM {_LISTINGS}
        GROUP BY 1, 2
    )
)
"""

PRODUCT_CODE_MAP = f"""
SELECT DISTINCT source_system, product_key, source_code, sku_oficial, name AS descripcion
FROM {_LISTINGS}
JOIN (
    SELECT name_key, arg_min(sku, product_number) AS sku_oficial
    FROM ({DIM_PRODUCT_UNIFIED}) GROUP BY name_key
) ON name_key = {lower_key("name")}
"""

VALIDATED_SALES = f"""(
    SELECT s.*, sku_oficial,
        CASE WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
            WHEN sku_oficial IS NULL THEN 'unknown_product'
            WHEN coalesce(email, '') NOT LIKE '%@%' THEN 'unknown_customer'
            WHEN order_date IS NULL THEN 'bad_date'
            WHEN year(order_date) NOT IN (2024, 2025) THEN 'outside_calendar' END AS reason
    FROM ({CONFORM_SALES}) s LEFT JOIN ({PRODUCT_CODE_MAP}) USING (source_system, product_key)
)"""

FACT_SALES_REJECTS = (
    f"SELECT * EXCLUDE (sku_oficial) FROM {VALIDATED_SALES} WHERE reason IS NOT NULL"
)

_MAPPING = """(
    SELECT DISTINCT ON (codigo_alt) * FROM mapping_entries
    WHERE codigo_alt <> '' AND sku <> '' ORDER BY entry_id DESC
)"""

STORED_CODE_MAP = f"""
SELECT source_system, source_key AS source_code, source_key AS sku_oficial, name AS descripcion,
    true AS activo
FROM store_products
WHERE source_system = 'MSSQL_SRC' OR (source_system = 'MySQL' AND NOT EXISTS {_MAPPING})
UNION ALL
SELECT 'MySQL', codigo_alt, sku, coalesce(nullif(nombre, ''), 'Sin descripcion'), true
FROM {_MAPPING}
"""

DIM_PRODUCT_PRIORITY_MERGE = f"""
WITH candidates AS (
    SELECT p.*, coalesce(m.sku, source_key) AS code
    FROM store_products p
    LEFT JOIN {_MAPPING} m ON source_system = 'MySQL' AND m.codigo_alt = source_key
    WHERE source_system IN ('MSSQL_SRC', 'MySQL')
), winners AS (
    SELECT *, bool_or(source_system = 'MySQL') OVER (PARTITION BY code) AS stored_first
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY source_system = 'MySQL', product_id) = 1
)
SELECT code, row_number() OVER (ORDER BY stored_first DESC, code) AS product_number,
    coalesce(name, 'SIN_NOMBRE') AS name, coalesce(category, 'SIN_CATEGORIA') AS category,
    source_system, if(stored_first, 'updated', 'inserted') AS outcome
FROM winners
"""

PRODUCT_GET_OR_CREATE = f"""
WITH products AS (
    SELECT product_id, source_system, source_key, {upper_key("sku")} AS sku,
        [coalesce({lower_key("name")}, ''), coalesce({lower_key("category")}, '')] AS name_key
    FROM store_products
), leading_store AS (
    SELECT source_key AS code, name_key FROM products WHERE source_system = 'MSSQL_SRC'
), coded AS (
    SELECT product_id, sku AS code, name_key,
        if(sku IN (SELECT code FROM leading_store)
            OR product_id > min(product_id) OVER (PARTITION BY sku), 'by_sku', 'created') AS outcome
    FROM products WHERE source_system = 'SUPABASE' AND sku IS NOT NULL
), dimension AS (
    FROM leading_store UNION ALL SELECT code, name_key FROM coded WHERE outcome = 'created'
), uncoded AS (
    SELECT product_id, min(product_id) OVER (PARTITION BY name_key) AS creator,
        (SELECT min(code) FROM dimension d WHERE d.name_key = p.name_key) AS code
    FROM products p WHERE source_system = 'SUPABASE' AND sku IS NULL
), services AS (
    SELECT *, dense_rank() OVER (ORDER BY creator) + (
        SELECT coalesce(max(try_cast(code[2:] AS int)), 0) FROM dimension
        WHERE regexp_full_match(code, 'S[0-9]{{4}}')) AS number
    FROM uncoded WHERE code IS NULL
)
SELECT product_id, code, outcome FROM coded
UNION ALL SELECT product_id, code, 'by_name' FROM uncoded WHERE code IS NOT NULL
UNION ALL SELECT product_id, if(number <= 9999, printf('S%04d', number), NULL),
    CASE WHEN number > 9999 THEN 'exhausted' WHEN product_id = creator THEN 'generated'
        ELSE 'by_name' END
FROM services
"""

DIM_TIME_EXTEND = f"""
SELECT day AS calendar_date, CAST(row_number() OVER (ORDER BY added, day) AS int) AS time_id,
    CAST(year(day) AS int) AS calendar_year, CAST(month(day) AS int) AS calendar_month,
    CAST(dayofmonth(day) AS int) AS calendar_day, added
FROM (
    SELECT day, year(day) NOT IN (2024, 2025) AS added
    FROM (
        SELECT DATE '2024-01-01' + CAST(range AS int) AS day FROM range(731)
        UNION SELECT order_date FROM {ORDERS}
        UNION SELECT CAST(fecha AS date) FROM doc_orders
        UNION SELECT sale_date FROM fact_history
    )
    WHERE day IS NOT NULL
)
"""

DIM_CHANNEL_DISCOVER = f"""
WITH named AS (
    SELECT {channel_name("channel")} AS name, 1 AS orders, NULL AS fixed_id FROM {ORDERS}
    UNION ALL SELECT {channel_name("canal")}, 1, NULL FROM (SELECT DISTINCT * FROM doc_orders)
    UNION ALL
    VALUES ('WEB', 0, 1), ('TIENDA', 0, 2), ('APP', 0, 3), ('PARTNER', 0, 4), ('TELEFONO', 0, 5)
)
SELECT name, CAST(row_number() OVER (ORDER BY max(fixed_id) NULLS LAST, name) AS int) AS channel_id,
    {channel_type("name")} AS channel_type, CAST(sum(orders) AS bigint) AS order_count
FROM named GROUP BY name
"""

DIM_ORDER_TOTALS = f"""
SELECT * FROM (
    SELECT source_system, order_key, {total(LINE_AMOUNT)} AS total_amount
    FROM (({EXTRACT_RELATIONAL_SOURCES}) UNION ALL BY NAME ({EXTRACT_GRAPH_SOURCE}))
    GROUP BY source_system, order_key
    UNION ALL
    SELECT source_system, CAST(order_id AS varchar), amount FROM {ORDERS}
    WHERE source_system = 'SUPABASE'
    UNION ALL
    SELECT DISTINCT 'MongoDB', order_key, total FROM doc_orders
)
WHERE total_amount > 0
"""

ORDER_KEY_TRACKING = f"""
SELECT order_id, source_system,
    row_number() OVER (ORDER BY first_run, source_system, order_id) AS warehouse_order_id,
        first_run,
    {to_usd("coalesce(summed, 0)", upper_key("currency"))} AS total_usd
FROM (SELECT *, if(loaded_at < '2025-01-01', 1, 2) AS first_run FROM {ORDERS})
LEFT JOIN (SELECT order_id, sum({LINE_AMOUNT}) AS summed FROM {DETAILS} GROUP BY 1) USING (order_id)
LEFT JOIN {DAILY_RATES} ON rate_date = order_date
"""

ORDER_TOTAL_BAND_MATCH = f"""
WITH amounts AS (
    SELECT order_id, CAST({to_usd("amount", scale=4)} AS decimal(24,4)) AS amount
    FROM {ORDERS} o LEFT JOIN {DAILY_RATES} ON rate_date = order_date
    WHERE o.amount IS NOT NULL
), totals AS (
    SELECT DISTINCT {to_money("amount")} AS stored_total FROM amounts WHERE amount > 0
)
SELECT order_id, amount, stored_total,
    CAST(count(stored_total) OVER (PARTITION BY order_id) AS int) AS match_count,
    count(stored_total) OVER (PARTITION BY stored_total) AS sharing_orders
FROM amounts LEFT JOIN totals ON stored_total > amount - 0.01 AND stored_total < amount + 0.01
"""

RESOLVE_PRODUCT_IDENTIFIERS = f"""
WITH claims AS (
    SELECT code AS identifier, product_id,
        CASE code WHEN source_key THEN 'source_key' WHEN codigo_mongo THEN 'codigo_mongo'
            WHEN sku THEN 'sku' ELSE 'codigo_alt' END AS matched_on
    FROM (
        SELECT DISTINCT *, unnest([source_key, codigo_mongo, sku, codigo_alt]) AS code
        FROM store_products WHERE source_system = 'MongoDB'
    )
)
SELECT order_key, item_no, identifier, product_id, coalesce(matched_on, 'unresolved') AS matched_on,
    count(product_id) OVER (PARTITION BY order_key, item_no) AS candidate_count
FROM (SELECT order_key, item_no, {ITEM_IDENTIFIER} AS identifier FROM {DOCUMENT_ITEMS})
LEFT JOIN claims USING (identifier)
QUALIFY row_number() OVER (
    PARTITION BY order_key, item_no ORDER BY claims.matched_on <> 'source_key', product_id) = 1
"""

PRODUCT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE ties AS (
    SELECT 'product ' || product_id AS a,
        'code ' || unnest([{upper_key("sku")}, {upper_key("codigo_alt")},
            {upper_key("codigo_mongo")}])
            AS b
    FROM store_products
    UNION SELECT 'code ' || {upper_key("codigo_alt")}, 'code ' || {upper_key("sku")}
    FROM mapping_entries
), links AS (
    SELECT a, b FROM ties UNION SELECT b, a FROM ties
), reached AS (
    SELECT product_id, 'product ' || product_id AS node FROM store_products
    UNION SELECT product_id, b FROM reached JOIN links ON a = node
)
SELECT r.product_id, min(p.product_id) AS cluster_id, count(*) AS cluster_size,
    CAST(count(DISTINCT source_system) AS int) AS source_count
FROM reached r JOIN store_products p ON node = 'product ' || p.product_id
GROUP BY r.product_id
"""

UNLISTED_PRODUCT_CODES = f"""
SELECT source_system, product_key, count(*) AS line_count, min(order_date) AS first_sold,
    max(order_date) AS last_sold
FROM ({CONFORM_SALES})
ANTI JOIN (
    SELECT source_system, source_key AS product_key FROM store_products
    UNION ALL SELECT 'NEO4J', node_key FROM {nodes("Producto")}
) USING (source_system, product_key)
WHERE product_key IS NOT NULL
GROUP BY source_system, product_key
"""
