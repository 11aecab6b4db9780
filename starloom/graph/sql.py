"""DuckDB reference SQL defining the expected results of the graph queries."""

from starloom.functions.sql import (
    EDGES,
    ORDER_REQUESTS,
    parse_amount,
    parse_date,
    first_non_empty,
    parse_integer,
    nodes,
    json_property,
    distinct_requests,
    total,
    trimmed,
)

_NEWEST_FIRST = "received_at DESC NULLS LAST, request_id DESC"
_PRODUCT_KEYS = f"(SELECT node_key FROM {nodes('Producto')})"

_MEMBERSHIPS = f"""(
    SELECT DISTINCT from_key AS product_key, to_key AS category FROM {EDGES}
    WHERE edge_type = 'PERTENECE_A'
)"""

_PRODUCTS = f"""(
    SELECT node_key AS product_key, {json_property("props_json", "nombre")} AS name FROM {nodes("Producto")}
)"""

_LINKS = f"""(
    SELECT DISTINCT unnest([from_key, to_key]) AS a, unnest([to_key, from_key]) AS b
    FROM graph_edges
    WHERE edge_type = 'EQUIVALE_A' AND from_key IN {_PRODUCT_KEYS} AND to_key IN {_PRODUCT_KEYS}
)"""

GRAPH_ORDERS_NESTED = f"""
WITH items AS (
    SELECT from_key AS order_key, product_key, name, category,
        {parse_integer(json_property("props_json", "cantidad"))} AS quantity,
        {parse_amount(json_property("props_json", "precio_unit"))} AS unit_price
    FROM {EDGES} JOIN {_PRODUCTS} ON product_key = to_key
    LEFT JOIN {_MEMBERSHIPS} USING (product_key)
    WHERE edge_type IN ('CONTIENE', 'CONTIENTE')
), nested AS (
    SELECT order_key,
        list(struct_pack(product_key, name, category, quantity, unit_price)
            ORDER BY product_key, category NULLS FIRST, quantity NULLS FIRST,
                unit_price NULLS FIRST)
            AS order_items
    FROM items GROUP BY order_key
), placed AS (
    SELECT DISTINCT from_key AS customer_key, to_key AS order_key,
        {parse_date(json_property("o.props_json", "fecha"))} AS order_date
    FROM graph_edges
    JOIN {nodes("Cliente")} c ON c.node_key = from_key
    JOIN {nodes("Orden")} o ON o.node_key = to_key
    WHERE edge_type = 'REALIZO'
)
SELECT placed.*,
    row_number() OVER (PARTITION BY customer_key ORDER BY order_date DESC NULLS LAST, order_key)
        AS recency,
    coalesce(order_items, []) AS order_items
FROM placed LEFT JOIN nested USING (order_key)
"""

GRAPH_PRODUCTS_BY_CATEGORY = f"""
SELECT product_key, category, name,
    row_number() OVER (ORDER BY name NULLS LAST, product_key, category) AS list_position,
    count(*) OVER (PARTITION BY category) AS category_size
FROM {_MEMBERSHIPS} JOIN {_PRODUCTS} USING (product_key)
JOIN {nodes("Categoria")} ON node_key = category
"""

EQUIVALENT_PRODUCTS = f"""
WITH links AS {_LINKS}
SELECT a AS product_key, b AS equivalent_key, min(hops) AS hops
FROM (SELECT a, b, 1 AS hops FROM links UNION SELECT x.a, y.b, 2
    FROM links x JOIN links y ON x.b = y.a)
WHERE a <> b
GROUP BY a, b
"""

EQUIVALENCE_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED {_LINKS}, reached AS (
    SELECT node_key AS product_key, node_key FROM {_PRODUCT_KEYS}
    UNION SELECT product_key, b FROM reached JOIN links ON a = node_key
)
SELECT product_key, min(node_key) AS group_key, count(*) AS group_size FROM reached GROUP BY 1
"""

GRAPH_CENSUS = """
SELECT 'node' AS kind, node_label AS type_name, count(*) AS row_count,
    count(DISTINCT (node_key, props_json)) AS distinct_count,
    count(*) FILTER (WHERE
        NOT EXISTS (FROM graph_edges WHERE from_label = node_label AND from_key = node_key)
        AND NOT EXISTS (FROM graph_edges WHERE to_label = node_label AND to_key = node_key))
        AS loose_count
FROM graph_nodes GROUP BY node_label
UNION ALL
SELECT 'edge', edge_type, count(*),
    count(DISTINCT (from_label, from_key, to_label, to_key, props_json)),
    count(*) FILTER (WHERE
        NOT EXISTS (FROM graph_nodes WHERE node_label = from_label AND node_key = from_key)
        OR NOT EXISTS (FROM graph_nodes WHERE node_label = to_label AND node_key = to_key))
FROM graph_edges GROUP BY edge_type
"""


def _node_versions(node_label: str, endpoint: str) -> str:
    """Build a subquery that unions stored nodes and their requests as successive node versions."""
    return f"""(
        SELECT node_key, props_json AS state, NULL AS received_at, NULL AS request_id
        FROM {nodes(node_label)}
        UNION ALL
        SELECT {json_property("body", "id")} AS id, body, received_at, request_id FROM {distinct_requests(endpoint)}
        WHERE id <> ''
    )"""


def _latest_value(name: str, condition: str = "true") -> str:
    value = json_property("state", name)
    return (
        f"first({value} ORDER BY {_NEWEST_FIRST}) FILTER (WHERE {condition}) AS {name}"
    )


def _latest_non_null(name: str) -> str:
    return _latest_value(name, f"{json_property('state', name)} IS NOT NULL")


_UPSERT_OUTCOME = """CASE WHEN count(request_id) = count(*) THEN 'inserted'
    WHEN count(request_id) > 0 THEN 'updated' ELSE 'kept' END AS outcome"""

GRAPH_CUSTOMER_UPSERT = f"""
SELECT node_key, {_latest_non_null("nombre")}, {_latest_non_null("genero")}, {_latest_non_null("pais")},
    count(request_id) AS request_count, {_UPSERT_OUTCOME}
FROM {_node_versions("Cliente", "customer")}
GROUP BY node_key
"""

GRAPH_PRODUCT_UPSERT = f"""
WITH states AS {_node_versions("Producto", "product")}, filed AS (
    SELECT product_key AS node_key, list(category ORDER BY category) AS categories
    FROM (
        FROM {_MEMBERSHIPS}
        UNION SELECT node_key, coalesce({json_property("state", "categoria")}, 'Sin categoria') FROM states
        WHERE request_id IS NOT NULL
    )
    GROUP BY 1
)
SELECT node_key, {_latest_value("nombre")}, {_latest_value("categoria")}, {_latest_value("sku")},
    {_latest_value("codigo_alt")}, {_latest_value("codigo_mongo")},
    coalesce(any_value(categories), []) AS categories, {_UPSERT_OUTCOME}
FROM states LEFT JOIN filed USING (node_key)
GROUP BY node_key
"""

LINK_EQUIVALENT_PRODUCTS = f"""
SELECT from_key, to_key, bool_and(is_new) AS is_new
FROM (
    SELECT from_key, to_key, false AS is_new FROM {EDGES} WHERE edge_type = 'EQUIVALE_A'
    UNION ALL
    SELECT unnest([a, b]), unnest([b, a]), true
    FROM (SELECT {json_property("body", "id")} AS a, {json_property("body", "equivalenteId")} AS b
        FROM {distinct_requests("link")})
    WHERE a IN {_PRODUCT_KEYS} AND b IN {_PRODUCT_KEYS}
)
GROUP BY from_key, to_key
"""

_FALLBACK_PRODUCT_ID = "'prod-' || request_id || '-' || (place - 1)"
_CUSTOMER_IDS = (
    json_property("body", "cliente.id"),
    json_property("body", "cliente.clienteId"),
    "'cli-' || request_id",
)
_PRODUCT_IDS = (
    json_property("item", "productoId"),
    json_property("item", "id"),
    json_property("item", "sku"),
)

GRAPH_ORDER_UPSERT = f"""
WITH orders AS {ORDER_REQUESTS}, items AS (
    SELECT request_id, order_key, unnest(elements) AS item,
        generate_subscripts(elements, 1) AS place
    FROM (SELECT *, json_extract(body, '$.items[*]') AS elements FROM orders)
), headers AS (
    SELECT DISTINCT ON (order_key) order_key, {first_non_empty(*_CUSTOMER_IDS)} AS customer_key,
        channel, currency
    FROM orders ORDER BY {_NEWEST_FIRST}
)
SELECT DISTINCT order_key,
    {first_non_empty(*_PRODUCT_IDS, _FALLBACK_PRODUCT_ID)}
        AS product_key,
    coalesce(nullif({parse_integer(json_property("item", "cantidad"))}, 0), 1) AS quantity,
    coalesce(nullif({parse_amount(json_property("item", "precio_unit"))}, 0),
        nullif({parse_amount(json_property("item", "precioUnit"))}, 0),
        nullif({parse_amount(json_property("item", "precio"))}, 0), 0) AS unit_price,
    customer_key, channel, currency
FROM items JOIN headers USING (order_key)
"""

PROPERTY_GRAPH_EXPORT = f"""
SELECT 'CONTIENE' AS edge_type, 'Orden' AS from_label, CAST(order_id AS varchar) AS from_key,
    'Producto' AS to_label, CAST(product_id AS varchar) AS to_key,
    CAST(sum(quantity) AS bigint) AS quantity, {total("line_total_usd")} AS total_usd
FROM fact_history JOIN store_products USING (product_id) GROUP BY order_id, product_id
UNION
SELECT 'REALIZO', 'Cliente', CAST(customer_id AS varchar), 'Orden', CAST(order_id AS varchar),
    NULL, NULL
FROM fact_history JOIN store_customers USING (customer_id)
UNION
SELECT 'PERTENECE_A', 'Producto', CAST(product_id AS varchar), 'Categoria', {trimmed("category")},
    NULL, NULL
FROM store_products WHERE {trimmed("category")} <> ''
"""

GRAPH_CUSTOMERS_BY_NAME = f"""
SELECT *, row_number() OVER (ORDER BY name NULLS LAST, customer_key) AS list_position
FROM (
    SELECT node_key AS customer_key, {json_property("props_json", "nombre")} AS name,
        {json_property("props_json", "genero")} AS gender, {json_property("props_json", "pais")} AS country,
        (SELECT count(DISTINCT to_key) FROM graph_edges
         WHERE edge_type = 'REALIZO' AND from_key = node_key) AS order_count
    FROM {nodes("Cliente")}
)
"""
