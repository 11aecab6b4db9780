"""Expected results of the data profiles, quality checks and reconciliations, in DuckDB SQL."""

from starloom.currency.sql import FX_MISSING
from starloom.functions.sql import (
    DAILY_RATES,
    DETAILS,
    DOCUMENT_ITEMS,
    LINE_AMOUNT,
    ORDERS,
    to_usd,
    lower_key,
    to_money,
    nodes,
    total,
    trimmed,
)
from starloom.sources.sql import STAGED_SALES
from starloom.star.sql import VALIDATED_SALES

STAGING_READINESS_GATE = f"""
WITH stores AS (
    SELECT store,
        (SELECT count(*) FROM store_customers WHERE source_system = store) AS customers,
        (SELECT count(*) FROM store_products WHERE source_system = store) AS products,
        if(store = 'MongoDB', (SELECT count(*) FROM {DOCUMENT_ITEMS}),
            (SELECT count(*) FROM {DETAILS} WHERE source_system = store)) AS sales
    FROM unnest(['MSSQL_SRC', 'MySQL', 'SUPABASE', 'MongoDB']) AS named(store)
    UNION ALL
    SELECT 'NEO4J', (SELECT count(*) FROM {nodes("Cliente")}),
        (SELECT count(*) FROM {nodes("Producto")}),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM graph_edges)
         WHERE edge_type IN ('CONTIENE', 'CONTIENTE'))
)
SELECT coalesce(store, 'ALL') AS source_system, CAST(sum(customers) AS bigint) AS customer_count,
    CAST(sum(products) AS bigint) AS product_count, CAST(sum(sales) AS bigint) AS sales_count,
    sum(customers + sales) > 0 AS ready
FROM stores GROUP BY ROLLUP (store)
"""


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS row_count,
        count(*) - count(cell.text) AS null_count,
        count(*) FILTER (WHERE {trimmed("cell.text")} = '') AS blank_count,
        100 * count(cell.text) / count(*) AS filled_pct,
        min(day) AS min_date, max(day) AS max_date
    FROM (
        SELECT *, if(cell.type IN ('DATE', 'TIMESTAMP'), try_cast(cell.text AS date), NULL) AS day
        FROM (
            UNPIVOT (SELECT {{'text': CAST(COLUMNS(*) AS varchar), 'type': typeof(COLUMNS(*))}}
                FROM {table})
            ON COLUMNS(*) INTO NAME column_name VALUE cell
        )
    )
    GROUP BY column_name
    """


COLUMN_PROFILE = f"""
{_profile_sql("store_customers")} UNION ALL {_profile_sql("store_products")}
UNION ALL {_profile_sql("store_orders")} UNION ALL {_profile_sql("store_order_details")}
UNION ALL {_profile_sql("fact_history")}
"""

LOAD_LAG_BY_STAMP = """
SELECT loaded_at, count(*) AS sale_count, min(lag) AS min_lag_days, max(lag) AS max_lag_days,
    avg(lag) AS avg_lag_days, count(*) FILTER (WHERE lag > 1) AS late_count,
    count(*) OVER () = 1 AS single_stamp
FROM (SELECT loaded_at, CAST(CAST(loaded_at AS date) - sale_date AS int) AS lag FROM fact_history)
GROUP BY loaded_at
"""

CATEGORY_COMPLETENESS = f"""
SELECT source_system, count(*) AS product_count, count(*) FILTER (WHERE filed) AS with_category,
    count(*) FILTER (WHERE NOT filed) AS without_category
FROM (
    SELECT source_system, {lower_key("category")} IS NOT NULL AS filed FROM store_products
    UNION ALL
    SELECT 'NEO4J', EXISTS (
        FROM graph_edges
        WHERE edge_type IN ('PERTENECE_A', 'Perteneciente_A') AND from_key = node_key
            AND {trimmed("to_key")} <> '')
    FROM {nodes("Producto")}
)
GROUP BY source_system
"""

LATEST_ROWS_PREVIEW = f"""
SELECT d.source_system,
    CAST(row_number() OVER (PARTITION BY d.source_system ORDER BY detail_id DESC) AS int)
        AS rank_no,
    detail_id, order_id, ordered_at, name AS product_name, quantity, unit_price
FROM (SELECT DISTINCT * FROM store_order_details) d
LEFT JOIN {ORDERS} USING (order_id)
LEFT JOIN store_products USING (product_id)
QUALIFY rank_no <= 100
"""


def _violations_sql(table: str, row_id: str, **rules: str) -> str:
    rule_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    columns = f"'{table}' AS table_name, {row_id} AS row_id, unnest([{rule_exprs}]) AS rule_name"
    return f"SELECT {columns} FROM {table}"


def _duplicate_condition(key_expr: str, partition_by: str = "source_system") -> str:
    return f"count({key_expr}) OVER (PARTITION BY {partition_by}, {key_expr}) > 1"


def _orphan_condition(column: str, parent_table: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table})"


_VIOLATIONS = (
    _violations_sql(
        "store_customers",
        "customer_id",
        name_null="name IS NULL",
        name_length="length(name) > 100",
        email_null="email IS NULL",
        email_format="email NOT LIKE '%@%'",
        email_unique=_duplicate_condition(lower_key("email")),
    ),
    _violations_sql(
        "store_products",
        "product_id",
        name_null="name IS NULL",
        sku_unique=_duplicate_condition(lower_key("sku")),
    ),
    _violations_sql(
        "store_orders",
        "order_id",
        id_unique=_duplicate_condition("order_id"),
        customer_null="customer_id IS NULL",
        customer_exists=_orphan_condition("customer_id", "store_customers"),
        channel_allowed=(
            f"upper({trimmed('channel')}) NOT IN ('WEB', 'TIENDA', 'APP', 'PARTNER', 'TELEFONO')"
        ),
    ),
    _violations_sql(
        "store_order_details",
        "detail_id",
        id_unique=_duplicate_condition("detail_id"),
        order_exists=_orphan_condition("order_id", "store_orders"),
        product_null="product_id IS NULL",
        product_exists=_orphan_condition("product_id", "store_products"),
        quantity_null="quantity IS NULL",
        quantity_positive="quantity <= 0",
    ),
    _violations_sql(
        "fact_history",
        "sale_id",
        date_null="sale_date IS NULL",
        customer_exists=_orphan_condition("customer_id", "store_customers"),
        product_exists=_orphan_condition("product_id", "store_products"),
    ),
)

CONSTRAINT_VIOLATIONS = (
    f"FROM ({' UNION '.join(_VIOLATIONS)}) WHERE rule_name IS NOT NULL"
)

HEADER_TOTAL_CHECK = f"""
SELECT * FROM (
    SELECT order_id, o.source_system, amount AS header_total, {total(LINE_AMOUNT)} AS lines_total,
        {to_money("amount - lines_total")} AS difference, count(detail_id) AS line_count,
        CASE WHEN amount IS NULL THEN 'bad_total' WHEN line_count = 0 THEN 'no_lines'
            WHEN bool_or(
                product_id IS NULL OR coalesce(quantity, 0) <= 0 OR coalesce(unit_price, -1) < 0)
                THEN 'bad_line'
            WHEN difference <> 0 THEN 'mismatch' END AS finding
    FROM {ORDERS} o LEFT JOIN {DETAILS} USING (order_id)
    GROUP BY order_id, o.source_system, amount
)
WHERE finding IS NOT NULL
"""

DOCUMENT_ORDER_VALIDATION = f"""
SELECT order_key, rule_name, CAST(count(*) AS int) AS violation_count
FROM (
    SELECT order_key, unnest([
        if(client_id <> '', NULL, 'client_required'),
        if(canal IN ('Online', 'Tienda', 'Telefono'), NULL, 'channel_allowed'),
        if(moneda = 'CRC', NULL, 'currency_allowed'),
        if(total IS NULL, 'total_required', NULL),
        if(total % 1 <> 0, 'total_integer', NULL)]) AS rule_name
    FROM (SELECT DISTINCT * FROM doc_orders)
    UNION ALL
    SELECT order_key, unnest([
        if(item.producto_id <> '', NULL, 'product_required'),
        if(item.cantidad IS NULL, 'quantity_required', NULL),
        if(item.precio_unit IS NULL, 'price_required', NULL),
        if(item.precio_unit % 1 <> 0, 'price_integer', NULL)])
    FROM {DOCUMENT_ITEMS}
)
WHERE rule_name IS NOT NULL
GROUP BY order_key, rule_name
"""

SOURCE_RECONCILIATION = f"""
SELECT source_system, order_day, count(*) AS staged_lines,
    CAST(coalesce(sum(quantity), 0) AS bigint) AS staged_units,
    count(*) FILTER (WHERE reason IS NULL) AS fact_lines,
    CAST(coalesce(sum(quantity) FILTER (WHERE reason IS NULL), 0) AS bigint) AS fact_units,
    count(DISTINCT order_key) AS staged_orders,
    count(DISTINCT order_key) FILTER (WHERE NOT has_fact) AS lost_orders,
    count(DISTINCT order_key) FILTER (WHERE has_fact AND reason IS NOT NULL) AS partial_orders,
    count(reason) = 0 AS balanced
FROM (
    SELECT *, coalesce(strftime(order_date, '%Y-%m-%d'), 'unknown') AS order_day,
        bool_or(reason IS NULL) OVER (PARTITION BY source_system, order_date, order_key) AS has_fact
    FROM {VALIDATED_SALES}
)
GROUP BY source_system, order_day
"""

CURRENCY_CONVERSION_AUDIT = f"""
SELECT source_system, currency, count(*) AS staged_lines, {total("amount")} AS staged_amount,
    count(*) FILTER (WHERE is_fact) AS fact_lines, {total("amount", "is_fact")} AS fact_amount,
    {total("usd", "is_fact")} AS fact_usd, count(rate) FILTER (WHERE is_fact) AS rated_lines,
    count(*) FILTER (WHERE is_fact AND {FX_MISSING}) AS unconverted_lines,
    {to_money("sum(usd * rate) FILTER (WHERE is_fact AND currency = 'CRC')")} AS back_converted,
    {to_money("max(abs(usd * rate - amount)) FILTER (WHERE is_fact AND currency = 'CRC')")}
        AS worst_gap
FROM (
    SELECT *, reason IS NULL AS is_fact, {LINE_AMOUNT} AS amount, {to_usd(LINE_AMOUNT)} AS usd
    FROM {VALIDATED_SALES} LEFT JOIN {DAILY_RATES} ON rate_date = order_date
)
GROUP BY source_system, currency
"""

STORE_TABLE_COUNTS = """
WITH delivered(source_system, table_name, id) AS (
    SELECT source_system, 'customers', customer_id::varchar FROM store_customers
    UNION ALL SELECT source_system, 'products', product_id::varchar FROM store_products
    UNION ALL SELECT source_system, 'orders', order_id::varchar FROM store_orders
    UNION ALL SELECT source_system, 'details', detail_id::varchar FROM store_order_details
    UNION ALL SELECT 'MongoDB', 'orders', order_key FROM doc_orders
    UNION ALL SELECT 'MongoDB', 'details', generate_subscripts(items, 1) || ' ' || order_key
    FROM doc_orders
    UNION ALL SELECT 'NEO4J', CASE node_label WHEN 'Cliente' THEN 'customers'
        WHEN 'Producto' THEN 'products' WHEN 'Orden' THEN 'orders' END, node_key FROM graph_nodes
    UNION ALL SELECT 'NEO4J', 'details', to_json(edge)::varchar FROM graph_edges edge
    WHERE edge_type IN ('CONTIENE', 'CONTIENTE')
)
SELECT source_system, table_name, count(id) AS delivered_rows, count(DISTINCT id) AS distinct_rows
FROM (
    SELECT source_system, unnest(['customers', 'products', 'orders', 'details']) AS table_name
    FROM unnest(['MSSQL_SRC', 'MySQL', 'SUPABASE', 'MongoDB', 'NEO4J']) stores(source_system)
)
LEFT JOIN delivered USING (source_system, table_name)
GROUP BY source_system, table_name
"""

CURRENCY_PROFILE = f"""
SELECT source_system, stated_currency AS currency, count(*) AS line_count,
    count(DISTINCT order_key) AS order_count, {total(LINE_AMOUNT)} AS amount
FROM {STAGED_SALES}
GROUP BY source_system, stated_currency
"""
