"""DuckDB equivalents of the column expressions, used by each package's `sql` module.

Those modules provide reference SQL for their sibling `queries` modules, over views named after the
landing tables. They share no code with the Spark jobs, and the tests compare the two results.
"""


def trimmed(expr: str) -> str:
    """Trim leading and trailing spaces."""
    return f"trim({expr}, ' ')"


def lower_key(expr: str) -> str:
    """Trim and lowercase a string, returning null if blank."""
    return f"nullif(lower({trimmed(expr)}), '')"


def upper_key(expr: str) -> str:
    """Trim and uppercase a string, returning null if blank."""
    return f"nullif(upper({trimmed(expr)}), '')"


def label(expr: str) -> str:
    """Normalize a reporting label: trim, uppercase and default to 'UNKNOWN'."""
    return f"coalesce({upper_key(expr)}, 'UNKNOWN')"


def channel_name(expr: str) -> str:
    """Map a source channel to its canonical warehouse name."""
    return f"if({label(expr)} = 'ONLINE', 'WEB', {label(expr)})"


def channel_id(name: str) -> str:
    """Return the ID of a predefined channel, defaulting to 1 (web)."""
    return (
        f"CASE {name} WHEN 'TIENDA' THEN 2 WHEN 'APP' THEN 3 WHEN 'PARTNER' THEN 4 "
        "WHEN 'TELEFONO' THEN 5 ELSE 1 END"
    )


def channel_type(name: str) -> str:
    """Map a channel name to its type, defaulting to 'Other'."""
    return (
        f"CASE {name} WHEN 'WEB' THEN 'Website' WHEN 'APP' THEN 'App' "
        "WHEN 'PARTNER' THEN 'Partner' ELSE 'Other' END"
    )


def first_non_empty(*exprs: str) -> str:
    """Return the first string that is neither null nor empty."""
    return "coalesce(" + ", ".join(f"nullif({expr}, '')" for expr in exprs) + ")"


def parse_date(expr: str) -> str:
    """Parse the first ten characters as a yyyy-MM-dd date."""
    return (
        f"if(regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND left({expr}, 4) <> '0000', try_cast(left({expr}, 10) AS date), NULL)"
    )


def parse_amount(expr: str, scale: int = 2) -> str:
    """Parse a plain decimal number, rounded to `scale` places."""
    return (
        f"if(regexp_full_match({expr}, ' *-?[0-9]{{1,12}}([.][0-9]+)? *'), "
        f"try_cast({expr} AS decimal(18,{scale})), NULL)"
    )


def parse_integer(expr: str) -> str:
    """Parse an integer of at most nine digits."""
    return f"if(regexp_full_match({expr}, ' *-?[0-9]{{1,9}} *'), try_cast({expr} AS int), NULL)"


def json_property(expr: str, path: str) -> str:
    """Extract a property from a JSON string, returning null if the JSON is malformed."""
    return f"json_extract_string(if(json_valid({expr}), {expr}, NULL), '$.{path}')"


def to_money(amount: str) -> str:
    """Round an amount to cents."""
    return f"CAST({amount} AS decimal(38,2))"


def total(amount: str, condition: str = "true") -> str:
    """Sum an amount over rows matching `condition`, returning 0 if there are no non-null values."""
    return to_money(f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)")


def divide_rounded(amount: str, divisor: str, scale: int = 2) -> str:
    """Divide exactly using integer arithmetic, rounding half away from zero."""
    numerator = f"CAST(CAST({amount} AS decimal(30,6)) * 1000000 AS hugeint)"
    denominator = f"CAST(CAST({divisor} AS decimal(30,6)) * 1000000 AS hugeint)"
    quotient = f"sign({numerator}) * ((2 * abs({numerator}) * {10**scale} + {denominator}) // (2 * {denominator}))"
    return f"CAST(CAST({quotient} AS decimal(30,0)) * {10**-scale:.{scale}f} AS decimal(38,{scale}))"


def to_usd(amount: str, currency: str = "currency", scale: int = 2) -> str:
    """Divide a CRC amount by `rate` if a rate exists, else pass the amount through."""
    return (
        f"if({currency} = 'CRC' AND rate IS NOT NULL, {divide_rounded(amount, 'rate', scale)}, "
        f"CAST({amount} AS decimal(38,{scale})))"
    )


LINE_AMOUNT = "quantity * CAST(unit_price AS decimal(28,2))"

DAILY_RATES = """(
    SELECT rate_date, rate FROM exchange_rates WHERE from_currency = 'CRC' AND to_currency = 'USD'
)"""

ORDERS = f"""(
    SELECT DISTINCT *, {parse_date("ordered_at")} AS order_date, {parse_amount("total")} AS amount
    FROM store_orders
)"""

DETAILS = f"""(
    SELECT DISTINCT * REPLACE ({parse_amount("unit_price")} AS unit_price) FROM store_order_details
)"""

DOCUMENT_ITEMS = """(
    SELECT * EXCLUDE (items), unnest(items) AS item,
        CAST(generate_subscripts(items, 1) - 1 AS int) AS item_no
    FROM (SELECT DISTINCT * FROM doc_orders)
)"""

ITEM_IDENTIFIER = first_non_empty(
    "item.producto_id", "item.equivalencias.sku", "item.equivalencias.alt", "item.sku"
)

EDGES = "(SELECT DISTINCT * FROM graph_edges WHERE from_key IS NOT NULL AND to_key IS NOT NULL)"


def nodes(node_label: str) -> str:
    """Build a subquery of the graph nodes with the given label."""
    return f"(SELECT node_key, props_json FROM graph_nodes WHERE node_label = '{node_label}')"


def distinct_requests(endpoint: str) -> str:
    """Build a subquery of the deduplicated requests for an endpoint."""
    return f"(SELECT DISTINCT * FROM api_requests WHERE endpoint = '{endpoint}')"


_ORDER_IDS = (
    json_property("body", "orden.id"),
    json_property("body", "orden.ordenId"),
    "'ord-' || request_id",
)

ORDER_REQUESTS = f"""(
    SELECT request_id, received_at, body,
        {first_non_empty(*_ORDER_IDS)} AS order_key,
        {first_non_empty(json_property("body", "orden.canal"), "'WEB'")} AS channel,
        {first_non_empty(json_property("body", "orden.moneda"), "'CRC'")} AS currency
    FROM {distinct_requests("order")}
    WHERE json_type(if(json_valid(body), body, NULL)) = 'OBJECT'
)"""
