"""DuckDB reference SQL for the exchange rate and currency conversion queries."""

from starloom.functions.sql import (
    DAILY_RATES,
    DETAILS,
    LINE_AMOUNT,
    ORDERS,
    parse_amount,
    parse_date,
    to_usd,
    to_money,
    divide_rounded,
    total,
    trimmed,
    upper_key,
)

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"


def observations(response_kind: str) -> str:
    """Build a subquery of the valid observations in responses of the given kind.

    Truncated response bodies are detected by their missing closing root tag and skipped.
    """
    return f"""(
        SELECT response_id, fetched_at, place, {parse_date("written")} AS rate_date,
            {parse_amount("number", 6)} AS rate
        FROM (
            SELECT *, regexp_extract(element, '<DES_FECHA>([^<]*)</DES_FECHA>', 1) AS written,
                regexp_extract(element, '<NUM_VALOR>([^<]*)</NUM_VALOR>', 1) AS number
            FROM (
                SELECT response_id, fetched_at, unnest(elements) AS element,
                    generate_subscripts(elements, 1) AS place
                FROM (
                    SELECT *, string_split(body, '<INGC011_CAT_INDICADORECONOMIC>') AS elements
                    FROM rate_responses WHERE kind = '{response_kind}' AND body LIKE '%</Datos>'
                )
            )
        )
        WHERE regexp_full_match(written, '.{{10}}T{_TIME_PATTERN}:[0-5][0-9][+-]{_TIME_PATTERN}')
            AND rate_date IS NOT NULL AND rate > 0
    )"""


def merged_rates(observations_sql: str) -> str:
    """Build a query that merges the latest observation per date into the stored rates."""
    return f"""
    SELECT rate_date, from_currency, to_currency, coalesce(new.rate, old.rate) AS rate,
        if(new.rate IS NULL, origin, 'BCCR') AS origin,
        CASE WHEN new.rate IS NULL THEN 'kept' WHEN old.rate IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
    FROM exchange_rates old
    FULL JOIN (
        SELECT DISTINCT ON (rate_date) rate_date, 'CRC' AS from_currency, 'USD' AS to_currency, rate
        FROM {observations_sql} ORDER BY fetched_at DESC, response_id DESC, place DESC
    ) new USING (rate_date, from_currency, to_currency)
    """


RATE_HISTORY_LOAD = merged_rates(observations("history"))

RATE_CALENDAR = """
WITH days AS (
    SELECT from_currency, to_currency, max(rate_date) AS last_day,
        CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS date)
            AS calendar_date
    FROM exchange_rates GROUP BY from_currency, to_currency
)
SELECT d.from_currency, d.to_currency, calendar_date, rate_date AS quoted_on, rate,
    CAST(calendar_date - rate_date AS int) AS age_days, calendar_date = last_day AS is_latest
FROM days d ASOF JOIN exchange_rates r
    ON d.from_currency = r.from_currency AND d.to_currency = r.to_currency
    AND calendar_date >= rate_date
"""

RATE_FETCH_WINDOWS = f"""
WITH days AS (
    SELECT DATE '2023-01-01' + CAST(range AS int) AS day, range // 181 AS part FROM range(1096)
)
SELECT min(day) AS window_start, max(day) AS window_end,
    CAST(count(DISTINCT day) AS int) AS day_count,
    CAST(count(DISTINCT day) FILTER (WHERE rate IS NULL) AS int) AS missing_days,
    count(order_id) FILTER (WHERE rate IS NULL) AS waiting_orders
FROM days
LEFT JOIN {DAILY_RATES} ON rate_date = day
LEFT JOIN {ORDERS} ON order_date = day AND {upper_key("currency")} = 'CRC'
GROUP BY part
"""

RATE_COVERAGE = f"""
SELECT period, count(*) AS sale_count, count(rate) AS with_rate,
    count(*) - count(rate) AS without_rate, 100 * count(rate) / count(*) AS with_rate_pct
FROM (
    SELECT unnest([coalesce(strftime(sale_date, '%Y-%m'), 'unknown'), 'all']) AS period, rate
    FROM fact_history LEFT JOIN {DAILY_RATES} ON rate_date = sale_date
)
GROUP BY period
"""

DAILY_SALES_BOTH_CURRENCIES = f"""
SELECT sale_date, count(*) AS sale_count, {total("line_total_usd")} AS total_usd, rate,
    {to_money("sum(line_total_usd) * rate")} AS total_crc
FROM fact_history JOIN {DAILY_RATES} ON rate_date = sale_date
GROUP BY sale_date, rate
"""

_DATED_LINES = f"""(
    SELECT detail_id, upper({trimmed("currency")}) AS currency, order_date, quantity, unit_price
    FROM {DETAILS} JOIN {ORDERS} USING (order_id)
)"""

FX_MISSING = (
    "NOT coalesce(currency = 'USD' OR (currency = 'CRC' AND rate IS NOT NULL), false)"
)

FX_EXACT_CONVERSION = f"""
SELECT detail_id, currency, order_date, rate,
    CAST({to_usd("unit_price")} AS decimal(18,2)) AS unit_price_usd,
    {to_usd(LINE_AMOUNT)} AS line_total_usd, {FX_MISSING} AS fx_missing
FROM {_DATED_LINES} LEFT JOIN {DAILY_RATES} ON rate_date = order_date
"""

FX_ASOF_CONVERSION = f"""
SELECT detail_id, currency, order_date, rate_date, rate,
    {divide_rounded(LINE_AMOUNT, "rate")} AS line_total_usd
FROM (
    SELECT l.*, rate_date, if(currency = 'USD', 1, rate) AS rate
    FROM {_DATED_LINES} l
    ASOF LEFT JOIN (FROM exchange_rates WHERE to_currency = 'USD' AND from_currency <> 'USD')
        ON from_currency = currency AND order_date >= rate_date
)
"""

FX_STRICT_CONVERSION = f"""
SELECT order_id, order_date, rate,
    CASE WHEN amount IS NULL THEN 'bad_amount' WHEN order_date IS NULL THEN 'bad_date'
        WHEN rate IS NULL THEN 'no_rate' WHEN currency IN ('USD', 'CRC') THEN 'ok'
        ELSE 'unknown_currency' END AS status,
    if(status = 'ok', {to_usd("amount")}, NULL) AS total_usd
FROM {ORDERS} LEFT JOIN {DAILY_RATES} ON rate_date = order_date
"""

RATE_REVISION_RESTATEMENT = f"""
SELECT *, {to_money("new_usd - old_usd")} AS change_usd
FROM (
    SELECT DISTINCT order_key, CAST(fecha AS date) AS order_date, old.rate AS old_rate,
        new.rate AS new_rate, {divide_rounded("total", "old.rate")} AS old_usd,
        {divide_rounded("total", "new.rate")} AS new_usd
    FROM doc_orders
    LEFT JOIN {DAILY_RATES} old ON old.rate_date = CAST(fecha AS date)
    JOIN ({RATE_HISTORY_LOAD}) new
        ON new.rate_date = CAST(fecha AS date) AND from_currency = 'CRC' AND to_currency = 'USD'
    WHERE coalesce(moneda, '') IN ('', 'CRC')
)
WHERE new_usd IS NOT NULL AND new_usd IS DISTINCT FROM old_usd
"""

LATEST_SALES_BOTH_CURRENCIES = f"""
SELECT CAST(row_number() OVER (ORDER BY sale_id DESC) AS int) AS rank_no, sale_id, sale_date,
    product_id, unit_price_usd, line_total_usd, rate,
    {to_money(to_money("unit_price_usd") + " * rate")} AS unit_price_crc,
    {to_money(to_money("line_total_usd") + " * rate")} AS line_total_crc
FROM fact_history JOIN {DAILY_RATES} ON rate_date = sale_date
QUALIFY rank_no <= 10
"""

FX_PAIR_CONVERSION = f"""
WITH asked AS (
    SELECT order_id, target_currency, upper({trimmed("currency")}) AS currency, order_date, amount
    FROM {ORDERS},
        (SELECT 'USD' AS target_currency UNION SELECT from_currency FROM exchange_rates)
), rated AS (
    SELECT asked.*, if(currency = 'USD', 1, own.rate) AS source_rate,
        if(target_currency = 'USD', 1, wanted.rate) AS target_rate
    FROM asked
    ASOF LEFT JOIN exchange_rates own
        ON own.from_currency = currency AND own.rate_date <= order_date
    ASOF LEFT JOIN exchange_rates wanted
        ON wanted.from_currency = target_currency AND wanted.rate_date <= order_date
)
SELECT *, CAST(if(currency = target_currency, amount,
    {divide_rounded("CAST(amount * 100 AS decimal(20,0)) * target_rate", "source_rate", 0)} * 0.01
) AS decimal(38,2)) AS converted_amount
FROM rated
"""
