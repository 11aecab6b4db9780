"""Tests for exchange rate storage and currency conversion. Feed responses are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.currency import conversion, rates
from starloom.errors import DataError
from starloom.sources.landing import LANDING_TABLES
from starloom.sources.rate_feed import OBSERVATION_FIELD
from tests.support import create_df, collect_tuples


def date_in_may(day: int) -> date:
    return date(2024, 5, day)


@pytest.fixture
def stored(spark):
    quotes = [(2, "CRC", 500), (5, "CRC", 510), (3, "EUR", 2)]
    rows = [
        (date_in_may(day), currency, "USD", Decimal(rate), "MANUAL")
        for day, currency, rate in quotes
    ]
    return create_df(spark, LANDING_TABLES["exchange_rates"].columns, rows)


def test_load_history_upserts_rates_and_preserves_ids(spark, stored, warehouse):
    observations_xml = "".join(
        f"<{OBSERVATION_FIELD}><DES_FECHA>{date_in_may(day)}T00:00:00-06:00</DES_FECHA>"
        f"<NUM_VALOR>{value}</NUM_VALOR></{OBSERVATION_FIELD}>"
        for day, value in ((1, "499"), (2, "501.5"), (5, "0"))
    )
    bodies = enumerate(
        (f"<Datos>{observations_xml}</Datos>", f"<Datos>{observations_xml}")
    )
    responses = [
        (response_id, "history", datetime(2025, 1, 1), body)
        for response_id, body in bodies
    ]
    rates.upsert_manual_rates(warehouse, stored)
    rates.promote_rates(warehouse)
    responses_df = create_df(spark, LANDING_TABLES["rate_responses"].columns, responses)
    assert rates.load_history(warehouse, responses_df) == {
        "malformed_body": 1,
        "rate_not_positive": 1,
    }
    assert collect_tuples(
        warehouse.read("dim_exchange_rate"), "rate_id", "rate_date", "rate"
    ) == [
        (1, date_in_may(2), 501.5),
        (2, date_in_may(3), 2),
        (3, date_in_may(5), 510),
        (4, date_in_may(1), 499),
    ]


def test_looks_up_rates_by_currency_pair(stored):
    assert collect_tuples(rates.get_latest_rate(stored), "rate_date", "rate") == [
        (date_in_may(5), 510)
    ]
    assert collect_tuples(rates.get_latest_rate(stored, "MXN")) == []
    assert collect_tuples(
        rates.get_rates_between(stored, date_in_may(2), date_in_may(4))
    ) == [(date_in_may(2), 500)]


def test_asof_join_never_uses_future_rates(spark, stored):
    expected = {
        ("CRC", date_in_may(1)): None,
        ("CRC", date_in_may(2)): 500,
        ("CRC", date_in_may(4)): 500,
        ("CRC", date(9999, 12, 31)): 510,
        ("CRC", None): None,
        ("EUR", date_in_may(4)): 2,
        ("USD", None): 1,
        (None, date_in_may(4)): None,
    }
    lines_df = create_df(spark, "currency string, order_date date", expected)
    result_df = rates.with_asof_rate(lines_df, stored)
    assert {
        (row.currency, row.order_date): row.rate for row in result_df.collect()
    } == expected


def test_fail_on_reject_aborts_conversion_without_writing(spark, stored, warehouse):
    schema = (
        "order_id bigint, order_date date, currency string, total_amount decimal(18,2)"
    )
    orders_df = create_df(
        spark, schema, [(day, date_in_may(day), "CRC", Decimal(1000)) for day in (2, 3)]
    )
    with pytest.raises(DataError, match="order 3 cannot be converted: no_rate"):
        conversion.convert_orders(warehouse, orders_df, stored, fail_on_reject=True)
    assert not warehouse.folders("converted_orders")
