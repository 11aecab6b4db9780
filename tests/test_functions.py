"""Tests for text and JSON parsers and money arithmetic. Malformed inputs are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starloom.functions import money, properties, text, vocabulary
from tests.support import create_df


def read(spark, parser, cases: dict) -> dict:
    df = create_df(spark, "text string", [(value,) for value in cases])
    return dict(df.select("text", parser(F.col("text"))).collect())


def round_exact(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(f"{unscaled if value >= 0 else -unscaled}e-{scale}")


PARSER_CASES = {
    text.date_text: {
        "2024-02-29": date(2024, 2, 29),
        "2024-12-31T23:59:59-06:00": date(2024, 12, 31),
        **dict.fromkeys(
            ("2023-02-29", "05/03/2024", "2024-3-1", " 2024-03-01", "", None)
        ),
    },
    text.amount_text: {
        " 7.5 ": Decimal("7.50"),
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        "0.00" + "4" * 60: Decimal("0.00"),
        "999999999999.999": Decimal("1000000000000.00"),
        **dict.fromkeys(
            ("1,250.00", "₡900", "1e3", "5.", ".5", "5\n", "1" * 13, "", None)
        ),
    },
    text.integer_text: {
        " -12 ": -12,
        "007": 7,
        **dict.fromkeys(("2.0", "1" * 10, "+1", None)),
    },
    text.request_date: {
        "86399999": date(1970, 1, 1),
        "1717200000000": date(2024, 6, 1),
        "2024/05/06 10:00": date(2024, 5, 6),
        **dict.fromkeys(("9" * 14, "ayer", None)),
    },
    text.id_list: {"5, 57,05,x,,1.5": [5, 57], "9" * 19: [], "": [], None: []},
    text.digits: {"SKU-00-42": "0042", "nada": "", None: None},
    vocabulary.channel_name: {
        " online": "WEB",
        "app": "APP",
        " ": "UNKNOWN",
        None: "UNKNOWN",
    },
    vocabulary.channel_id: {"TELEFONO": 5, "KIOSCO": 1, None: 1},
    vocabulary.gender_by_initial: {"Mujer": "M", "f": "F", " M": "O", None: "O"},
    vocabulary.gender_by_word: {"Mujer": "F", " HOMBRE ": "M", "X": "O", None: "O"},
    properties.json_object: {
        '{"a": 12500000.50, "b": 2.0, "c": null}': {
            "a": "12500000.50",
            "b": "2.0",
            "c": None,
        },
        '{"a": "say \\"1\\", 2}", "b": "caf\\u00e9"}': {
            "a": 'say "1", 2}',
            "b": "café",
        },
        **dict.fromkeys(
            ('{"a": 1', '{"a": 1} x', '{"a": 1},{"b": 2}', "{'a': 1}", "[]", "", None)
        ),
    },
}


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, reader):
    assert read(spark, reader, PARSER_CASES[reader]) == PARSER_CASES[reader]


def test_large_json_is_fully_parsed(spark):
    large_json = json.dumps(
        {"note": 'a "quote" 12, ' * 50_000, "list": [1.5] * 5000, "last": 7}
    )
    assert (
        read(spark, properties.json_object, {large_json: None})[large_json]["last"]
        == "7"
    )


def test_patch_preserves_other_properties_and_types(spark):
    original_json = '{"precio": 3.5, "tags": ["a", 1], "sku": "S", "nombre": "old"}'
    patched = read(
        spark,
        lambda col: properties.patch_properties(
            col, F.lit('{"nombre": "new"}'), erase=["sku"]
        ),
        dict.fromkeys((original_json, '{"cut', None)),
    )
    assert json.loads(patched.pop(original_json)) == {
        "precio": 3.5,
        "tags": ["a", 1],
        "nombre": "new",
    }
    assert [json.loads(value) for value in patched.values()] == [{"nombre": "new"}] * 2


def test_patch_preserves_number_formatting(spark):
    original_json = (
        '{"a":1.50,"b":1e3,"c":[-0.0,{"d":12345678901234567890.10}],"e":"1.50"}'
    )
    patched = read(
        spark,
        lambda col: properties.patch_properties(col, F.lit('{"f":2}')),
        {original_json: None},
    )
    assert patched[original_json] == original_json[:-1] + ',"f":2}'


@pytest.mark.parametrize("scale", [2, 4, 6])
def test_division_rounds_exact_quotient_across_magnitudes(spark, scale):
    rng = random.Random(scale)
    pairs = [
        (
            Decimal(rng.randint(-(10**digits), 10**digits)).scaleb(-2),
            Decimal(rng.randint(10**4, 10 ** rng.randint(5, 17))).scaleb(-6),
        )
        for digits in range(1, 22)
        for _ in range(20)
    ]
    pairs += [
        (Decimal(cents).scaleb(-2), Decimal(2)) for cents in (1, -1, 3, 10**17 + 1)
    ]
    # Double rounding case: just under half a cent, but rounds up if first rounded to six places.
    pairs.append((Decimal("1.00"), Decimal("200.000001")))
    df = create_df(spark, "amount decimal(38,2), rate decimal(18,6)", pairs)
    quotient = money.convert_amount("amount", "rate", scale)
    for amount, rate, result in df.select("*", quotient).collect():
        assert result == round_exact(Fraction(amount) / Fraction(rate), scale)


def test_rate_multiplication_avoids_double_rounding(spark):
    pair = Decimal("0.01"), Decimal("500.499999")
    df = create_df(spark, "amount decimal(38,2), rate decimal(18,6)", [pair])
    amount_crc = money.from_cents(money.convert_to_cents_at_rate("amount", "rate"))
    assert df.select(amount_crc).first()[0] == Decimal("5.00")
