"""Test column-level helpers against hand-computed values and plain Python arithmetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions.dates import utc_date
from shelfscope.functions.money import sum_money, unit_price, apply_weight
from shelfscope.functions.tags import DEFAULT_ALPHABET, tag_to_node_id, node_id_to_tag
from shelfscope.functions.text import parse_integer, plain_decimal, trigrams, words
from tests.builders import day

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def compute_unit_prices(spark, pairs):
    values, quantities = zip(*pairs, strict=True)
    columns = {
        "v": pa.array(values, pa.decimal128(28, 4)),
        "q": pa.array(quantities, pa.decimal128(34, 10)),
    }
    return evaluate(spark, unit_price("v", "q"), **columns)


def exact_unit_price(value: Decimal, quantity: Decimal) -> Fraction:
    cents = Fraction(value) / Fraction(quantity) * 100
    return Fraction(int(cents + Fraction(1 if cents > 0 else -1, 2)), 100)


def test_unit_price_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("2.01", "2"): "1.01",
        ("2.01", "-2"): "-1.01",
        ("2.01", "2.0000000001"): "1.00",
        ("1005000", "1000000.0000000001"): "1.00",
        ("99999999999999.9999", "0.0000000001"): "999999999999999999000000.00",
        ("10", "0"): None,
    }
    pairs = [tuple(map(Decimal, pair)) for pair in cases]
    assert compute_unit_prices(spark, pairs) == [
        price and Decimal(price) for price in cases.values()
    ]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.decimals(-(10**13), 10**13, places=4),
            st.decimals(-(10**9), 10**9, places=10).filter(bool),
        ),
        min_size=40,
    )
)
def test_unit_price_equals_exact_arithmetic(spark, pairs):
    assert [Fraction(price) for price in compute_unit_prices(spark, pairs)] == [
        exact_unit_price(*pair) for pair in pairs
    ]


def test_apply_weight_rounds_scaled_double_half_to_even(spark):
    values = np.arange(1, 5000) / 100
    weighted = evaluate(spark, apply_weight("v", "0.5"), v=values)
    assert (weighted[24], weighted[202]) == (0.12, 1.01)
    assert weighted == np.round(values * 0.5, 2).tolist()


def test_sum_money_is_exact_and_returns_zero_for_all_nulls(spark):
    assert evaluate(spark, sum_money("v"), v=[0.1] * 10 + [0.2, None]) == [1.2]
    assert evaluate(spark, sum_money("v"), v=pa.array([None], pa.float64())) == [0]


def test_tags_decode_to_node_ids(spark):
    cases = {
        "LA": "100000000000000000010",
        "L10": "100000000000000000036",
        "PZZ": "200000000000000001295",
        "LZZZZZZZZZZ": "100003656158440062975",
        "L0": "100000000000000000000",
        "X7": "000000000000000000007",
        "\n7": "000000000000000000007",
        **dict.fromkeys(["", "L", "L1a", "L1 ", "L1\n", "L-1", "L" + "Z" * 13, None]),
    }
    assert evaluate(spark, tag_to_node_id(F.col("tag")), tag=list(cases)) == list(
        cases.values()
    )


@few_examples
@given(st.lists(st.text(DEFAULT_ALPHABET, min_size=1, max_size=12), min_size=30))
def test_tags_are_base_36_and_round_trip(spark, payloads):
    tags = [f"P{payload}" for payload in payloads]
    decoded = tag_to_node_id(F.col("tag"))
    assert evaluate(spark, decoded, tag=tags) == [
        str(2 * 10**20 + int(payload, 36)) for payload in payloads
    ]
    canonical_tags = [f"P{payload.lstrip('0') or '0'}" for payload in payloads]
    assert (
        evaluate(spark, node_id_to_tag(decoded.cast("decimal(38, 0)")), tag=tags)
        == canonical_tags
    )


def test_tags_support_custom_alphabet(spark):
    alphabet = "abcdefghijklmnopqrstuvwxyz-]^&\\01234"
    decoded = evaluate(
        spark, tag_to_node_id(F.col("tag"), alphabet), tag=["Lba", "L]", "LA"]
    )
    assert decoded == ["100000000000000000036", "100000000000000000027", None]
    with pytest.raises(ValueError, match="36 different"):
        tag_to_node_id(F.col("tag"), "0123")


def test_parse_integer_accepts_only_integer_strings(spark):
    cases = {
        "7": 7,
        "007": 7,
        " +7 ": 7,
        "-7": -7,
        **dict.fromkeys(["7.0", "7-OLD", "\t7", "7\n", "", "9" * 19]),
    }
    assert evaluate(spark, parse_integer("text"), text=list(cases)) == list(
        cases.values()
    )


def test_plain_decimal_strips_only_trailing_fractional_zeros(spark):
    texts = ["0", "0.5", "10", "100.01", "-2", "0.000001"]
    numbers = pa.array(map(Decimal, texts), pa.decimal128(12, 6))
    assert evaluate(spark, plain_decimal(F.col("number")), number=numbers) == texts


def test_trigrams_and_words_ignore_case_and_punctuation(spark):
    ngrams = evaluate(spark, trigrams("text"), text=["a-b c,é1abc", "ab", None])
    assert ngrams == [["ABC", "BC1", "C1A", "1AB"], [], None]
    assert evaluate(spark, words("text"), text=["Crème  2x75g\ncrème."]) == [
        ["CRÈME", "2X75G"]
    ]


def test_utc_date_ignores_session_time_zone(spark):
    dates = evaluate(spark, utc_date("at"), at=[day(0), day(0.99), day(-0.01)])
    assert dates == [date(2024, 1, 1), date(2024, 1, 1), date(2023, 12, 31)]


def test_sum_money_is_order_independent_for_large_amounts(spark):
    amounts = [1e16, *[0.01] * 1000, -1e16]
    for ordered_amounts in (amounts, sorted(amounts, key=abs)):
        assert evaluate(spark, sum_money("amount"), amount=ordered_amounts) == [10]
