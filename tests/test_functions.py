"""Test parsing and arithmetic on dirty data. All malformed strings and documents are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.markets import INF, NAN
from tickerloom.functions.documents import parse_object, extract_typed_value
from tickerloom.functions.numbers import (
    clip,
    finite_or_null,
    growth,
    positive_or_null,
    round_half_away_from_zero,
)
from tickerloom.functions.text import parse_date, parse_decimal, trim_to_null
from tickerloom.session import create_literal_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies expressions to ``x`` in sequence and collects the results."""

    def apply_expressions(values, column_type, *expressions):
        df = create_literal_df(
            spark, [(value,) for value in values], f"x {column_type}"
        )
        for expression in expressions:
            df = df.select(expression.alias("x"))
        return [row.x for row in df.collect()]

    return apply_expressions


def test_non_finite_numbers_become_null(evaluate):
    values = [1.5, 0.0, -2.0, NAN, INF, -INF, None]
    assert evaluate(values, "double", finite_or_null("x")) == [
        1.5,
        0.0,
        -2.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(values, "double", positive_or_null("x")) == [1.5, *[None] * 6]


def test_growth_from_zero_is_null(evaluate):
    assert evaluate([2.0, 0.0, None], "double", growth(lit(3.0), "x")) == [
        0.5,
        None,
        None,
    ]


def test_clip_preserves_null(evaluate):
    assert evaluate([-5.0, 0.5, 5.0, None], "double", clip("x", -1, 1)) == [
        -1,
        0.5,
        1,
        None,
    ]


def test_rounds_half_away_from_zero(evaluate):
    values = [0.25, -0.25, 0.24, 1e200, None]
    expected = [0.3, -0.3, 0.2, pytest.approx(1e200), None]
    assert evaluate(values, "double", round_half_away_from_zero("x", 1)) == expected


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    invalid = [
        "2021-02-29",
        "2021-1-01",
        " 2021-01-01",
        "2021-01-01\n",
        "2021-01-01T00",
        "2021",
        "",
    ]
    parsed = evaluate(["2020-02-29", *invalid, None], "string", parse_date("x"))
    assert parsed == [date(2020, 2, 29), *[None] * (len(invalid) + 1)]


def test_parse_decimal_is_stricter_than_cast(evaluate):
    valid = {" 1.5 ": 1.5, "-.5": -0.5, "+7.": 7.0, "1E-2": 0.01}
    invalid = [
        ".",
        "",
        "NaN",
        "Infinity",
        "1,5",
        "12d",
        "0x1p3",
        "1e999",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    parsed = evaluate([*valid, *invalid], "string", parse_decimal("x"))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_blank_symbols_become_null(evaluate):
    assert evaluate([" A ", "  ", "", None], "string", trim_to_null("x")) == [
        "A",
        *[None] * 3,
    ]


def test_parse_object_requires_single_strict_json_object(evaluate):
    valid = ["{}", ' {"a": 1}\n', '{"other": [{"a": 1}]}', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '"a"',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
    ]
    invalid += [
        '{"b": NaN}',
        '{"a": 01}',
        '{"b": "\\q"}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{}}",
    ]
    is_parsed = evaluate(
        [*valid, *invalid], "string", parse_object("x", ["a"]).isNotNull()
    )
    assert is_parsed == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    ("column_type", "accepted"),
    [
        ("string", {'"5"': "5", '""': "", '"\\u00e9"': "é"}),
        ("int", {"5": 5}),
        ("bigint", {"5": 5, "2147483648": 2**31}),
        (
            "double",
            {"5": 5, "2147483648": 2**31, str(2**63): 2**63, "4.0": 4, "1e3": 1000},
        ),
    ],
)
def test_extract_typed_value_accepts_only_matching_json_type(
    evaluate, column_type, accepted
):
    literals = [
        '"5"',
        '""',
        '"\\u00e9"',
        "5",
        "2147483648",
        str(2**63),
        "4.0",
        "1e3",
        "1e999",
    ]
    literals += ["true", "null", "[5]", '{"a": 5}']
    documents = [f'{{"A": 9, "a": {literal}}}' for literal in literals]
    field = extract_typed_value("x.a", column_type)
    values = evaluate(documents, "string", parse_object("x", ["a"]), field)
    assert values == [accepted.get(literal) for literal in literals]
