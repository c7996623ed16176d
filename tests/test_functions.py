import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from rollbook.functions import dates, numbers, text
from rollbook.operators.frames import create_local_df


def evaluate_expression(spark, expression, values, data_type="STRING"):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(
        zip(values, df.selectExpr(expression).toArrow()[0].to_pylist(), strict=True)
    )


CASES = {
    "trimmed": (
        text.trim_to_null("x"),
        {
            "\ufeff\t a  b\u00a0\u3000\r": "a  b",
            " \u2028": None,
            "": None,
            "\u200ba": "\u200ba",
        },
    ),
    "name": (
        text.matches("x", text.NAME_PATTERN),
        {
            "O'Neil": True,
            "Mary\u00a0Jo-Ann": True,
            "José": False,
            "R2": False,
            None: False,
        },
    ),
    "email": (
        text.matches("x", text.EMAIL_PATTERN),
        {"a@b.c": True, "é@b..": True, None: False}
        | dict.fromkeys(
            ["a@b.c\n", "a@b", "a@.c", "a@b.", "a\u00a0@b.c", "a@b@c.d"], False
        ),
    ),
    "width": (text.fits_width("x", 2), {"🌱🌱": True, "abc": False, None: True}),
    "name key": (
        text.normalise_name("x"),
        {
            "ÁRT": "art",
            "A\u0301rt ": "art ",
            "ЛЁД": "лед",
            "a\u00a0b": "a\u00a0b",
            "潮": "潮",
        }
        | {"ΟΔΌΣ": "οδοσ", "İz": "iz", None: None},
    ),
    "leading integer": (
        numbers.parse_leading_integer("x"),
        {
            "012b": 12,
            "-0.5": 0,
            "+7": 7,
            "1e2": 1,
            "0" * 30 + "9": 9,
            "-2147483648": -(2**31),
        }
        | dict.fromkeys([".5", "x1", "７", "2147483648", None]),
    ),
    "leading decimal": (
        numbers.parse_leading_decimal("x"),
        {
            "3.25 points": 3.25,
            ".95": 0.95,
            "4.": 4.0,
            "2e-1x": 0.2,
            "2e": 2.0,
            "tbd": None,
        },
    ),
    "whole decimal": (
        numbers.is_decimal("x"),
        dict.fromkeys(["0", "7.", ".5", "-6E+1"], True)
        | dict.fromkeys(
            ["64%", "5d", "NaN", "Infinity", "0x2A", ".", "1.2.3", None], False
        ),
    ),
    "date": (
        dates.parse_iso_date("x"),
        {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
        | dict.fromkeys(
            ["2021-02-30", "2024-2-1", "20240201", "0000-01-01", "2024-02-01T00"]
        ),
    ),
    "formatted date": (
        dates.parse_date("x", "dd.MM.yyyy"),
        {"29.02.2024": date(2024, 2, 29), "10.10.1582": date(1582, 10, 10)}
        | dict.fromkeys(
            ["30.02.2024", "1.2.2024", "01x02x2024", "01.02.0000", "01.02.2024 "]
        ),
    ),
    "json field": (
        text.extract_json_string("x", "d"),
        {
            '{"d": "a\\"b"}': 'a"b',
            ' {"x": {"d": 1}, "d": ""} ': "",
            '{"x":1,"x":2,"d":"a"}': "a",
        }
        | dict.fromkeys(
            ['{"d": 5}', '{"d": "a", "x": ', '{"d": "a"} x', "{'d': 'a'}", None]
        )
        | dict.fromkeys(
            ['[{"d": "a"}]', '{"D": "a"}', '{"d": null}', '{"d": ["a"]}', ""]
        )
        | dict.fromkeys(
            ['{"d":"a"},"x":1', '{"d":"a"},"closed":true} junk', '{"d":"a"},{}']
        ),
    ),
}


@pytest.mark.parametrize("expression, expected", CASES.values(), ids=CASES)
def test_expression(spark, expression, expected):
    assert evaluate_expression(spark, expression, list(expected)) == expected


def test_whitespace_includes_all_unicode_separators():
    separators = {
        c for c in map(chr, range(0x10000)) if unicodedata.category(c).startswith("Z")
    }
    assert set(text.WHITESPACE) == separators | set("\t\n\v\f\r\ufeff")


def test_trim_column_strips_all_leading_and_trailing_whitespace(spark):
    affixes = ["", "x", "à", "潮", "\0", "\x7f", *text.WHITESPACE]
    values = [
        prefix + middle + suffix
        for prefix in affixes
        for middle in ("", "a b")
        for suffix in affixes
    ]
    expected = {value: value.strip(text.WHITESPACE) or None for value in values} | {
        None: None
    }
    assert (
        evaluate_expression(spark, text.trim_column_to_null("x"), list(expected))
        == expected
    )


def test_normalise_name_matches_nfd_decomposition(spark):
    letters = [
        c for c in map(chr, [*range(0xC0, 0x180), *range(0x400, 0x460)]) if c.isalpha()
    ]
    expected = {c: unicodedata.normalize("NFD", c.lower())[0] for c in letters}
    assert evaluate_expression(spark, text.normalise_name("x"), letters) == expected


@given(st.text())
@example("it's a \\n, \n and \\u0041")
def test_quote_literal_round_trips(spark, value):
    assert spark.range(1).selectExpr(text.quote_literal(value)).first()[0] == value


@given(st.lists(st.tuples(st.integers(-999, 999), st.integers(1, 500)), min_size=50))
@example([(41, 4), (-41, 4), (1_024_996, 100_000)])
def test_rounded_mean_rounds_half_up_without_double_rounding(spark, sums_and_counts):
    df = create_local_df(spark, sums_and_counts, "tenths BIGINT, n BIGINT")
    means = df.selectExpr(numbers.rounded_mean("tenths", "n", 1, precision=4, scale=2))
    expected = [
        (Decimal(t) / (10 * n)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for t, n in sums_and_counts
    ]
    assert [mean for (mean,) in means.collect()] == expected


def test_format_timestamp_ignores_session_time_zone(spark):
    expected = {
        datetime(2024, 1, 1, 20, 0, 0, 500): "02 Jan 2024 01:30:00",
        datetime(2024, 3, 9, 21): "10 Mar 2024 02:30:00",
        datetime(2024, 3, 10, 2, 30): "10 Mar 2024 08:00:00",
        datetime(2024, 9, 1, 18, 30): "02 Sep 2024 00:00:00",
    }
    expression = dates.format_timestamp("x", "Asia/Kolkata")
    assert (
        evaluate_expression(spark, expression, list(expected), "TIMESTAMP_NTZ")
        == expected
    )
