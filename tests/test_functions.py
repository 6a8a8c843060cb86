"""Tests for column expressions that parse and transform individual values.

The malformed strings and JSON documents are synthetic.
"""

import math

import pytest
from pyspark.sql.functions import col, parse_json

from stallwise.functions import json_values, listing_values, numbers, text
from stallwise.functions.json_values import MIXED_SCHEMA, array_schema, object_schema
from stallwise.sources.small_tables import small_table
from tests.support import to_mixed_value

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    def assert_cases(expression, data_type, cases):
        rows = [
            [to_mixed_value(value) if data_type == MIXED_SCHEMA else value]
            for value, _ in cases
        ]
        input_df = small_table(spark, rows, f"v {data_type}")
        results = input_df.select(expression(col("v")).alias("result")).collect()
        assert [
            (v, row.asDict(True)["result"]) for (v, _), row in zip(cases, results)
        ] == cases

    return assert_cases


def test_price_concatenates_digits_in_strings_and_preserves_numbers(check):
    cases = [
        ("189.000 ₫", 189000),
        (73500.5, 73500.5),
        ("73500.5", 735005),
        ("10 - 20", 1020),
    ]
    invalid_cases = [
        (value, None) for value in ("", "Liên hệ", "１２", math.nan, math.inf, None)
    ]
    check(listing_values.price_of, MIXED_SCHEMA, cases + invalid_cases)


def test_plain_price_rejects_ranges(check):
    check(
        listing_values.plain_price_of,
        MIXED_SCHEMA,
        [("₫1.200,000", 1200000), ("10 - 20", None)],
    )


def test_discount_extracts_first_digit_sequence(check):
    cases = [
        ("-23%", 23),
        ("22.5% Off", 22),
        (22.5, 22.5),
        (-4, -4),
        ("", None),
        (None, None),
    ]
    check(listing_values.discount_of, MIXED_SCHEMA, cases)


def test_number_parsing_accepts_only_decimal_strings(check):
    cases = [
        ("+4.5", 4.5),
        (".5", 0.5),
        ("12.", 12),
        ("2e1", 20),
        (f"\t7{NO_BREAK_SPACE}", 7),
    ]
    invalid_cases = [
        (value, None) for value in ("4,7", "4d", "1_0", "nan", "inf", "0x1", ".", "1 2")
    ]
    check(listing_values.number_of, MIXED_SCHEMA, cases + invalid_cases)


def test_parse_sold_count(check):
    cases = [
        ("3.4K sold", 3400),
        (f"Đã bán 2{NO_BREAK_SPACE}k", 2000),
        ("2.345.678", 2345678),
        ("3.456", 3),
        ("2,7k", 2),
        ("15 mẫu", 15e6),
        ("500 bán", 500e9),
        (".5M", 5e5),
        ("..7", 7),
        ("9" * 30, 1e30),
    ]
    invalid_cases = [
        (value, None)
        for value in ("2.4.6K", "approx. 60", "...", "Mới", "9" * 400, None)
    ]
    check(
        lambda v: numbers.truncate(listing_values.parse_sold_count(v)),
        "string",
        cases + invalid_cases,
    )


def test_only_null_and_nan_are_blank(check):
    cases = [(None, True), (math.nan, True), ("", False), (0, False)]
    check(listing_values.is_blank, MIXED_SCHEMA, cases)


def test_strip_trims_all_unicode_whitespace(check):
    assert all(character.isspace() for character in text.WHITE_SPACE)
    check(
        text.strip,
        "string",
        [(f"{text.WHITE_SPACE}à b{text.WHITE_SPACE}", "à b"), (None, None)],
    )


def test_parse_iso_date_is_strict(check):
    invalid_dates = (
        "2025-02-29",
        "2025-3-01",
        "2025-03-01 ",
        "2025-03-01\n",
        "01/03/2025",
        "",
        None,
    )
    cases = [("2024-02-29", True), *((value, False) for value in invalid_dates)]
    check(lambda v: text.parse_iso_date(v).isNotNull(), "string", cases)


def test_rounding_is_half_to_even_on_scaled_double(check):
    check(
        numbers.round_to,
        "double",
        [(0.125, 0.12), (0.375, 0.38), (1.015, 1.01), (None, None)],
    )


def test_clip_preserves_null(check):
    check(
        lambda v: numbers.clip(v, 1, 5),
        "double",
        [(0.2, 1), (3.0, 3), (9.0, 5), (None, None)],
    )


def test_percent_of_handles_zero_denominator(check):
    cases = [(3.0, 100), (-3.0, 0), (0.0, None), (None, None)]
    check(lambda v: numbers.percent_of(v, 0), "double", cases)


def test_argmax_class_returns_first_class_on_ties(check):
    cases = [([0.2, 0.4, 0.4], "b"), ([0.0, 0.0, 0.0], "a"), ([0.1, 0.2, 0.7], "c")]
    check(lambda v: numbers.argmax_class(v, "abc"), "array<double>", cases)


def test_only_complete_json_documents_are_valid(check):
    valid_cases = [(value, True) for value in ("[]", " null\n", '"[1]"', '{"a": 1}')]
    invalid_documents = (
        "",
        " ",
        "[1] junk",
        "[1]]",
        "[1],[2]",
        '[{"a": 1',
        "<html>",
        "[NaN]",
        None,
    )
    check(
        json_values.is_document,
        "string",
        valid_cases + [(value, False) for value in invalid_documents],
    )


def test_schema_mismatches_parse_as_null(check):
    schema = array_schema(object_schema(a="int"))
    cases = [
        ('[{"a": 1, "b": 2}, 3, {"A": 1}]', [{"a": 1}, None, {"a": None}]),
        ('{"a": 1}', None),
    ]
    check(lambda v: json_values.parse_document(v, schema), "string", cases)


def test_mixed_values_preserve_json_type(check):
    cases = [
        ("73500.5", to_mixed_value(73500.5)),
        ('"73500.5"', to_mixed_value("73500.5")),
        ("2e1", to_mixed_value(20)),
    ]
    unsupported_cases = [
        (value, None) for value in ("null", "true", "[1]", '{"min": 1}')
    ]
    check(
        lambda v: json_values.as_mixed(parse_json(v)),
        "string",
        cases + unsupported_cases,
    )


def test_as_text_accepts_only_strings_and_integers(check):
    cases = [(r'"N\/A"', "N/A"), ("-12", "-12"), ("1" * 24, "1" * 24)]
    unsupported_cases = [
        (value, None) for value in ("12.0", "1e2", "true", "null", '["a"]')
    ]
    check(
        lambda v: json_values.as_text(parse_json(v)),
        "string",
        cases + unsupported_cases,
    )
