"""Tests for column expression helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from millrace.functions import containers, dates, numeric, parsing, text, vectors
from millrace.functions.columns import array_literal, null_safe_isin
from millrace.functions.sql import register_sql_functions


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_results(column_fn, data_type, cases):
        inputs, expected = zip(*cases)
        results = (
            table([(value,) for value in inputs], f"v {data_type}")
            .select(column_fn(F.col("v")))
            .collect()
        )
        assert [row[0] for row in results] == list(expected)

    return assert_results


def test_to_integer_parses_only_in_range_ascii_integers(check):
    invalid_cases = [
        (value, None)
        for value in (None, "", "NA", "1.0", "1e2", "1 2", "--1", "٣", "2147483648")
    ]
    check(
        parsing.to_integer,
        "string",
        [(" -7\t", -7), ("+007", 7), ("-2147483648", -(2**31)), *invalid_cases],
    )


def test_to_number_parses_only_finite_decimals(check):
    invalid_cases = [
        (value, None)
        for value in ("?", "NaN", "Infinity", "1e999", "1d", "0x10", ".", "1,5")
    ]
    check(
        parsing.to_number,
        "string",
        [(" -.5 ", -0.5), ("2.", 2.0), ("1E+2", 100.0), *invalid_cases],
    )


def test_parse_as_date_requires_valid_iso_date(check):
    cases = [("9999-01-01", date(9999, 1, 1)), ("2001-02-30", None), ("2001", None)]
    check(lambda value: parsing.parse_as(value, DateType()), "string", cases)


def test_split_lines_ignores_trailing_newline(check):
    cases = [
        ("", []),
        ("\n", [""]),
        ("a\r\nb\rc\n", ["a", "b", "c"]),
        ("a\n\nb", ["a", "", "b"]),
        (None, None),
    ]
    check(text.split_lines, "string", cases)


def test_delimiters_are_matched_literally(check):
    check(
        lambda value: text.split_fields(value, "|"),
        "string",
        [("a||b|", ["a", "", "b", ""])],
    )
    check(
        lambda value: text.field_at(value, ".", 1),
        "string",
        [("a.b.c", "b"), ("a.", ""), ("a", None)],
    )
    check(
        lambda value: text.split_terms(value, "^]-"),
        "string",
        [("a^b]-c", ["a", "b", "c"])],
    )


def test_count_quoted_fields_ignores_commas_inside_quotes(check):
    check(text.count_quoted_fields, "string", [('1,"a, ""b"", c",', 3), ("", 1)])


def test_tail_lines_preserves_line_endings(check):
    cases = [
        ("a\nb\nc\n", "b\nc\n"),
        ("a\nb\nc", "b\nc"),
        ("a\r\n", "a\r\n"),
        ("\n\n\n", "\n\n"),
        ("", ""),
    ]
    check(lambda value: text.tail_lines(value, 2), "string", cases)
    check(
        text.count_lf_lines, "string", [("", 0), ("a", 1), ("a\n", 1), ("a\rb\n\nc", 3)]
    )


def test_unicode_upper_applies_full_case_mapping(check):
    check(text.unicode_upper, "string", [("straße ﬁn ǆ i", "STRASSE FIN Ǆ I")])


def test_parse_compact_timestamp_allows_missing_leading_zero(check):
    invalid_cases = [
        (value, None) for value in ("02291200", "01012400", "13011200", "011200", "TBD")
    ]
    cases = [
        ("3090230", datetime(2014, 3, 9, 2, 30)),
        ("12312359", datetime(2014, 12, 31, 23, 59)),
        *invalid_cases,
    ]
    check(lambda value: dates.parse_compact_timestamp(value, 2014), "string", cases)


def test_sql_functions_match_column_functions(spark, table):
    texts = ["01-Jan-1995", "-12", "1995\n", "95 ", "", None, "Title (1995)", "(a) b"]
    epoch_seconds = [None, -1, 2**62, *range(0, 24 * 3600, 3600)]
    df = table([(t, s) for t in texts for s in epoch_seconds], "t string, s bigint")
    register_sql_functions(spark)
    sql_df = df.selectExpr(
        "trailing_year(t)",
        "title_stem(t)",
        "hour_of_epoch(s)",
        "time_of_day(hour_of_epoch(s))",
    )
    hour = dates.hour_of_epoch("s")
    column_api_df = df.select(
        dates.trailing_year("t"), text.title_stem("t"), hour, dates.time_of_day(hour)
    )
    assert sql_df.collect() == column_api_df.collect()


def test_polynomial_clamp_and_tiered_charge(check):
    check(
        lambda value: numeric.polynomial(value, [1, 0, 2]),
        "int",
        [(1, 3), (5, 27), (None, None)],
    )
    check(
        lambda value: numeric.clamp(value, 0, 9),
        "int",
        [(-1, 0), (5, 5), (10, 9), (None, None)],
    )
    tiers = {1000: 0.05, 2000: 0.01}
    check(
        lambda value: numeric.tiered_charge(value, 0.1, tiers),
        "double",
        [(1000, 100), (1500, 75), (3000, 30)],
    )


def test_chain_transforms_applies_left_to_right(check):
    check(
        numeric.chain_transforms(lambda km: km + 1, numeric.kilometres_to_metres),
        "int",
        [(2, 3000.0)],
    )


def test_count_entries_returns_array_element_frequencies(check):
    cases = [
        (["b", "a", "b", "", "b"], [("", 1), ("a", 1), ("b", 3)]),
        ([], []),
        (None, None),
    ]
    check(containers.count_entries, "array<string>", cases)


def test_vector_functions(check, table):
    check(vectors.norm, "array<float>", [([3, -4], 5.0), ([], 0.0)])
    check(lambda value: vectors.norm(value, 1), "array<double>", [([3, -4], 7.0)])
    check(
        lambda value: vectors.cosine_similarity(value, [2.0, 0.0]),
        "array<double>",
        [([3, 4], 0.6), ([0, 0], None)],
    )
    check(
        lambda value: vectors.one_hot(value, 3),
        "bigint",
        [(0, [1, 0, 0]), (2, [0, 0, 1]), (None, [0, 0, 0])],
    )
    sparse_df = table([([2, 4], [7.0, 8.0]), ([], [])], "i array<int>, v array<double>")
    assert [
        row[0] for row in sparse_df.select(vectors.densify("i", "v", 5)).collect()
    ] == [[0, 7, 0, 8, 0], [0] * 5]


def test_literal_helpers_preserve_values_and_nulls(check):
    numbers = [0.1 + 0.2, -1e-300, float("inf"), None]
    check(lambda _: array_literal(numbers, "double"), "int", [(0, numbers)])
    check(
        lambda value: null_safe_isin(value, [None, 1]),
        "int",
        [(None, True), (1, True), (2, False)],
    )
    check(lambda value: null_safe_isin(value, []), "int", [(None, False), (1, False)])
