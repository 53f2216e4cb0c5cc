"""Fuzz tests for the parsers, using synthetic edge-case strings."""

import io
import random

import pytest
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.sources.delimited import (
    read_export,
    read_with_inferred_schema,
    write_delimited,
    write_export,
)
from millrace.sources.sql_dump import parse_dump_tuples
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    "a",
    "N",
    "n",
    "NULL",
    " ",
    ",",
    ";",
    "(",
    ")",
    "'",
    '"',
    "\\",
    "`",
    "#",
    "é",
    "😀",
    "\x85",
    "\n",
    "\r",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(2000)
    ]


def test_sql_dump_values_round_trip(table, texts):
    def to_sql_literal(value):
        return (
            "'"
            + "".join("\\" + char if char in "'\\é" else char for char in value)
            + "'"
        )

    values = [value.replace("\n", "").replace("\r", "") for value in texts]
    lines = [
        f"({to_sql_literal(first)},NULL,-1.5,{to_sql_literal(last)}),"
        for first, last in zip(values, values[1:])
    ]
    rows = [
        (i, "dump", line)
        for i, line in enumerate(["INSERT INTO `t` VALUES ", *lines], start=-1)
    ]
    expected = [
        (i, "t", [first, None, "-1.5", last])
        for i, (first, last) in enumerate(zip(values, values[1:]))
    ]
    assert_rows(
        parse_dump_tuples(table(rows, "line_id bigint, file_name string, line string")),
        expected,
    )


def test_exported_values_round_trip(spark, table, texts, tmp_path):
    rows = list(zip(texts, [None, *texts]))
    write_export(table(rows, "a string, b string"), str(tmp_path / "out"))
    assert_rows(read_export(spark, str(tmp_path / "out"), "a string, b string"), rows)


def test_quoted_values_round_trip_with_inferred_schema(spark, table, texts, tmp_path):
    write_delimited(
        table(enumerate(texts), "id int, value string"),
        str(tmp_path / "out"),
        header=True,
    )
    result_df = read_with_inferred_schema(spark, str(tmp_path / "out"), line_end="\n")
    assert_rows(result_df, [(i, value or None) for i, value in enumerate(texts)])


def test_line_splitting_matches_python_io(table, texts):
    def build_expected_row(value):
        universal_lines = [
            line.removesuffix("\n") for line in io.StringIO(value, newline=None)
        ]
        lf_lines = io.StringIO(value, newline="\n").readlines()
        return value, universal_lines, len(lf_lines), "".join(lf_lines[-2:])

    value_col = F.col("value")
    columns = (
        value_col,
        text.split_lines(value_col),
        text.count_lf_lines(value_col),
        text.tail_lines(value_col, 2),
    )
    assert_rows(
        table(zip(texts), "value string").select(*columns),
        map(build_expected_row, texts),
    )
