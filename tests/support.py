"""Shared test helpers for Spark session setup, test data access and result comparison."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.session import create_session


def start_session() -> SparkSession:
    """Start a local Spark session in a time zone far from UTC to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
    }
    return create_session("local[*]", settings)


def data_folder(name: str) -> str:
    """Return the path of the named test dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the table sets sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _non_float_sort_key(value: object) -> str:
    """Build a row's primary sort key, excluding floats because their last digits may differ."""
    if isinstance(value, list | tuple):
        return repr([_non_float_sort_key(item) for item in value])
    return "" if isinstance(value, float) else repr(value)


def _sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return _non_float_sort_key(row), [
            f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = _sorted_rows(df.collect())
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match DuckDB's result for ``sql``."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema, True)
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows(df, zip(*[column.to_pylist() for column in expected.columns]))


def write_file(path: Path, text: str) -> str:
    """Write text verbatim, creating parent directories as needed, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def list_data_files(output_dir: Path) -> list[Path]:
    """List the part files in a Spark output directory, sorted by name."""
    return sorted(output_dir.glob("part-*"))


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from a Spark output directory, in part file order."""
    return [
        line
        for file in list_data_files(output_dir)
        for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the DataFrame's largest output partition."""
    return max(
        Counter(
            row["task"]
            for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
