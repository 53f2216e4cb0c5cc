"""Repartition and sort rows before a write to control the output file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import integer_divide


def partition_into_sorted_files(
    df: DataFrame, sort_columns: Sequence[str], n_files: int = 1
) -> DataFrame:
    """Range-partition and sort rows into ``n_files`` partitions, each written as one file by one task."""
    return df.repartitionByRange(n_files, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def partition_into_even_files(
    df: DataFrame, index_column: str, n_rows: int, n_files: int
) -> DataFrame:
    """Split ``n_rows`` rows by zero-based ``index_column`` into contiguous files that differ by at most one row."""
    partition_id = integer_divide(F.col(index_column) * n_files, max(n_rows, 1)).cast(
        "int"
    )
    return df.repartitionById(n_files, partition_id).sortWithinPartitions(index_column)
