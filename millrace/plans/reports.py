"""Collect small DataFrames into plain Python values for job reports."""

from pyspark.sql import DataFrame

Report = dict[str, object]


def collect_single_row(df: DataFrame) -> Report:
    """Collect a single-row DataFrame as a dict keyed by column name."""
    return df.first().asDict()
