"""Null-safe set operations on entire rows. Duplicates are pre-aggregated before the shuffle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.reshape import repeat_rows


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def intersect_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames."""
    return (
        _count_by_side(left, right)
        .where((F.col("_left") > 0) & (F.col("_right") > 0))
        .select(*left.columns)
    )


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, preserving duplicates.

    ``DataFrame.subtract`` would deduplicate the result, and ``exceptAll`` would remove one copy per match.
    """
    return repeat_rows(
        _count_by_side(left, right).where(F.col("_right") == 0), "_left"
    ).select(*left.columns)


def _count_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    combined_df = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    is_left = F.col("_is_left")
    return combined_df.groupBy(*left.columns).agg(
        F.count_if(is_left).alias("_left"), F.count_if(~is_left).alias("_right")
    )
