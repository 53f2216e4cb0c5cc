"""Impute missing values. Datasets encode them differently, so each operator takes the sentinel values to replace."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import null_safe_isin
from millrace.functions.containers import recode
from millrace.operators.grouping import first_per_key
from millrace.operators.joins import join_lookup
from millrace.operators.materialize import with_global_aggregates
from millrace.operators.profiling import integer_mean_and_median


def fill_with_mean(df: DataFrame, sentinels: Mapping[str, Sequence]) -> DataFrame:
    """Replace each column's sentinels with the mean of its non-null values, including the sentinels."""
    means = df.agg(*[F.avg(name).alias(f"_mean_{name}") for name in sentinels])
    imputed = {
        name: _replace_sentinels(name, values, F.col(f"_mean_{name}"))
        for name, values in sentinels.items()
    }
    return with_global_aggregates(df, means).withColumns(imputed).select(*df.columns)


def fill_with_median(df: DataFrame, column: str, sentinels: Sequence) -> DataFrame:
    """Replace sentinels in an integer column with the exact median of its other values, if there are any."""
    median = integer_mean_and_median(
        df, _replace_sentinels(column, sentinels, F.lit(None))
    ).first()["median"]
    if median is None:
        return df
    return df.withColumn(
        column,
        _replace_sentinels(
            column, sentinels, F.lit(median).cast(df.schema[column].dataType)
        ),
    )


def fill_by_group(
    df: DataFrame,
    column: str,
    sentinels: Sequence,
    group: str,
    groups_by_value: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Replace sentinels with the fill value for the row's group, or null if the group is not listed.

    ``groups_by_value`` maps each fill value to the groups it applies to.
    """
    return df.withColumn(
        column, _replace_sentinels(column, sentinels, recode(group, groups_by_value))
    )


def fill_with_group_mode(
    df: DataFrame, column: str, sentinels: Sequence, group: str
) -> DataFrame:
    """Replace sentinels with the mode of the group's other non-null values, breaking ties by smallest value."""
    counts = (
        df.where(F.col(column).isNotNull() & ~null_safe_isin(column, sentinels))
        .groupBy(group, column)
        .count()
    )
    modes = first_per_key(counts, [group], [-F.col("count"), column]).select(
        group, F.col(column).alias("_mode")
    )
    joined_df = join_lookup(df, modes, group, "left", null_safe=True)
    return joined_df.withColumn(
        column, _replace_sentinels(column, sentinels, F.col("_mode"))
    ).select(*df.columns)


def _replace_sentinels(column: str, sentinels: Sequence, fill_value: Column) -> Column:
    return F.when(null_safe_isin(column, sentinels), fill_value).otherwise(
        F.col(column)
    )
