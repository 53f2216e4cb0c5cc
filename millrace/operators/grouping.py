"""Per-key operators that use map-side aggregation to spread the work for a hot key across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, sort_key
from millrace.operators.joins import join_lookup


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by``. The remaining columns break ties."""
    value_columns = [name for name in df.columns if name not in keys]
    sortable_row = F.struct(
        sort_key(order_by).alias("key"), F.struct(*value_columns).alias("row")
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(sortable_row).alias("_first"))
        .select(*keys, "_first.row.*")
    )


def max_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the maximum of each column per key, computed independently for each column."""
    return df.groupBy(key).agg(*[F.max(name).alias(name) for name in columns])


def filter_max_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keep rows that equal their key's maximum in all ``columns``. A key may have zero, one or many such rows."""
    maxima = df.groupBy(key).agg(
        sort_key(map(F.max, columns)).alias("_maxima"), F.count("*").alias("_rows")
    )
    joined = join_lookup(df, maxima, key, weight="_rows")
    return joined.where(sort_key(columns) == F.col("_maxima")).select(*df.columns)
