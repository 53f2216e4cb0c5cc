"""Train/test splits based on row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, sort_key
from millrace.functions.numeric import integer_divide
from millrace.operators.ordering import with_row_index


def with_contiguous_folds(
    df: DataFrame, order_by: Sequence[ColumnOrName], n_folds: int, fold_col: str
) -> DataFrame:
    """Assign sorted rows to contiguous folds, numbered from 1, whose sizes differ by at most one."""
    n_rows = df.count()
    fold = integer_divide(F.col(fold_col) * n_folds, max(n_rows, 1)) + 1
    return with_row_index(df, order_by, fold_col, rows=n_rows).withColumn(
        fold_col, fold.cast("int")
    )


def is_in_first_n(
    df: DataFrame, condition: Column, order_by: Sequence[ColumnOrName], n: int
) -> Column:
    """Return a predicate that selects the first ``n`` rows of ``df`` matching ``condition``.

    Only the sort key of the cutoff row is looked up, so ``n`` can be arbitrarily large.
    """
    keys_df = df.where(condition).select(sort_key(order_by).alias("key"))
    cutoff_key = (
        with_row_index(keys_df, ["key"])
        .where(F.col("row_index") < n)
        .agg(F.max("key"))
        .scalar()
    )
    return condition & F.coalesce(sort_key(order_by) <= cutoff_key, F.lit(False))
