"""Cross joins and inequality joins for tables without a common join key.

Both sides are split into buckets, and each tile (a pair of left and right buckets) is joined in one task.
Nothing is broadcast, and the replication factor is only about the square root of the number of tasks.
The output grows with the product of the input sizes, so filter or aggregate the inputs first.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import array_literal
from millrace.session import get_task_slots


def tiled_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the Cartesian product of two DataFrames."""
    n_buckets = math.ceil(math.sqrt(get_task_slots(left.sparkSession)))
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def hash_to_bucket(df: DataFrame) -> Column:
        return F.pmod(F.hash(*df.columns), F.lit(n_buckets))

    return _join_tiles(
        left.withColumn("_left", hash_to_bucket(left)).withColumn(
            "_right", all_buckets
        ),
        right.withColumn("_right", hash_to_bucket(right)).withColumn(
            "_left", all_buckets
        ),
        n_buckets,
    )


def inequality_join(
    left: DataFrame, right: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Join on ``right_column < left_column``, where both columns are doubles. Null and NaN never match.

    Rows are bucketed by value range, and only tiles that can contain a match are joined.
    """
    left = left.dropna(subset=left_column)
    right = right.dropna(subset=right_column)
    n_buckets = math.ceil(math.sqrt(2 * get_task_slots(left.sparkSession)))
    quantiles = right.approxQuantile(
        right_column, [i / n_buckets for i in range(1, n_buckets)], 0.1 / n_buckets
    )
    bounds = array_literal(quantiles, "double")
    # A value equal to a bound goes to the lower bucket on the left and the upper bucket on the right,
    # so its duplicates are never compared with each other.
    left_bucket = F.size(F.filter(bounds, lambda bound: bound < F.col(left_column)))
    right_bucket = F.size(F.filter(bounds, lambda bound: bound <= F.col(right_column)))
    candidates = _join_tiles(
        left.withColumn("_left", left_bucket).withColumn(
            "_right", F.explode(F.sequence(F.lit(0), "_left"))
        ),
        right.withColumn("_right", right_bucket).withColumn(
            "_left", F.explode(F.sequence("_right", F.lit(n_buckets - 1)))
        ),
        n_buckets,
    )
    return candidates.where(F.col(right_column) < F.col(left_column))


def _join_tiles(left: DataFrame, right: DataFrame, n_buckets: int) -> DataFrame:
    def repartition_by_tile(df: DataFrame) -> DataFrame:
        tiled = df.withColumn(
            "_tile", F.col("_left") * n_buckets + F.col("_right")
        ).drop("_left", "_right")
        return tiled.repartitionById(n_buckets**2, "_tile")

    return (
        repartition_by_tile(left)
        .join(repartition_by_tile(right).hint("merge"), "_tile")
        .drop("_tile")
    )
