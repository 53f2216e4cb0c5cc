"""Deterministic sampling and splitting based on a hash of each row's key.

``DataFrame.sample`` and ``randomSplit`` sample per partition, so their results vary with cluster size.
Hashing the key gives the same result across runs, clusters and retries. Rows must have distinct keys
to be sampled independently.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName
from millrace.operators.splits import is_in_first_n

# Exact samples up to this size are collected in a single task. Larger ones use bucket counts to find a cutoff.
MAX_COLLECTED_ROWS = 1000
NUM_SAMPLING_BUCKETS = 4096

_DOUBLE_BITS = 53


def uniform_draw(key: Sequence[ColumnOrName], seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) determined only by the key and seed."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)


def is_sampled(key: Sequence[ColumnOrName], fraction: float, seed: int) -> Column:
    """Return a predicate that selects each key independently with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    return uniform_draw(key, seed) < fraction


def sample_rows(
    df: DataFrame, key: Sequence[ColumnOrName], fraction: float, seed: int
) -> DataFrame:
    """Keep each row with probability ``fraction``."""
    return df.where(is_sampled(key, fraction, seed))


def sample_with_replacement(
    df: DataFrame, key: Sequence[ColumnOrName], fraction: float, seed: int
) -> DataFrame:
    """Sample each row a Poisson-distributed number of times, with mean ``fraction``."""
    if fraction <= 0:
        raise ValueError(f"The fraction must be positive, not {fraction}")
    draw = F.col("_draw")
    cdf = _poisson_cdf(fraction)
    n_copies = F.coalesce(
        *[F.when(draw < threshold, n) for n, threshold in enumerate(cdf)],
        F.lit(len(cdf)),
    )
    sampled_df = df.withColumn("_draw", uniform_draw(key, seed)).where(draw >= cdf[0])
    return sampled_df.withColumn(
        "_draw", F.explode(F.array_repeat(draw, n_copies))
    ).drop("_draw")


def _poisson_cdf(mean: float) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ..., truncated where the tail probability is negligible."""
    counts = range(math.ceil(mean + 10 * math.sqrt(mean) + 10))
    return list(
        accumulate(
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in counts
        )
    )


def take_sample(
    df: DataFrame, key: Sequence[ColumnOrName], n: int, seed: int
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest random draws. Large samples use a filter to avoid shuffling the rows: only the
    keys in the bucket containing the cutoff are ranked.
    """
    draw = uniform_draw(key, seed)
    if n <= MAX_COLLECTED_ROWS:
        return df.orderBy(draw, *key).limit(n)
    bucket = F.floor(draw * NUM_SAMPLING_BUCKETS)
    remaining = n
    for bucket_id, bucket_size in sorted(df.groupBy(bucket).count().collect()):
        if bucket_size >= remaining:
            return df.where(
                (bucket < bucket_id)
                | is_in_first_n(df, bucket == bucket_id, [draw, *key], remaining)
            )
        remaining -= bucket_size
    return df


def random_split(
    df: DataFrame, key: Sequence[ColumnOrName], weights: Sequence[float], seed: int
) -> list[DataFrame]:
    """Assign every row to exactly one split, with expected split sizes proportional to ``weights``."""
    cumulative_weights = list(accumulate(weights, initial=0))
    boundaries = [weight / cumulative_weights[-1] for weight in cumulative_weights]
    draw = uniform_draw(key, seed)
    return [
        df.where((draw >= low) & (draw < high))
        for low, high in zip(boundaries, boundaries[1:])
    ]
