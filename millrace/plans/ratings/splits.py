"""Train/test splits for recommender models, based on the file order of the ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.materialize import checkpoint
from millrace.operators.ordering import with_row_index
from millrace.operators.splits import is_in_first_n, with_contiguous_folds

NUM_FOLDS = 5

# Inclusive ranges of per-user row numbers for the two standard holdout sets.
HOLDOUT_RANGES = {"a": (1, 10), "b": (11, 20)}


def with_test_fold(ratings: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``test_fold``, the fold in which each rating is test data. It is training data in all other folds."""
    return with_contiguous_folds(ratings, ["line_id"], num_folds, "test_fold")


def with_user_row_number(ratings: DataFrame) -> DataFrame:
    """Add ``user_row``, a 1-based row number within each user's ratings."""
    return with_row_index(ratings, ["line_id"], "user_row", by=["user_id"], start=1)


def is_held_out(
    numbered_ratings: DataFrame, first_row: int, last_row: int, cap: int = 0
) -> Column:
    """Return whether a rating's ``user_row`` is between ``first_row`` and ``last_row``, inclusive.

    A positive ``cap`` limits the test set to that many ratings, taken in file order.
    """
    in_range = F.col("user_row").between(first_row, last_row)
    return (
        is_in_first_n(numbered_ratings, in_range, ["line_id"], cap)
        if cap > 0
        else in_range
    )


def with_capped_holdouts(ratings: DataFrame, cap: int) -> DataFrame:
    """Add ``candidate_for`` (the holdout set), ``candidate_no`` (the row number within it) and ``is_test``.

    Candidates are numbered from 1 in file order, and the first ``cap`` are test rows. ``cap <= 0`` means no limit.
    """
    holdout = F.coalesce(
        *[
            F.when(F.col("user_row").between(*bounds), name)
            for name, bounds in HOLDOUT_RANGES.items()
        ]
    )
    tagged = checkpoint(
        with_user_row_number(ratings)
        .withColumn("candidate_for", holdout)
        .drop("user_row")
    )
    is_candidate = F.col("candidate_for").isNotNull()
    candidates = with_row_index(
        tagged.where(is_candidate),
        ["line_id"],
        "candidate_no",
        by=["candidate_for"],
        start=1,
    )
    all_ratings = candidates.unionByName(
        tagged.where(~is_candidate), allowMissingColumns=True
    )
    return all_ratings.withColumn(
        "is_test",
        is_candidate & (F.col("candidate_no") <= cap) if cap > 0 else is_candidate,
    )
