"""Jobs that process tab-separated rating files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import join_fields
from millrace.operators.materialize import checkpoint
from millrace.operators.reshape import parse_fields
from millrace.plans.ratings import activity, splits, validation
from millrace.plans.reports import Report
from millrace.sources.delimited import write_delimited
from millrace.sources.filesystem import FileSystem
from millrace.sources.text_files import (
    read_numbered_lines,
    read_delimited_lines,
    write_lines,
)

SEPARATOR = "\t"


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings using the declared schema."""
    return read_delimited_lines(spark, path, activity.SCHEMA, SEPARATOR)


def read_ordered_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings with a ``line_id`` that records file order."""
    lines = read_numbered_lines(spark, path).where(F.col("line") != "")
    return parse_fields(lines, "line", SEPARATOR, activity.SCHEMA).select(
        "line_id", *activity.FIELDS
    )


def profile_ratings(spark: SparkSession, ratings: str, output: str) -> None:
    """Write rating counts per value, time of day and user, with users sorted by ascending count."""
    FileSystem(spark).require_absent(output)
    ratings_df = read_ratings(spark, ratings)
    reports = {
        "per_value": activity.compute_distribution(ratings_df).orderBy("rating"),
        "per_time_of_day": activity.count_per_time_of_day(ratings_df),
        "per_user": activity.count_per_user(ratings_df).orderBy("n_ratings", "user_id"),
    }
    for name, report in reports.items():
        write_delimited(report, f"{output}/{name}", header=True)


def fold_ratings(
    spark: SparkSession, ratings: str, output: str, *, folds: int = splits.NUM_FOLDS
) -> None:
    """Split ratings into contiguous folds and write a training set and a test set for each."""
    FileSystem(spark).require_absent(output)
    sorted_df = _sort_by_user_and_movie(
        splits.with_test_fold(read_ordered_ratings(spark, ratings), folds)
    )
    for fold in range(1, folds + 1):
        _write_split(sorted_df, F.col("test_fold") == fold, f"{output}/fold-{fold}")


def cross_validate_ratings(
    spark: SparkSession, ratings: str, *, folds: int = splits.NUM_FOLDS
) -> Report:
    """Cross-validate a predictor with movie and user biases on contiguous folds, and report the error per fold."""
    results = validation.cross_validate(read_ordered_ratings(spark, ratings), folds)
    return {"folds": [row.asDict() for row in results.collect()]}


def hold_out_ratings(
    spark: SparkSession,
    ratings: str,
    output: str,
    name: str,
    first: int,
    last: int,
    *,
    cap: int = 0,
) -> None:
    """Write a train/test split, holding out each user's ratings numbered ``first`` to ``last``, up to ``cap`` total."""
    FileSystem(spark).require_absent(f"{output}/{name}")
    sorted_df = _sort_by_user_and_movie(
        splits.with_user_row_number(read_ordered_ratings(spark, ratings))
    )
    _write_split(
        sorted_df, splits.is_held_out(sorted_df, first, last, cap), f"{output}/{name}"
    )


def _sort_by_user_and_movie(ratings: DataFrame) -> DataFrame:
    """Sort and checkpoint once for all splits, since filtering preserves row order."""
    return checkpoint(ratings.orderBy("user_id", "movie_id", "line_id"))


def _write_split(sorted_df: DataFrame, is_test: Column, output_dir: str) -> None:
    line = join_fields(activity.FIELDS, SEPARATOR)
    write_lines(sorted_df.where(is_test), line, f"{output_dir}/test")
    write_lines(sorted_df.where(~is_test), line, f"{output_dir}/train")
