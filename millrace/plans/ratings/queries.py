"""Queries on the ``movie_ratings`` table, some joined with ``movie_users`` and ``movies``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.reshape import flatten_fields
from millrace.operators.sampling import take_sample
from millrace.plans.ratings import activity, genres, splits, validation
from millrace.sources.tables import load_table


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movie_ratings")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per star value and include overall summary statistics."""
    return activity.compute_distribution(_load_ratings(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user."""
    return activity.count_per_user(_load_ratings(spark, data_dir))


def rating_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour and time-of-day bucket of each rating."""
    return activity.with_time_of_day(_load_ratings(spark, data_dir)).select(
        "line_id", "hour_of_day", "time_of_day"
    )


def ratings_per_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per time-of-day bucket."""
    return activity.count_per_time_of_day(_load_ratings(spark, data_dir))


def rating_fields_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ratings to long format, with one row per record and field."""
    return flatten_fields(_load_ratings(spark, data_dir), ["line_id"], activity.FIELDS)


def rating_take_sample(
    spark: SparkSession, data_dir: str, n: int = 2, seed: int = 123
) -> DataFrame:
    """Return a random sample of exactly ``n`` ratings."""
    return take_sample(_load_ratings(spark, data_dir), ["line_id"], n, seed)


def user_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's rating history into a single row."""
    return activity.collect_user_histories(_load_ratings(spark, data_dir))


def rating_leading_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the ratings that precede each user's first rating below three stars."""
    return activity.with_high_rating_prefix_flag(
        _load_ratings(spark, data_dir), at_least=3
    ).select("line_id", "user_id", "in_prefix")


def top_raters_aged_35(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active users aged 35 or older, with their rank among all users."""
    return activity.get_top_raters(
        _load_ratings(spark, data_dir),
        load_table(spark, data_dir, "movie_users"),
        min_age=35,
        k=5,
    )


def audience_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by user occupation and movie release year."""
    users = load_table(spark, data_dir, "movie_users")
    movies = load_table(spark, data_dir, "movies")
    return activity.build_audience_report(_load_ratings(spark, data_dir), users, movies)


def rating_five_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to one of five contiguous cross-validation folds, in file order."""
    return splits.with_test_fold(
        _load_ratings(spark, data_dir).select("line_id", "user_id", "movie_id")
    )


def rating_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag two disjoint holdout sets: each user's first ten ratings and their next ten."""
    numbered = splits.with_user_row_number(
        _load_ratings(spark, data_dir).select("line_id", "user_id")
    )
    flags = {
        f"in_test_{name}": splits.is_held_out(numbered, *bounds)
        for name, bounds in splits.HOLDOUT_RANGES.items()
    }
    return numbered.withColumns(flags)


def rating_capped_holdout(
    spark: SparkSession, data_dir: str, cap: int = 100_000
) -> DataFrame:
    """Flag the two per-user holdout sets, limiting each to its first ``cap`` candidates in file order."""
    return splits.with_capped_holdouts(
        _load_ratings(spark, data_dir).select("line_id", "user_id"), cap
    )


def rating_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold and mean RMSE of a movie and user bias model under five-fold cross-validation."""
    return validation.cross_validate(_load_ratings(spark, data_dir))


def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, rating count and mean rating per genre."""
    movies = load_table(spark, data_dir, "movies").select("movie_id", "genre_flags")
    return genres.build_genre_report(
        movies, _load_ratings(spark, data_dir), genres.flagged_genres
    )
