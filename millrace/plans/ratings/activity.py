"""Movie rating activity by rating value, time of day and user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import nulls_last
from millrace.functions.dates import hour_of_epoch, time_of_day, trailing_year
from millrace.functions.parsing import to_integer
from millrace.functions.sql import register_sql_functions
from millrace.operators.joins import join_lookup
from millrace.operators.materialize import with_global_aggregates
from millrace.operators.ordering import (
    top_k_matching,
    collect_ordered_lists,
    with_take_while_flag,
)

SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
FIELDS = ("user_id", "movie_id", "rating", "rated_at")
LOWEST_RATING, HIGHEST_RATING = 1, 5


def compute_distribution(ratings: DataFrame) -> DataFrame:
    """Count ratings per value and add the overall count, minimum, maximum and mean."""
    counts = ratings.groupBy("rating").agg(F.count("*").alias("n_ratings"))
    rating = F.col("rating")
    n_ratings = F.col("n_ratings")
    global_stats = counts.agg(
        F.sum(n_ratings).alias("total_ratings"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        (
            F.sum(rating * n_ratings) / F.sum(F.when(rating.isNotNull(), n_ratings))
        ).alias("mean_rating"),
    )
    return with_global_aggregates(counts, global_stats)


def count_per_user(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` for each user with at least one rating."""
    return ratings.groupBy("user_id").agg(F.count("*").alias("n_ratings"))


def with_time_of_day(ratings: DataFrame) -> DataFrame:
    """Add the UTC ``hour_of_day`` and the ``time_of_day`` of each rating."""
    ratings_with_hour = ratings.withColumn("hour_of_day", hour_of_epoch("rated_at"))
    return ratings_with_hour.withColumn("time_of_day", time_of_day("hour_of_day"))


def count_per_time_of_day(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and mean for each time-of-day bucket."""
    spark = ratings.sparkSession
    register_sql_functions(spark)
    query = """
        SELECT time_of_day, count(*) AS n_ratings, avg(rating) AS mean_rating
        FROM (SELECT time_of_day(hour_of_epoch(rated_at)) AS time_of_day, rating FROM {ratings})
        GROUP BY time_of_day"""
    return spark.sql(query, ratings=ratings)


def collect_user_histories(ratings: DataFrame, prefix: str = "<>") -> DataFrame:
    """Collect each user's movie IDs into a list and ratings into a string starting with ``prefix``, in file order."""
    user_ratings = ratings.where(F.col("user_id").isNotNull())
    histories = collect_ordered_lists(
        user_ratings,
        {"movie_ids": "movie_id", "ratings": "rating"},
        ["line_id"],
        by=["user_id"],
    )
    rating_sequence = F.concat_ws(
        "", F.lit(prefix), F.col("ratings").cast("array<string>")
    )
    return histories.select(
        "user_id", "movie_ids", rating_sequence.alias("rating_trail")
    )


def with_high_rating_prefix_flag(ratings: DataFrame, at_least: int) -> DataFrame:
    """Add ``in_prefix``, which flags the rows before each user's first rating below ``at_least``."""
    user_ratings = ratings.where(F.col("user_id").isNotNull())
    sort_keys = [*nulls_last("rated_at"), "line_id"]
    return with_take_while_flag(
        user_ratings,
        F.col("rating") >= at_least,
        sort_keys,
        "in_prefix",
        by=["user_id"],
    )


def get_top_raters(
    ratings: DataFrame, users: DataFrame, min_age: int, k: int
) -> DataFrame:
    """Return the ``k`` most active users aged ``min_age`` or older, with their rank among all users."""
    activity = users.select("user_id", to_integer("age").alias("age")).join(
        count_per_user(ratings), "user_id", "left"
    )
    sort_keys = [-F.col("n_ratings"), "user_id"]
    meets_min_age = F.col("age") >= min_age
    return top_k_matching(
        activity.fillna({"n_ratings": 0}), meets_min_age, k, sort_keys, "overall_place"
    )


def build_audience_report(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute the count, distinct user count and mean of valid ratings per occupation and release year.

    Ratings are pre-aggregated by user and year before the join to users. This reduces skew from
    very active users and replaces the distinct user count with a plain count.
    """
    valid_ratings = ratings.where(
        F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    )
    release_years = movies.select(
        "movie_id", trailing_year("release_date").alias("release_year")
    )
    return (
        join_lookup(
            valid_ratings.select("user_id", "movie_id", "rating"),
            release_years,
            "movie_id",
        )
        .groupBy("user_id", "release_year")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
        .join(users.select("user_id", "occupation"), "user_id")
        .groupBy("occupation", "release_year")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_users"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        )
    )
