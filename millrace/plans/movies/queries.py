"""Queries over the tables ``movies``, ``movie_users`` and ``postcodes``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml.terms import binary_term_vectors, build_vocabulary
from millrace.operators.encoding import DictionaryEncoder
from millrace.plans.movies import catalogue, members
from millrace.sources.tables import load_table, repartition_small_scan


def _load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movies")


def _load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        _load_movies(spark, data_dir).select("movie_id", "title"), "movie_id"
    )


def _load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movie_users")


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and movie age for each release year."""
    return catalogue.count_per_year(_load_movies(spark, data_dir))


def movie_year_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release year, imputing missing or unparseable years with the median."""
    return catalogue.impute_release_years(_load_movies(spark, data_dir))


def movie_year_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and median of the known release years, truncated to integers."""
    return catalogue.compute_year_statistics(_load_movies(spark, data_dir)).toDF(
        "mean_year", "median_year"
    )


def movie_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build genre arrays and flag statistics for each movie."""
    return catalogue.build_genre_features(_load_movies(spark, data_dir))


def title_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build case, character and article features for each title."""
    return catalogue.build_title_features(_load_titles(spark, data_dir))


def title_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title vocabulary, indexed in code point order."""
    return build_vocabulary(
        _load_movies(spark, data_dir), catalogue.tokenize_title()
    ).entries.select("term", "term_index")


def title_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each title as a sparse binary vector over the title vocabulary."""
    movies = _load_titles(spark, data_dir)
    terms = catalogue.tokenize_title()
    return binary_term_vectors(
        movies, "movie_id", terms, build_vocabulary(movies, terms)
    )


def title_similar_words(
    spark: SparkSession, data_dir: str, word: str = "Dead", seed: int = 42
) -> DataFrame:
    """Return the 40 title words nearest to ``word`` by embedding similarity."""
    return catalogue.find_similar_title_words(
        _load_titles(spark, data_dir), word, 40, seed
    )


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per occupation, with overall distinct counts of the demographic columns."""
    return members.summarize_demographics(_load_users(spark, data_dir))


def user_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in five-year age bins, up to age 84."""
    return members.age_bands(_load_users(spark, data_dir))


def user_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users in each of 20 equal-width age bins."""
    return members.age_shares(_load_users(spark, data_dir))


def occupation_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's occupation as an index and a one-hot vector."""
    users = _load_users(spark, data_dir).select("user_id", "occupation")
    encoded = DictionaryEncoder(users, "occupation").one_hot(users, "one_hot")
    return encoded.select("user_id", F.col("occupation_index").cast("int"), "one_hot")


def users_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per region, joining on postcode prefix."""
    return members.count_per_region(
        _load_users(spark, data_dir), load_table(spark, data_dir, "postcodes")
    )
