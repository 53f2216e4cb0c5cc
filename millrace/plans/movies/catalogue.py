"""Transformations for movie release years, titles and genres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.functions.containers import (
    array_mean,
    list_sum,
    array_tail,
    array_positions,
)
from millrace.functions.dates import DEFAULT_YEAR, trailing_year
from millrace.ml.embeddings import nearest_to, word_vectors
from millrace.operators.cleaning import fill_with_median
from millrace.operators.materialize import checkpoint
from millrace.operators.profiling import integer_mean_and_median

# The year the ratings were collected, used as the reference year for movie age.
CATALOGUE_YEAR = 1998

# A genre ID is an index into a movie's genre flags.
N_GENRES = 19
DRAMA_GENRE_ID = 8
DEFAULT_GENRES = (1, 2)


def count_per_year(movies: DataFrame) -> DataFrame:
    """Count movies per release year and add their age, which is null if the year is unknown."""
    year = F.col("release_year")
    counts = movies.groupBy(trailing_year("release_date").alias("release_year")).agg(
        F.count("*").alias("n_movies")
    )
    return counts.select(
        year,
        F.when(year != DEFAULT_YEAR, CATALOGUE_YEAR - year).alias("movie_age"),
        "n_movies",
    )


def compute_year_statistics(movies: DataFrame) -> DataFrame:
    """Return a single row with the ``mean`` and ``median`` of the known release years."""
    return integer_mean_and_median(
        movies, F.nullif(trailing_year("release_date"), F.lit(DEFAULT_YEAR))
    )


def impute_release_years(movies: DataFrame) -> DataFrame:
    """Return each movie's release year, imputing unknown years with the median."""
    years = movies.select(
        "movie_id", trailing_year("release_date").alias("release_year")
    )
    flagged = years.withColumn("was_bad", F.col("release_year") == DEFAULT_YEAR)
    return fill_with_median(flagged, "release_year", [DEFAULT_YEAR])


def tokenize_title() -> Column:
    """Split the title into words, ignoring everything from the first parenthesis onward."""
    return text.split_terms(text.title_stem("title"), " ")


def find_similar_title_words(
    movies: DataFrame, word: str, k: int, seed: int, epochs: int = 20
) -> DataFrame:
    """Return the ``k`` title words nearest to ``word`` by embedding similarity, or no rows if it is too rare."""
    titles = movies.select("movie_id", tokenize_title().alias("terms"))
    vectors = checkpoint(word_vectors(titles, "movie_id", seed, epochs=epochs))
    return nearest_to(
        vectors, "word", "word_vector", vectors.where(F.col("word") == word), k
    )


def build_title_features(movies: DataFrame) -> DataFrame:
    """Build case, character and article features from each trimmed title."""
    titles = movies.select("movie_id", F.trim("title").alias("title"))
    title_upper = F.col("title_upper")
    return titles.withColumn("title_upper", text.unicode_upper("title")).select(
        "movie_id",
        title_upper,
        F.length("title").alias("n_chars"),
        F.regexp_count("title", F.lit("[A-Z]")).alias("n_capitals"),
        text.distinct_characters("title").alias("distinct_chars"),
        text.intersect_characters("title", "aeiou").alias("vowels"),
        (title_upper.startswith("THE ") | title_upper.contains(", THE")).alias(
            "has_article"
        ),
    )


def build_genre_features(movies: DataFrame) -> DataFrame:
    """Convert each movie's genre flags to genre IDs, with derived array features and flag statistics."""
    flags = movies.select(
        "movie_id", F.coalesce("genre_flags", F.array()).alias("flags")
    )
    return flags.withColumn("genre_ids", array_positions("flags", 1)).select(
        "movie_id",
        "genre_ids",
        F.get("genre_ids", 0).alias("first_genre"),
        array_tail("genre_ids").alias("other_genres"),
        F.array_contains("genre_ids", DRAMA_GENRE_ID).alias("is_drama"),
        F.sort_array(
            F.array_union("genre_ids", F.lit(list(DEFAULT_GENRES))), asc=False
        ).alias("with_defaults"),
        list_sum("flags").alias("flag_sum"),
        F.array_max("flags").alias("flag_max"),
        array_mean("flags").alias("flag_mean"),
    )
