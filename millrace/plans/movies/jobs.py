"""Jobs for pipe-delimited movie and user files, and CSV address files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import DEFAULT_YEAR
from millrace.ml.terms import binary_term_vectors, build_vocabulary
from millrace.operators.encoding import DictionaryEncoder
from millrace.plans.movies import catalogue, members
from millrace.plans.reports import Report
from millrace.sources.delimited import (
    CSV_DIALECT,
    read_fields_by_position,
    write_delimited,
)
from millrace.sources.filesystem import FileSystem
from millrace.sources.text_files import read_numbered_lines, read_delimited_lines

USER_SCHEMA = (
    "user_id bigint, age string, gender string, occupation string, zip_code string"
)
MOVIE_SCHEMA = "movie_id bigint, title string, release_date string, video_release_date string, url string"


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read users from pipe-delimited files."""
    return read_delimited_lines(spark, path, USER_SCHEMA, "|")


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read movies from pipe-delimited files, combining the trailing fields into a ``genre_flags`` array."""
    flag_cols = [f"genre_{i}" for i in range(catalogue.N_GENRES)]
    schema = ", ".join([MOVIE_SCHEMA, *[f"{flag} int" for flag in flag_cols]])
    return (
        read_delimited_lines(spark, path, schema, "|")
        .withColumn("genre_flags", F.array(*flag_cols))
        .drop(*flag_cols)
    )


def profile_movies(spark: SparkSession, movies: str, output: str) -> Report:
    """Write movie counts per year and imputed release years, and report release year statistics."""
    FileSystem(spark).require_absent(output)
    movies_df = read_movies(spark, movies)
    write_delimited(
        catalogue.count_per_year(movies_df).orderBy("release_year"),
        f"{output}/per_year",
        header=True,
    )
    catalogue.impute_release_years(movies_df).write.parquet(f"{output}/years")
    mean, median = catalogue.compute_year_statistics(movies_df).first()
    unknown_years = spark.read.parquet(f"{output}/years").where(
        F.col("release_year") == DEFAULT_YEAR
    )
    return {
        "mean_year": mean,
        "median_year": median,
        "n_still_unknown": unknown_years.count(),
    }


def encode_titles(
    spark: SparkSession, movies: str, output: str, *, look_up: list[str] | None = None
) -> Report:
    """Write the title vocabulary and binary term vectors, and report the indices of the requested terms."""
    FileSystem(spark).require_absent(output)
    movies_df = read_movies(spark, movies)
    terms = catalogue.tokenize_title()
    vocabulary = build_vocabulary(movies_df, terms)
    vocabulary.entries.write.parquet(f"{output}/dictionary")
    binary_term_vectors(movies_df, "movie_id", terms, vocabulary).write.parquet(
        f"{output}/vectors"
    )
    return {
        "n_terms": vocabulary.size,
        "indices": {term: vocabulary.index_of(term) for term in look_up or ()},
    }


def find_similar_words(
    spark: SparkSession, movies: str, word: str, *, count: int = 40, seed: int = 42
) -> Report:
    """Report the title words most similar to a given word, with their cosine similarities."""
    nearest = catalogue.find_similar_title_words(
        read_movies(spark, movies), word, count, seed
    )
    return {row["word"]: row["similarity"] for row in nearest.collect()}


def profile_users(spark: SparkSession, users: str, output: str) -> None:
    """Write user counts per occupation in ascending order, two age histograms and one-hot encoded occupations."""
    FileSystem(spark).require_absent(output)
    users_df = read_users(spark, users)
    reports = {
        "occupations": members.summarize_demographics(users_df).orderBy(
            "n_users", "occupation"
        ),
        "age_bands": members.age_bands(users_df).orderBy("age_from"),
        "age_shares": members.age_shares(users_df).orderBy("bin_no"),
    }
    for name, report in reports.items():
        write_delimited(report, f"{output}/{name}", header=True)
    encoder = DictionaryEncoder(users_df, "occupation")
    encoder.entries.write.parquet(f"{output}/occupation_dictionary")
    encoder.one_hot(users_df.select("user_id", "occupation"), "one_hot").write.parquet(
        f"{output}/encoded"
    )


def count_addresses(
    spark: SparkSession,
    addresses: str,
    postcodes: str,
    output: str,
    *,
    postcode_field: int = 4,
    prefix_field: int = 0,
    region_field: int = 7,
) -> None:
    """Write address counts per region. The address file has a header; field indices are zero-based."""
    FileSystem(spark).require_absent(output)
    zip_codes = read_fields_by_position(
        spark, addresses, {"zip_code": postcode_field}, header=True
    )
    schema = ", ".join(
        f"field_{i} string" for i in range(max(prefix_field, region_field) + 1)
    )
    fields = F.from_csv(
        "line", schema, {name: str(value) for name, value in CSV_DIALECT.items()}
    )
    regions = read_numbered_lines(spark, postcodes).select(
        "line_id",
        fields[f"field_{prefix_field}"].alias("prefix"),
        fields[f"field_{region_field}"].alias("region_name"),
    )
    write_delimited(members.count_per_region(zip_codes, regions), output, header=True)
