"""Rating statistics per genre, using a caller-supplied function to extract each movie's genres."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.custom import flat_map_records

# Genre names, in the same order as genre_flags.
GENRE_NAMES = (
    "unknown Action Adventure Animation Children's Comedy Crime Documentary Drama Fantasy "
    "Film-Noir Horror Musical Mystery Romance Sci-Fi Thriller War Western"
).split()


def flagged_genres(movie: dict) -> Iterator[tuple[int, str]]:
    """Yield ``(id, name)`` for each known genre set to 1 in ``genre_flags``. This is the standard genre extractor."""
    for genre_id, (name, flag) in enumerate(
        zip(GENRE_NAMES, movie["genre_flags"] or ())
    ):
        if flag == 1:
            yield genre_id, name


def build_genre_report(
    movies: DataFrame,
    ratings: DataFrame,
    extract_genres: Callable[[dict], Iterable[tuple]],
) -> DataFrame:
    """Summarize movies and valid ratings (1 to 5) for each genre ``(id, name)`` yielded by ``extract_genres(movie)``.

    Ratings are pre-aggregated per movie to avoid skew from popular movies; the extractor never runs per rating.
    """
    valid_ratings = ratings.where(F.col("rating").between(1, 5))
    movie_totals = valid_ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )
    return (
        flat_map_records(
            movies, extract_genres, "genre_id int, genre_name string", keep=["movie_id"]
        )
        .join(movie_totals, "movie_id", "left")
        .groupBy("genre_id", "genre_name")
        .agg(
            F.count("*").alias("n_movies"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        )
    )
