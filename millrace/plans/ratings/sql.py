"""DuckDB reference SQL for the rating queries."""

from millrace.plans.movies.sql import RELEASE_YEAR
from millrace.plans.sql import integer_sql

RATING_DISTRIBUTION = """
SELECT * FROM (SELECT rating, count(*) AS n_ratings FROM movie_ratings GROUP BY rating),
              (SELECT count(*) AS total_ratings, min(rating) AS min_rating, max(rating) AS max_rating,
                      avg(rating) AS mean_rating FROM movie_ratings)"""

RATINGS_PER_USER = (
    "SELECT user_id, count(*) AS n_ratings FROM movie_ratings GROUP BY user_id"
)

RATING_TIME_OF_DAY = """
SELECT line_id, coalesce((rated_at % 86400 + 86400) % 86400 // 3600, 0)::INTEGER AS hour_of_day,
       CASE WHEN hour_of_day < 7 OR hour_of_day > 22 THEN 'night' WHEN hour_of_day < 12 THEN 'morning'
            WHEN hour_of_day < 14 THEN 'lunch' WHEN hour_of_day < 18 THEN 'afternoon' ELSE 'evening'
       END AS time_of_day
FROM movie_ratings"""

RATINGS_PER_TIME_OF_DAY = f"""
SELECT time_of_day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM movie_ratings JOIN ({RATING_TIME_OF_DAY}) USING (line_id) GROUP BY time_of_day"""

RATING_FIELDS_FLATTEN = """
SELECT *, field_value::VARCHAR AS field_text
FROM (SELECT line_id, unnest([0, 1, 2, 3]) AS field_index, unnest([user_id, movie_id, rating, rated_at]) AS field_value
      FROM movie_ratings)"""

USER_MOVIE_LISTS = """
SELECT user_id, coalesce(list(movie_id ORDER BY line_id) FILTER (movie_id NOTNULL), []) AS movie_ids,
       concat('<>', string_agg(rating::VARCHAR, '' ORDER BY line_id)) AS rating_trail
FROM movie_ratings WHERE user_id NOTNULL GROUP BY user_id"""

RATING_LEADING_SPAN = """
SELECT line_id, user_id,
       bool_and(coalesce(rating >= 3, false)) OVER (PARTITION BY user_id ORDER BY rated_at NULLS LAST, line_id)
           AS in_prefix
FROM movie_ratings WHERE user_id NOTNULL"""

TOP_RATERS_AGED_35 = f"""
WITH ranked AS (
    SELECT user_id, {integer_sql("any_value(age)")} AS age, count(line_id) AS n_ratings,
           row_number() OVER (ORDER BY count(line_id) DESC, user_id) AS overall_place
    FROM movie_users LEFT JOIN movie_ratings USING (user_id) GROUP BY user_id
)
SELECT * FROM ranked WHERE age >= 35 ORDER BY overall_place LIMIT 5"""

AUDIENCE_RATING_REPORT = f"""
SELECT occupation, {RELEASE_YEAR} AS release_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM movie_ratings JOIN movie_users USING (user_id) JOIN movies USING (movie_id)
WHERE rating BETWEEN 1 AND 5 GROUP BY ALL"""

RATING_FIVE_FOLDS = """
SELECT line_id, user_id, movie_id,
       (5 * (row_number() OVER (ORDER BY line_id) - 1) // count(*) OVER () + 1)::INTEGER AS test_fold
FROM movie_ratings"""

RATING_USER_HOLDOUT = """
SELECT *, user_row <= 10 AS in_test_a, user_row BETWEEN 11 AND 20 AS in_test_b
FROM (SELECT line_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY line_id) AS user_row
      FROM movie_ratings)"""

RATING_CAPPED_HOLDOUT = """
WITH marked AS (
    SELECT line_id, user_id,
           CASE (row_number() OVER (PARTITION BY user_id ORDER BY line_id) - 1) // 10
               WHEN 0 THEN 'a' WHEN 1 THEN 'b' END AS candidate_for
    FROM movie_ratings
), numbered AS (
    SELECT *, CASE WHEN candidate_for NOTNULL
                   THEN row_number() OVER (PARTITION BY candidate_for ORDER BY line_id) END AS candidate_no
    FROM marked
)
SELECT *, coalesce(candidate_no <= 100000, false) AS is_test FROM numbered"""

RATING_CROSS_VALIDATION = """
WITH folded AS (
    SELECT *, 5 * (row_number() OVER (ORDER BY line_id) - 1) // count(*) OVER () + 1 AS fold FROM movie_ratings
), folds AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS test_fold
), runs AS (
    SELECT *, fold <> test_fold AS trains FROM folded, folds
    WHERE user_id NOTNULL AND movie_id NOTNULL AND rating BETWEEN 1 AND 5
), centred AS (
    SELECT *, rating - avg(rating) FILTER (trains) OVER (PARTITION BY test_fold) AS a FROM runs
), by_movie AS (
    SELECT *, a - coalesce(avg(a) FILTER (trains) OVER (PARTITION BY test_fold, movie_id), 0) AS b FROM centred
), by_user AS (
    SELECT *, b - coalesce(avg(b) FILTER (trains) OVER (PARTITION BY test_fold, user_id), 0) AS c FROM by_movie
), errors AS (
    SELECT test_fold, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
           sqrt(avg(c * c) FILTER (NOT trains)) AS rmse
    FROM folds LEFT JOIN by_user USING (test_fold) GROUP BY test_fold
)
SELECT *, avg(rmse) OVER () AS mean_rmse FROM errors"""

GENRE_RATING_REPORT = """
WITH genres AS (
    SELECT unnest(range(19))::INTEGER AS genre_id, unnest(string_split(
        'unknown Action Adventure Animation Children''s Comedy Crime Documentary Drama Fantasy '
        || 'Film-Noir Horror Musical Mystery Romance Sci-Fi Thriller War Western', ' ')) AS genre_name
)
SELECT genre_id, genre_name, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings,
       avg(rating) AS mean_rating
FROM movies JOIN genres ON genre_flags[genre_id + 1] = 1
LEFT JOIN (FROM movie_ratings WHERE rating BETWEEN 1 AND 5) USING (movie_id)
GROUP BY ALL"""
