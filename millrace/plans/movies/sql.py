"""DuckDB reference SQL for the movie and user queries."""

from millrace.plans.sql import integer_sql

RELEASE_YEAR = "coalesce(TRY_CAST(regexp_extract(right(release_date, 4), '^[+-]?[0-9]+$') AS INTEGER), 1900)"

_YEARS_CTE = f"WITH years AS (SELECT movie_id, {RELEASE_YEAR} AS y FROM movies)"
_AGES_CTE = f"WITH ages AS (SELECT * FROM (SELECT {integer_sql('age')}::BIGINT AS age FROM movie_users) WHERE age NOTNULL)"
_TERMS_CTE = """
WITH terms AS (
    SELECT DISTINCT movie_id, unnest(regexp_extract_all(split_part(title, '(', 1), '[^ ]+')) AS term FROM movies
), dictionary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index FROM terms GROUP BY term
)"""

MOVIES_PER_YEAR = f"""{_YEARS_CTE}
SELECT y AS release_year, 1998 - nullif(y, 1900) AS movie_age, count(*) AS n_movies FROM years GROUP BY ALL"""

MOVIE_YEAR_IMPUTATION = f"""{_YEARS_CTE}
SELECT movie_id,
       coalesce(nullif(y, 1900), (SELECT trunc(median(y)) FROM years WHERE y <> 1900), 1900)::INTEGER AS release_year,
       y = 1900 AS was_bad
FROM years"""

MOVIE_YEAR_STATISTICS = f"""{_YEARS_CTE}
SELECT trunc(avg(y))::BIGINT AS mean_year, trunc(median(y))::BIGINT AS median_year FROM years WHERE y <> 1900"""

MOVIE_GENRE_LISTS = """
WITH genres AS (
    SELECT movie_id, flags, list_filter(range(len(flags)), lambda i: flags[i + 1] = 1)::INTEGER[] AS ids
    FROM (SELECT movie_id, coalesce(genre_flags, []) AS flags FROM movies)
)
SELECT movie_id, ids AS genre_ids, ids[1] AS first_genre, ids[2:] AS other_genres, list_contains(ids, 8) AS is_drama,
       list_reverse_sort(list_distinct(ids || [1, 2])) AS with_defaults,
       coalesce(list_sum(flags), 0)::BIGINT AS flag_sum, list_max(flags) AS flag_max, list_avg(flags) AS flag_mean
FROM genres"""

TITLE_TEXT_FEATURES = """
SELECT movie_id, upper(replace(t, 'ß', 'SS')) AS title_upper, length(t)::INTEGER AS n_chars,
       len(regexp_extract_all(t, '[A-Z]'))::INTEGER AS n_capitals,
       list_reduce(list_sort(list_distinct(regexp_extract_all(t, '(?s).'))), lambda a, b: a || b, '')
           AS distinct_chars,
       CASE WHEN t NOTNULL THEN list_reduce(
           list_filter(['a', 'e', 'i', 'o', 'u'], lambda v: contains(t, v)), lambda a, b: a || b, '') END AS vowels,
       starts_with(title_upper, 'THE ') OR contains(title_upper, ', THE') AS has_article
FROM (SELECT movie_id, trim(title, ' ') AS t FROM movies)"""

TITLE_TERM_DICTIONARY = f"{_TERMS_CTE} SELECT * FROM dictionary"

TITLE_TERM_VECTORS = f"""{_TERMS_CTE}
SELECT movie_id, (SELECT count(*) FROM dictionary) AS vector_size,
       coalesce(list(term_index ORDER BY term_index) FILTER (term_index NOTNULL), []) AS term_indices
FROM movies LEFT JOIN terms USING (movie_id) LEFT JOIN dictionary USING (term) GROUP BY movie_id"""

USER_DEMOGRAPHICS = """
SELECT occupation, count(*) AS n_users, (SELECT count(*) FROM movie_users) AS total_users,
       (SELECT count(*) FROM (SELECT DISTINCT gender FROM movie_users)) AS n_genders,
       (SELECT count(*) FROM (SELECT DISTINCT occupation FROM movie_users)) AS n_occupations,
       (SELECT count(*) FROM (SELECT DISTINCT zip_code FROM movie_users)) AS n_zip_codes
FROM movie_users GROUP BY occupation"""

USER_AGE_HISTOGRAM = f"""{_AGES_CTE}
SELECT age_from::INTEGER AS age_from, count(age) AS n_users
FROM range(0, 85, 5) bands(age_from) LEFT JOIN ages ON age >= age_from AND age < age_from + 5 GROUP BY ALL"""

USER_AGE_SHARES = f"""{_AGES_CTE}, span AS (
    SELECT min(age) AS lo, max(age) AS hi, count(*) AS total FROM ages HAVING count(*) > 0
), binned AS (
    SELECT CASE WHEN age = hi THEN 19 ELSE 20 * (age - lo) // (hi - lo) END AS bin_no, age FROM ages, span
)
SELECT bin_no::INTEGER AS bin_no, lo + bin_no * (hi - lo) / 20 AS age_from, count(age) AS n_users,
       count(age) / total AS user_share
FROM (SELECT * FROM span, range(20) bins(bin_no)) LEFT JOIN binned USING (bin_no) GROUP BY bin_no, lo, hi, total"""

OCCUPATION_ONE_HOT = """
WITH dictionary AS (
    SELECT occupation, (row_number() OVER (ORDER BY occupation) - 1)::INTEGER AS occupation_index
    FROM movie_users WHERE occupation NOTNULL GROUP BY occupation
)
SELECT user_id, occupation_index,
       list_transform(range(k), lambda i: (i IS NOT DISTINCT FROM occupation_index)::INTEGER) AS one_hot
FROM movie_users LEFT JOIN dictionary USING (occupation), (SELECT count(*) AS k FROM dictionary)"""

USERS_PER_REGION = """
WITH regions AS (SELECT * FROM postcodes QUALIFY line_id = max(line_id) OVER (PARTITION BY prefix))
SELECT coalesce(region_name, 'Unknown') AS region_name, count(*) AS n_users
FROM movie_users LEFT JOIN regions ON prefix = split_part(zip_code, ' ', 1) WHERE zip_code <> '' GROUP BY 1"""
