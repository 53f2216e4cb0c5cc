"""DuckDB reference SQL for the import queries."""

DB_TABLE_IMPORT = r"""
SELECT array_to_string(
    list_transform([line_id, user_id, movie_id, rating, rated_at], lambda v: coalesce(v::VARCHAR, '\N')), ',') AS line
FROM movie_ratings"""

DB_FILTERED_IMPORT = "SELECT * FROM airports WHERE country = 'USA'"

WIDE_COLUMN_LOAD = """
SELECT user_id::VARCHAR AS row_key, 'user_cf' AS column_family, qualifier, cell_value
FROM movie_users UNPIVOT (cell_value FOR qualifier IN (age, gender, occupation, zip_code))"""

_CATALOG_COLUMNS = {
    "airports": "iata airport_name city state_code country latitude longitude",
    "dept_emp": "emp_no dept_no from_date to_date",
    "movie_ratings": "line_id user_id movie_id rating rated_at",
    "movie_users": "user_id age gender occupation zip_code",
}

DB_CATALOG_IMPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
               count(*) AS n_rows, count(*) - count({column}) AS n_null FROM {table}"""
    for table, columns in _CATALOG_COLUMNS.items()
    for position, column in enumerate(columns.split(), 1)
)
