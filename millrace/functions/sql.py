"""Expose the library's date and title functions to Spark SQL.

They are defined as SQL UDFs rather than Python UDFs, so Spark inlines them into the calling query.
"""

from pyspark.sql import SparkSession

from millrace.functions.dates import DAY_PARTS, NIGHT, DEFAULT_YEAR
from millrace.functions.parsing import INTEGER

_DAY_PART_CASES = " ".join(
    f"WHEN hour BETWEEN {start} AND {end} THEN '{name}'"
    for name, (start, end) in DAY_PARTS.items()
)

_FUNCTION_DEFINITIONS = (
    rf"""trailing_year(text STRING) RETURNS INT
         RETURN coalesce(try_cast(regexp_substr(right(text, 4), r'\A{INTEGER}\z') AS INT), {DEFAULT_YEAR})""",
    """hour_of_epoch(seconds BIGINT) RETURNS INT
       RETURN coalesce(CAST(pmod(seconds, 24 * 3600) DIV 3600 AS INT), 0)""",
    f"""time_of_day(hour INT) RETURNS STRING
        RETURN CASE {_DAY_PART_CASES} ELSE '{NIGHT}' END""",
    """title_stem(title STRING) RETURNS STRING
       RETURN substring_index(title, '(', 1)""",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``trailing_year``, ``hour_of_epoch``, ``time_of_day`` and ``title_stem`` in the session."""
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
