"""DuckDB reference SQL for the log queries."""

from millrace.plans.sql import integer_sql

_REQUESTS_CTE = """
WITH requests AS (
    SELECT log_name, line, string_split(line, chr(9)) AS f FROM web_logs
    WHERE NOT (starts_with(line, 'host') AND contains(line, 'bytes'))
)"""

LOG_MERGE = (
    f"{_REQUESTS_CTE} SELECT line FROM requests WHERE log_name IN ('july', 'august')"
)

LOG_COMMON_LINES = f"""{_REQUESTS_CTE}
SELECT line FROM requests WHERE log_name = 'july' INTERSECT SELECT line FROM requests WHERE log_name = 'august'"""

LOG_COMMON_HOSTS = f"""{_REQUESTS_CTE}
SELECT f[1] AS host FROM requests WHERE log_name = 'july' AND f[1] <> ''
INTERSECT SELECT f[1] FROM requests WHERE log_name = 'august'"""

LOG_SUBTRACT = """
SELECT line FROM web_logs
WHERE log_name = 'august' AND line NOT IN (SELECT line FROM web_logs WHERE log_name = 'july')"""

LOG_PARSE_FIELDS = f"""{_REQUESTS_CTE}
SELECT log_name, f[1] AS host, {integer_sql("f[3]", "BIGINT")} AS epoch_seconds, f[4] AS http_method, f[5] AS url,
       {integer_sql("f[6]")} AS response, {integer_sql("f[7]", "BIGINT")} AS n_bytes, len(f)::INTEGER AS n_fields
FROM requests"""
