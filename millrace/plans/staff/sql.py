"""DuckDB reference SQL for the staff queries."""

from millrace.plans.sql import integer_sql

_VALUE_PATTERN = r"(?:NULL|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)|''(?:[^''\\]|\\.)*'')"
_TUPLE_PATTERN = rf"\({_VALUE_PATTERN}(,{_VALUE_PATTERN})*\)[,;]"

_TUPLES_CTE = rf"""
WITH bodies AS (
    SELECT *, regexp_replace(line, '^INSERT INTO `[^`]+` VALUES ', '') AS body,
           last_value(nullif(regexp_extract(line, '^INSERT INTO `([^`]+)` VALUES ', 1), '') IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY line_id) AS table_name
    FROM sql_dump_lines
), tuples AS (
    SELECT line_id, table_name,
           list_transform(regexp_extract_all(body, '{_VALUE_PATTERN}'), lambda v: CASE
               WHEN v[1] = '''' THEN regexp_replace(v[2:-2], '\\(.)', '\1', 'g') ELSE nullif(v, 'NULL') END) AS f
    FROM bodies WHERE table_name NOTNULL AND regexp_full_match(body, '{_TUPLE_PATTERN}')
)"""

SQL_DUMP_LOAD = (
    f"{_TUPLES_CTE} SELECT line_id, table_name, f AS field_values FROM tuples"
)

DUMP_REJECTED_TUPLES = f"""{_TUPLES_CTE}, declared(table_name, types) AS (
    VALUES ('departments', ['text', 'text']), ('employees', ['bigint', 'date', 'text', 'text', 'text', 'date']),
           ('dept_manager', ['bigint', 'text', 'date', 'date']), ('titles', ['bigint', 'text', 'date', 'date']),
           ('salaries', ['bigint', 'int', 'date', 'date'])
)
SELECT line_id, file_name, table_name,
       CASE WHEN NOT regexp_full_match(body, '{_TUPLE_PATTERN}') THEN 'broken tuple'
            WHEN types ISNULL THEN 'unknown table'
            WHEN len(f) <> len(types) THEN 'wrong length'
            WHEN list_filter(f, lambda v, i: v NOTNULL AND CASE types[i]
                WHEN 'bigint' THEN {integer_sql("v", "BIGINT")} ISNULL WHEN 'int' THEN {integer_sql("v")} ISNULL
                WHEN 'date' THEN TRY_CAST(v AS DATE)::VARCHAR IS DISTINCT FROM v END) <> [] THEN 'wrong type'
       END AS reason, line
FROM bodies LEFT JOIN tuples USING (line_id, table_name) LEFT JOIN declared USING (table_name)
WHERE starts_with(body, '(') AND reason NOTNULL"""

STAFF_CONSTRAINT_CHECK = f"""{_TUPLES_CTE}, shapes(table_name, width, required, key_fields) AS (
    VALUES ('departments', 2, 2, [1]), ('employees', 6, 6, [1]), ('dept_manager', 4, 4, [1, 2]),
           ('titles', 4, 3, [1, 2, 3]), ('salaries', 4, 4, [1, 3])
), t AS (
    SELECT *, list_select(f, key_fields) AS pk FROM tuples JOIN shapes USING (table_name) WHERE len(f) = width
)
SELECT line_id, 'not_null' AS rule_name, table_name FROM t WHERE list_count(f[:required]) < required
UNION ALL
SELECT line_id, 'primary_key', table_name FROM t WHERE list_count(pk) = len(pk)
QUALIFY row_number() OVER (PARTITION BY table_name, pk ORDER BY line_id) > 1
UNION ALL
SELECT line_id, 'unique_name', table_name FROM t WHERE table_name = 'departments' AND f[2] NOTNULL
QUALIFY row_number() OVER (PARTITION BY f[2] ORDER BY line_id) > 1
UNION ALL
SELECT line_id, 'gender', table_name FROM t WHERE table_name = 'employees' AND f[5] NOT IN ('M', 'F')
UNION ALL
SELECT line_id, 'employee_exists', table_name FROM t
ANTI JOIN (SELECT f[1] AS emp_no FROM t WHERE table_name = 'employees') ON emp_no = f[1]
WHERE table_name IN ('dept_manager', 'titles', 'salaries') AND f[1] NOTNULL
UNION ALL
SELECT line_id, 'department_exists', table_name FROM t
ANTI JOIN (SELECT f[1] AS dept_no FROM t WHERE table_name = 'departments') ON dept_no = f[2]
WHERE table_name = 'dept_manager' AND f[2] NOTNULL"""

LATEST_ASSIGNMENT_DATES = """
SELECT emp_no, max(from_date) AS from_date, max(to_date) AS to_date FROM dept_emp GROUP BY emp_no"""

CURRENT_DEPARTMENT = """
SELECT * FROM dept_emp
QUALIFY from_date = max(from_date) OVER (PARTITION BY emp_no) AND to_date = max(to_date) OVER (PARTITION BY emp_no)"""

STAFF_PAY_REPORT = f"""{_TUPLES_CTE}, firsts AS (
    SELECT table_name, f[1] AS emp_no, f FROM tuples
    WHERE f[1] NOTNULL AND CASE table_name
        WHEN 'employees' THEN len(f) = 6
        WHEN 'titles' THEN len(f) = 4 AND f[4] = '9999-01-01'
        WHEN 'salaries' THEN len(f) = 4 AND f[4] = '9999-01-01' AND regexp_full_match(f[2], '[0-9]{{1,9}}') END
    QUALIFY row_number() OVER (PARTITION BY table_name, f[1] ORDER BY line_id) = 1
)
SELECT title, gender, count(*) AS n_employees, sum(salary)::BIGINT AS total_salary, avg(salary) AS mean_salary
FROM (SELECT emp_no, f[5] AS gender FROM firsts WHERE table_name = 'employees')
JOIN (SELECT emp_no, f[2] AS title FROM firsts WHERE table_name = 'titles') USING (emp_no)
JOIN (SELECT emp_no, f[2]::BIGINT AS salary FROM firsts WHERE table_name = 'salaries') USING (emp_no)
GROUP BY ALL"""
