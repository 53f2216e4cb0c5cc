"""DuckDB SQL fragments shared across subject areas."""


def integer_sql(expr: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses a string expression as an integer, ignoring surrounding whitespace."""
    return rf"TRY_CAST(nullif(regexp_extract({expr}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1), '') AS {data_type})"


def number_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a finite double, ignoring surrounding whitespace."""
    extract_sql = rf"regexp_extract({expr}, '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1)"
    return f"list_filter([TRY_CAST({extract_sql} AS DOUBLE)], lambda x: isfinite(x))[1]"
