"""Transformations for raw web log lines in the ``line`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import cast_if_matches
from millrace.functions.text import field_at, split_fields
from millrace.operators.materialize import with_columns_no_pushdown
from millrace.operators.reshape import parse_fields
from millrace.operators.sets import intersect_rows

SEPARATOR = "\t"

# The fields of a request line, in order.
FIELDS = {
    "host": "string",
    "logname": "string",
    "epoch_seconds": "bigint",
    "http_method": "string",
    "url": "string",
    "response": "int",
    "n_bytes": "bigint",
}
SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items())


def drop_headers(log_df: DataFrame) -> DataFrame:
    """Drop every line that starts with ``host`` and contains ``bytes``, regardless of its position in the log."""
    line = F.col("line")
    return log_df.where(~(line.startswith("host") & line.contains("bytes")))


def parse_requests(
    log_df: DataFrame, separator: str = SEPARATOR, schema: str = SCHEMA
) -> DataFrame:
    """Parse non-header lines into typed columns. Malformed lines are kept and produce nulls."""
    return parse_fields(drop_headers(log_df), "line", separator, schema)


def common_lines(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct non-header lines that appear in both logs."""
    return intersect_rows(
        drop_headers(first).select("line"), drop_headers(second).select("line")
    )


def common_hosts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct hosts that appear in both logs."""

    def extract_hosts(log_df: DataFrame) -> DataFrame:
        return drop_headers(log_df).select(field_at("line", SEPARATOR, 0).alias("host"))

    return intersect_rows(extract_hosts(first), extract_hosts(second)).where(
        F.col("host") != ""
    )


def aggregate_by_host(log_df: DataFrame) -> DataFrame:
    """Compute the request count, total bytes and latest timestamp per host.

    Lines with the wrong field count or an empty host are skipped. Supports batch and streaming DataFrames.
    """
    fields = F.col("fields")

    def parse_long(name: str) -> Column:
        return cast_if_matches(
            F.get(fields, list(FIELDS).index(name)), "[0-9]{1,12}", "bigint"
        )

    return (
        with_columns_no_pushdown(
            drop_headers(log_df), fields=split_fields("line", SEPARATOR)
        )
        .where((F.array_size(fields) == len(FIELDS)) & (fields[0] != ""))
        .select(
            fields[0].alias("host"),
            parse_long("n_bytes").alias("n_bytes"),
            parse_long("epoch_seconds").alias("time"),
        )
        .groupBy("host")
        .agg(
            F.count("*").alias("n_requests"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("total_bytes"),
            F.max("time").alias("last_seen"),
        )
    )
