"""Load tables from SQL dump files that contain one tuple per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from millrace.functions.parsing import DECIMAL, is_full_match, parse_as
from millrace.operators.constraints import Table
from millrace.operators.joins import join_lookup
from millrace.operators.materialize import checkpoint, with_columns_no_pushdown
from millrace.operators.ordering import forward_fill
from millrace.sources.batches import replacing

CURRENT, REJECTED = "current", "rejected"

# Tuple line grammar. The patterns never backtrack, so a line of any length is matched in a single pass.
_INSERT_PREFIX = "INSERT INTO `([^`]++)` VALUES "
_VALUE = rf"NULL|{DECIMAL}|'(?:[^'\\]++|\\(?s:.))*+'"
_TUPLE = rf"(?:{_INSERT_PREFIX})?+\((?:{_VALUE})(?:,(?:{_VALUE}))*+\)[,;]"
_NEXT_VALUE = rf"\G(?:,|(?:{_INSERT_PREFIX})?+\()({_VALUE})"


def parse_dump_tuples(lines_df: DataFrame) -> DataFrame:
    """Parse the well-formed tuples that belong to a table, given lines with ``line_id`` and ``file_name``.

    A tuple's ``table_name`` comes from the nearest ``INSERT INTO`` at or before it in the same file. Its
    ``field_values`` are strings, with SQL NULL mapped to null.
    """
    tuples_df = _with_table_name(lines_df).where(
        F.col("table_name").isNotNull() & is_full_match("line", _TUPLE)
    )
    return tuples_df.select(
        "line_id", "table_name", _field_values().alias("field_values")
    )


def validate_tuples(lines_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Parse lines that start like a tuple and add a rejection ``reason``, which is null for valid tuples."""
    candidates_df = _with_table_name(lines_df).where(
        F.col("line").rlike(rf"\A(?:{_INSERT_PREFIX})?+\(")
    )
    parsed_df = with_columns_no_pushdown(
        candidates_df,
        field_values=F.when(is_full_match("line", _TUPLE), _field_values()),
    )
    return with_columns_no_pushdown(parsed_df, reason=_rejection_reason(tables))


def write_dump_tables(
    lines_df: DataFrame, tables: Sequence[Table], output_dir: str
) -> None:
    """Write one typed Parquet table per declared table and quarantine invalid tuples.

    Each run publishes all its tables together as ``<output_dir>/current/<table>``, replacing the previous
    run's output. Invalid tuples are written to the ``rejected`` table with their file, line and reason.
    Their line numbers are accurate only if ``line_id`` has no gaps, as with ``read_numbered_lines``.
    """
    validated_df = checkpoint(validate_tuples(lines_df, tables))
    file_offsets_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("first_id")
    )
    rejected_df = join_lookup(
        validated_df.where(F.col("reason").isNotNull()), file_offsets_df, "file_name"
    )
    line_no = (F.col("line_id") - F.col("first_id") + 1).alias("line_no")
    with replacing(lines_df.sparkSession, output_dir, CURRENT) as batch_dir:
        for table in tables:
            accepted_df = validated_df.where(
                F.col("reason").isNull() & table.holds_tuple()
            )
            typed_columns = [
                value.alias(name) for name, value in _typed_fields(table).items()
            ]
            accepted_df.select(*typed_columns).write.parquet(
                f"{batch_dir}/{table.name}"
            )
        rejected_df.select(
            "file_name", line_no, "table_name", "reason", "line"
        ).write.parquet(f"{batch_dir}/{REJECTED}")


def read_dump_table(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read a table published by the latest run of ``write_dump_tables``."""
    return spark.read.parquet(f"{output_dir}/{CURRENT}/{table_name}")


def _with_table_name(lines_df: DataFrame) -> DataFrame:
    insert_target = F.when(
        F.col("line").startswith("INSERT"),
        F.regexp_extract("line", rf"\A{_INSERT_PREFIX}", 1),
    )
    tagged_df = lines_df.withColumn("table_name", F.nullif(insert_target, F.lit("")))
    return forward_fill(tagged_df, "table_name", ["line_id"], by=["file_name"])


def _field_values() -> Column:
    return F.transform(
        F.regexp_extract_all("line", F.lit(_NEXT_VALUE), 2), _decode_sql_literal
    )


def _decode_sql_literal(value: Column) -> Column:
    unquoted = value.substr(F.lit(2), F.length(value) - 2)
    unescaped = F.when(
        value.contains("\\"), F.regexp_replace(unquoted, r"(?s)\\(.)", "$1")
    ).otherwise(unquoted)
    return F.when(value.startswith("'"), unescaped).when(value != "NULL", value)


def _typed_fields(table: Table) -> dict[str, Column]:
    return {
        name: parse_as(table.field(name), DataType.fromDDL(dtype))
        for name, dtype in table.columns.items()
    }


def _rejection_reason(tables: Sequence[Table]) -> Column:
    reason = F.when(F.col("field_values").isNull(), "broken tuple")
    for table in tables:
        typed_fields = _typed_fields(table)
        cast_failures = F.array(
            *[
                typed_fields[name].isNull() & table.field(name).isNotNull()
                for name in typed_fields
            ]
        )
        reason = reason.when(
            table.holds_tuple(),
            F.when(F.array_contains(cast_failures, True), "wrong type"),
        )
        reason = reason.when(F.col("table_name") == table.name, "wrong length")
    return reason.otherwise("unknown table")
