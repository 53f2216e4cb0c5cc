"""Reshaping operators: parse lines into fields, unpivot fields into rows, and replicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.parsing import parse_as
from millrace.functions.text import split_fields
from millrace.session import get_task_slots

# Maximum number of copies of a row generated per chunk.
COPIES_PER_CHUNK = 4096


def repeat_rows(
    df: DataFrame, count_column: str, index_column: str | None = None
) -> DataFrame:
    """Repeat each row ``count_column`` times, optionally adding a 0-based copy index as ``index_column``.

    This is the inverse of ``groupBy().count()``, so a job can shuffle counts instead of duplicate rows. Rows
    with a high count are expanded in chunks distributed across all tasks.
    """
    n_slots = get_task_slots(df.sparkSession)
    last_index = F.col(count_column).cast("bigint") - 1
    zero, chunk_size, stride = (
        F.lit(n).cast("bigint")
        for n in (0, COPIES_PER_CHUNK, COPIES_PER_CHUNK * n_slots)
    )
    single_chunk = df.where(
        F.col(count_column).between(1, COPIES_PER_CHUNK)
    ).withColumn("_from", zero)
    multi_chunk = (
        df.where(F.col(count_column) > COPIES_PER_CHUNK)
        .withColumn(
            "_from",
            F.explode(F.sequence(zero, F.least(last_index, stride - 1), chunk_size)),
        )
        .repartition(n_slots)
        .withColumn("_from", F.explode(F.sequence("_from", last_index, stride)))
    )
    indices = F.sequence("_from", F.least(last_index, F.col("_from") + chunk_size - 1))
    copies = single_chunk.unionByName(multi_chunk).select(
        *df.columns, F.explode(indices).alias(index_column or "_copy")
    )
    return copies.drop("_copy")


def parse_fields(
    df: DataFrame, column: str, separator: str, schema: StructType | str
) -> DataFrame:
    """Replace a column of delimited lines with the typed fields of ``schema``, plus ``n_fields``.

    Quotes are treated as literal characters. Missing or malformed fields become null, and extra fields are ignored.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = [
        parse_as(F.get(column, i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    passthrough_columns = [name for name in df.columns if name != column]
    split_df = df.withColumn(column, split_fields(column, separator))
    return split_df.select(
        *passthrough_columns, *fields, F.array_size(column).alias("n_fields")
    )


def flatten_fields(
    df: DataFrame, keep: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot ``fields`` into rows of ``field_index``, ``field_value`` and its string form ``field_text``.

    To expand records with a custom function, see ``operators.custom.flat_map_records``.
    """
    exploded = df.select(
        *keep, F.posexplode(F.array(*fields)).alias("field_index", "field_value")
    )
    return exploded.withColumn("field_text", F.col("field_value").cast("string"))


def to_wide_column_cells(df: DataFrame, row_key: str, column_family: str) -> DataFrame:
    """Convert a table to wide-column cells: one per non-null value, keyed by row key, column family and qualifier."""
    qualifiers = [name for name in df.columns if name != row_key]
    stack_args = [
        arg for name in qualifiers for arg in (F.lit(name), df[name].cast("string"))
    ]
    cells = df.select(
        F.coalesce(
            df[row_key].cast("string"), F.raise_error(f"Row key {row_key} is null")
        ).alias("row_key"),
        F.lit(column_family).alias("column_family"),
        F.stack(F.lit(len(qualifiers)), *stack_args).alias("qualifier", "cell_value"),
    )
    return cells.where(F.col("cell_value").isNotNull())
