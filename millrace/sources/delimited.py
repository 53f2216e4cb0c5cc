"""Read and write CSV and TSV files with optionally quoted fields."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from millrace.functions.text import split_fields
from millrace.operators.sets import union_by_name
from millrace.sources.text_files import Paths, as_path_list

# Null representation used in database exports.
NULL_MARKER = "\\N"

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

EXPORT_FORMAT = {
    **CSV_DIALECT,
    "nullValue": NULL_MARKER,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_LINE_END_ESCAPES = {"\n": "\\n", "\r": "\\r"}


def read_delimited(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str,
    separator: str = ",",
    header: bool = False,
) -> DataFrame:
    """Read one record per line with an explicit schema. Empty, missing and malformed fields become null."""
    reader = spark.read.options(**CSV_DIALECT, sep=separator, header=header).schema(
        schema
    )
    return reader.csv(as_path_list(paths))


def read_fields_by_position(
    spark: SparkSession,
    paths: Paths,
    positions: dict[str, int],
    separator: str = ",",
    header: bool = False,
) -> DataFrame:
    """Read selected fields as strings. ``positions`` maps column names to 0-based field indices."""
    schema = ", ".join(f"field_{i} string" for i in range(max(positions.values()) + 1))
    df = read_delimited(spark, paths, schema, separator, header)
    return df.select(
        *[F.col(f"field_{i}").alias(name) for name, i in positions.items()]
    )


def read_with_inferred_schema(
    spark: SparkSession,
    dataset_paths: Paths,
    separator: str = ",",
    header: bool = True,
    line_end: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Read and union datasets using schema inference, which requires an extra scan.

    Datasets with the same columns are inferred together, so a column that is empty in one gets its
    type from the others. Missing columns are filled with null. Quoted fields may contain line breaks,
    so each file is read by a single task unless ``splittable`` is set, which assumes one record per line.
    ``line_end`` is detected per file if not specified.
    """

    def read_csv(paths: list[str], infer_schema: bool) -> DataFrame:
        reader = spark.read.options(
            **CSV_DIALECT, sep=separator, header=header, multiLine=not splittable
        )
        return reader.csv(paths, inferSchema=infer_schema, lineSep=line_end)

    paths_by_columns = defaultdict(list)
    for path in as_path_list(dataset_paths):
        paths_by_columns[tuple(read_csv([path], infer_schema=False).columns)].append(
            path
        )
    return union_by_name(
        *[read_csv(paths, infer_schema=True) for paths in paths_by_columns.values()]
    )


def write_delimited(
    df: DataFrame, output_dir: str, separator: str = ",", header: bool = False
) -> None:
    """Write delimited files with nulls as empty fields. Fails if ``output_dir`` already exists."""
    df.write.options(**CSV_DIALECT, sep=separator, header=header).csv(output_dir)


def write_export(df: DataFrame, output_dir: str) -> None:
    """Write CSV files that round-trip losslessly through ``read_export``. Fails if ``output_dir`` already exists.

    Nulls are written as ``NULL_MARKER``. Backslashes and line endings in strings are escaped, so no value
    collides with the marker, every record stays on one line, and the files are splittable.
    """
    create_export_writer(df).csv(output_dir)


def create_export_writer(df: DataFrame) -> DataFrameWriter:
    """Return the writer used by ``write_export``, so callers can set additional options."""
    return _map_text_columns(df, _escape).write.options(**EXPORT_FORMAT)


def read_export(
    spark: SparkSession, paths: Paths, schema: StructType | str
) -> DataFrame:
    """Read files written by ``write_export``."""
    return unescape_text_columns(
        spark.read.options(**EXPORT_FORMAT).schema(schema).csv(as_path_list(paths))
    )


def unescape_text_columns(df: DataFrame) -> DataFrame:
    """Unescape backslashes and line endings in string columns of a table or stream read with ``EXPORT_FORMAT``."""
    return _map_text_columns(df, _unescape)


def _map_text_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(df[name]) for name in string_columns})


def _escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for line_end, escaped in _LINE_END_ESCAPES.items():
        text = F.replace(text, F.lit(line_end), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_line_endings(segment: Column) -> Column:
        for line_end, escaped in _LINE_END_ESCAPES.items():
            segment = F.replace(segment, F.lit(escaped), F.lit(line_end))
        return segment

    unescaped = F.array_join(
        F.transform(split_fields(text, "\\\\"), unescape_line_endings), "\\"
    )
    return F.when(text.contains("\\"), unescaped).otherwise(text)
