"""Read and write plain text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.text import split_lines
from millrace.operators.positions import with_position
from millrace.operators.reshape import parse_fields
from millrace.sources.filesystem import get_input_files, get_input_uris

Paths = str | Sequence[str]

# By default, Spark assigns only 32 small files to each task.
FILES_PER_TASK = 2000


def as_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files as one row per ``line``. LF, CR and CRLF are all line terminators."""
    return spark.read.text(as_path_list(paths)).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines with their ``file_name`` and a zero-based ``line_id`` that runs across the files in name order."""
    lines_df = spark.read.text(as_path_list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
    block_key = F.format_string("%s %019d", "file_name", "block_start")
    return with_position(lines_df, "line_id", run=block_key).drop("block_start")


def read_contents(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per file, including empty files, with ``path``, ``file_name`` and binary ``content``.

    The content is never shuffled. As usual in Spark, names that start with a dot or an underscore are ignored.
    """
    scan_df = spark.read.format("binaryFile").load(as_path_list(paths))
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        len(get_input_files(scan_df)) // FILES_PER_TASK,
    )
    non_empty_df = scan_df.select("path", "content").coalesce(n_tasks)
    # Spark lists empty files but produces no rows for them.
    decoded_path = F.url_decode(
        F.replace(
            F.regexp_replace("uri", r"^(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )
    empty_files_df = (
        get_input_uris(scan_df)
        .select(decoded_path.alias("path"))
        .join(non_empty_df.select("path"), "path", "anti")
    )
    files_df = non_empty_df.union(empty_files_df.withColumn("content", F.lit(b"")))
    return files_df.select(
        "path", F.substring_index("path", "/", -1).alias("file_name"), "content"
    )


def read_whole_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per file, including empty files, with ``path``, ``file_name`` and the full UTF-8 ``text``."""
    return read_contents(spark, paths).select(
        "path", "file_name", F.col("content").cast("string").alias("text")
    )


def read_file_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each file's ``file_name``, ``content`` and ``n_lines``, along with the directory's ``n_files``."""
    files_df = read_whole_files(spark, input_dir)
    n_lines = F.size(split_lines("text")).cast("bigint")
    n_files = F.lit(len(get_input_files(files_df))).cast("bigint")
    return files_df.select("file_name", "text", n_lines, n_files).toDF(
        "file_name", "content", "n_lines", "n_files"
    )


def read_delimited_lines(
    spark: SparkSession, paths: Paths, schema: StructType | str, separator: str
) -> DataFrame:
    """Read delimited lines with the given schema, treating quotes as literal text and skipping empty lines."""
    lines_df = read_lines(spark, paths).where(F.col("line") != "")
    return parse_fields(lines_df, "line", separator, schema).drop("n_fields")


def write_lines(df: DataFrame, line_column: ColumnOrName, output_dir: str) -> None:
    """Write one line per row to a new directory; fails if the directory exists."""
    df.select(as_column(line_column).cast("string")).write.text(output_dir)


def write_even_files(lines_df: DataFrame, output_dir: str, n_files: int) -> None:
    """Write each ``line`` round-robin to files in a new directory, avoiding skew even if all lines are identical."""
    write_lines(lines_df.select("line").repartition(n_files), "line", output_dir)
