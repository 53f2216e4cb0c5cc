"""Load named Parquet tables from a data directory."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.filesystem import FileSystem, get_input_files

# Smaller inputs do not justify the task overhead. More than one split per core already saturates the cluster.
MIN_BYTES_PER_TASK = 2**18
SPLIT_BYTES = 2**27


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def row_position_hash(table_name: str) -> Column:
    """Hash a row's relative file path and row index into a surrogate key for a freshly loaded table."""
    return F.xxhash64(
        F.substring_index("_metadata.file_path", f"/{table_name}.parquet", -1),
        "_metadata.row_index",
    )


def repartition_small_scan(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan by ``keys`` to parallelize expensive per-row work.

    A file may contain a single row group, which only one task can read. A scan with enough files or bytes to
    keep half the cores busy is returned unchanged, so this never shuffles large tables.
    """
    spark = scan_df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = get_input_files(scan_df)
    if len(files) * 2 > n_cores:
        return scan_df
    total_bytes = sum(map(FileSystem(spark).size_of, map(unquote, files)))
    n_tasks = min(n_cores, total_bytes // MIN_BYTES_PER_TASK)
    return (
        scan_df.repartition(n_tasks, *keys)
        if n_tasks > 1 and total_bytes < n_cores * SPLIT_BYTES
        else scan_df
    )
