"""Queries that import tables from the data directory into shared scratch storage and return the written data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import new_scratch_path
from millrace.sources.database import ParquetDatabase, connect
from millrace.sources.imports import import_all_tables, import_cells, import_table
from millrace.sources.text_files import read_lines

NUM_READERS = 3
CATALOG_TABLES = ("airports", "dept_emp", "movie_ratings", "movie_users")


def db_table_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the full ``movie_ratings`` table in parallel and return the output lines."""
    target = new_scratch_path(spark, "ratings-import")
    import_table(
        connect(spark, data_dir),
        "movie_ratings",
        target,
        readers=NUM_READERS,
        split_by="line_id",
    )
    return read_lines(spark, target)


def db_filtered_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import US airports into files and read them back."""
    target = new_scratch_path(spark, "airports-import")
    return import_table(
        connect(spark, data_dir), "airports", target, where=F.col("country") == "USA"
    )


def wide_column_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``movie_users`` twice and return the cells. The reload overwrites cells without duplicating them."""
    database = connect(spark, data_dir)
    target = new_scratch_path(spark, "user-cells")
    import_cells(database, "movie_users", target, "user_id", "user_cf", NUM_READERS)
    return import_cells(
        database, "movie_users", target, "user_id", "user_cf", NUM_READERS
    ).read()


def db_catalog_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and import all four catalog tables, and return row and null counts per column."""
    database = ParquetDatabase(spark, data_dir, only=CATALOG_TABLES)
    return import_all_tables(
        spark, database, new_scratch_path(spark, "database-import"), NUM_READERS
    )
