"""Import database tables into directories as full, filtered or incremental loads, or as wide-column cells."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.materialize import create_local_df
from millrace.operators.reshape import to_wide_column_cells
from millrace.operators.sets import union_by_name
from millrace.sources.batches import BatchDirectory, KeyedTable
from millrace.sources.database import Database
from millrace.sources.delimited import read_export, write_export
from millrace.sources.filesystem import FileSystem

CELL_KEY_COLUMNS = ("row_key", "column_family", "qualifier")


def import_table(
    database: Database,
    table: str,
    target_dir: str,
    where: Column | str | None = None,
    readers: int = 1,
    split_by: str | None = None,
) -> DataFrame:
    """Import a table into a new directory of CSV files and return the written data.

    The ``where`` predicate is pushed down, so the database sends only the matching rows.
    """
    source_df = database.read(table, readers, split_by)
    write_export(source_df if where is None else source_df.where(where), target_dir)
    return read_export(source_df.sparkSession, target_dir, source_df.schema)


def import_all_tables(
    spark: SparkSession, database: Database, target_dir: str, readers: int = 1
) -> DataFrame:
    """Import every table in a database into a new directory ``<target_dir>/<table>`` and return a summary.

    The summary is computed from the written files and reports ``n_rows`` and ``n_null`` per table and column.
    """
    tables = database.tables()
    FileSystem(spark).require_absent(*[f"{target_dir}/{table}" for table in tables])

    def import_and_summarize(table: str) -> DataFrame:
        df = import_table(database, table, f"{target_dir}/{table}", readers=readers)
        null_counts = F.array(
            *[F.count_if(df[i].isNull()) for i in range(len(df.columns))]
        )
        counts_df = df.agg(
            F.count("*").alias("n_rows"), null_counts.alias("nulls")
        ).select("n_rows", F.posexplode("nulls"))
        return counts_df.select(
            F.lit(table).alias("table_name"),
            F.get(F.lit(df.columns), "pos").alias("column_name"),
            (F.col("pos") + 1).alias("column_no"),
            "n_rows",
            F.col("col").alias("n_null"),
        )

    summary_schema = "table_name string, column_name string, column_no int, n_rows bigint, n_null bigint"
    return union_by_name(
        create_local_df(spark, [], summary_schema), *map(import_and_summarize, tables)
    )


def import_increment(
    database: Database,
    table: str,
    target_dir: str,
    check_column: str,
    start_after: object,
    readers: int = 1,
) -> DataFrame:
    """Append rows whose ``check_column`` exceeds the high-water mark and return all rows imported so far.

    The high-water mark starts at ``start_after`` and advances to the largest imported value. It is committed
    together with the run's files, so an interrupted run leaves no partial output and is safe to retry.
    """
    source_df = database.read(table, readers, check_column)
    spark = source_df.sparkSession
    check_expr = source_df[check_column]
    batches = BatchDirectory(spark, target_dir)

    def cast_to_check_type(value: object) -> Column:
        return F.lit(value).cast(source_df.schema[check_column].dataType)

    new_df = source_df.where(
        check_expr
        > cast_to_check_type(batches.latest_note().get("last_value", start_after))
    )
    (high_water_mark,) = new_df.agg(F.max(check_expr).cast("string")).first()
    if high_water_mark is not None:
        with batches.new_batch(last_value=high_water_mark) as batch_dir:
            # Rows that arrive during this run are deferred to the next one.
            write_export(
                new_df.where(check_expr <= cast_to_check_type(high_water_mark)),
                batch_dir,
            )
    paths = [batches.path_of(batch_id) for batch_id in batches.numbers()]
    return (
        read_export(spark, paths, source_df.schema)
        if paths
        else create_local_df(spark, [], source_df.schema)
    )


def import_cells(
    database: Database,
    table: str,
    target_dir: str,
    row_key: str,
    column_family: str,
    readers: int = 1,
) -> KeyedTable:
    """Upsert a table into a wide-column table, creating the target if it does not exist.

    ``row_key`` must be a unique key of the source table. Matching cells are overwritten; all others are preserved.
    """
    source_df = database.read(table, readers, row_key)
    cell_table = KeyedTable(source_df.sparkSession, target_dir, CELL_KEY_COLUMNS)
    cell_table.upsert(to_wide_column_cells(source_df, row_key, column_family))
    return cell_table
