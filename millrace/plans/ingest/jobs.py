"""Ingestion jobs. A database is a JDBC URL or a directory of Parquet tables.

``properties`` is the path to a JSON file of connection credentials and JDBC options, which keeps
passwords off the command line.
"""

import json
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.plans.reports import Report, collect_single_row
from millrace.sources import imports
from millrace.sources.batches import BatchDirectory
from millrace.sources.database import Database, connect
from millrace.sources.documents import DocumentStore
from millrace.sources.filesystem import FileSystem


def _connect_database(
    spark: SparkSession, database: str, properties: str | None
) -> Database:
    return connect(
        spark,
        database,
        json.loads(FileSystem(spark).read_note(properties)) if properties else None,
    )


def list_tables(
    spark: SparkSession, database: str, *, properties: str | None = None
) -> Report:
    """List the tables in a database."""
    return {"tables": _connect_database(spark, database, properties).tables()}


def import_table(
    spark: SparkSession,
    database: str,
    table: str,
    target: str,
    *,
    where: str | None = None,
    readers: int = 4,
    split_by: str | None = None,
    properties: str | None = None,
) -> None:
    """Import a table, optionally filtered by a SQL predicate, into a new directory of CSV files."""
    imports.import_table(
        _connect_database(spark, database, properties),
        table,
        target,
        where,
        readers,
        split_by,
    )


def import_database(
    spark: SparkSession,
    database: str,
    target: str,
    *,
    readers: int = 4,
    properties: str | None = None,
) -> Report:
    """Import each table into its own new directory, and report row counts and per-column null counts."""
    column_stats = imports.import_all_tables(
        spark, _connect_database(spark, database, properties), target, readers
    )
    report = {}
    for row in column_stats.orderBy("table_name", "column_no").collect():
        report.setdefault(row.table_name, {"n_rows": row.n_rows, "n_null": {}})[
            "n_null"
        ][row.column_name] = row.n_null
    return report


def import_new_rows(
    spark: SparkSession,
    database: str,
    table: str,
    target: str,
    check_column: str,
    start_after: str,
    *,
    readers: int = 1,
    properties: str | None = None,
) -> Report:
    """Incrementally append rows whose check column exceeds the high-water mark, and report the new mark."""
    imports.import_increment(
        _connect_database(spark, database, properties),
        table,
        target,
        check_column,
        start_after,
        readers,
    )
    return {"last_value": start_after, **BatchDirectory(spark, target).latest_note()}


def import_cells(
    spark: SparkSession,
    database: str,
    table: str,
    target: str,
    row_key: str,
    family: str,
    *,
    readers: int = 4,
    properties: str | None = None,
) -> None:
    """Upsert a table into a wide-column table, creating the target if it does not exist."""
    imports.import_cells(
        _connect_database(spark, database, properties),
        table,
        target,
        row_key,
        family,
        readers,
    )


def ingest_documents(spark: SparkSession, folder: str, store: str) -> Report:
    """Ingest all files in a directory into a new document table, and report their count and total size."""
    listing = DocumentStore.ingest(spark, folder, store).listing()
    return collect_single_row(
        listing.agg(
            F.count("*").alias("n_documents"), F.sum("n_bytes").alias("n_bytes")
        )
    )


def list_documents(
    spark: SparkSession, store: str, output: str, *, lines: int = 20
) -> None:
    """Write the name, size, line count and last lines of every stored document as a Parquet table."""
    DocumentStore(spark, store).tails(lines).write.parquet(output)


def fetch_document(
    spark: SparkSession, store: str, file_name: str, target: str
) -> None:
    """Copy a stored document, byte for byte, to a new local file."""
    content = DocumentStore(spark, store).fetch(file_name)
    with Path(target).open("xb") as file:
        file.write(content)
