"""Discover queries across domain packages, and run a named query or ad hoc SQL as a job."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from millrace import plans
from millrace.functions.sql import register_sql_functions
from millrace.sources.database import ParquetDatabase
from millrace.sources.filesystem import FileSystem

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a ``queries`` module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: f
        for name, f in functions
        if f.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all domain packages, keyed by name."""
    packages = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module.ispkg
    ]
    return {
        name: f
        for package in packages
        for name, f in discover_queries(import_module(f"{package}.queries")).items()
    }


def describe_queries() -> str:
    """Return a listing of each query's name and docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}"
        for name, query in get_all_queries().items()
    )


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query on a directory of Parquet tables, and write its result as a new Parquet table."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}; the option --list-queries shows them all"
        )
    FileSystem(spark).require_absent(output)
    queries[name](spark, data_dir).write.parquet(output)


def run_sql(spark: SparkSession, query: str, data_dir: str, output: str) -> None:
    """Run Spark SQL with the library's functions on a directory of Parquet tables, and write a new Parquet table."""
    FileSystem(spark).require_absent(output)
    register_sql_functions(spark)
    database = ParquetDatabase(spark, data_dir)
    for table in database.tables():
        if table.lower() in query.lower():
            database.read(table).createOrReplaceTempView(table)
    spark.sql(query).write.parquet(output)
