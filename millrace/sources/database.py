"""JDBC and Parquet database sources for table imports."""

import string
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from os.path import commonprefix
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.filesystem import FileSystem
from millrace.sources.tables import load_table

_KEY_CHARACTERS = string.digits + string.ascii_uppercase + string.ascii_lowercase

_Key = int | float | Decimal | date | str


class Database(Protocol):
    """A source of named tables."""

    def tables(self) -> list[str]:
        """List the available table names."""

    def read(
        self, table: str, readers: int = 1, split_by: str | None = None
    ) -> DataFrame:
        """Read a table with ``readers`` parallel tasks, partitioned by the ``split_by`` column."""


@dataclass(frozen=True)
class ParquetDatabase:
    """A directory of ``<name>.parquet`` tables, such as a nightly snapshot. ``only`` is an optional table allowlist."""

    spark: SparkSession
    folder: str
    only: Collection[str] | None = None

    def tables(self) -> list[str]:
        """List the available table names."""
        file_names = FileSystem(self.spark).names_in(self.folder)
        table_names = [
            name.removesuffix(".parquet")
            for name in file_names
            if name.endswith(".parquet")
        ]
        return [name for name in table_names if self.only is None or name in self.only]

    def read(
        self, table: str, readers: int = 1, split_by: str | None = None
    ) -> DataFrame:
        """Read a table into at least ``readers`` partitions, repartitioning only if the file scan yields too few."""
        df = load_table(self.spark, self.folder, table)
        if readers == 1 or df.rdd.getNumPartitions() >= readers:
            return df
        return df.repartition(readers, split_by or df.columns[0])


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database source. ``properties`` holds the credentials and any Spark JDBC options."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def tables(self) -> list[str]:
        """List the table names in the connection's current catalog."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "catalogue", settings
        )
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), None, "%", None
            )
            table_names = []
            while result_set.next():
                if result_set.getString("TABLE_TYPE") in ("TABLE", "BASE TABLE"):
                    table_names.append(result_set.getString("TABLE_NAME"))
            return sorted(table_names)
        finally:
            connection.close()

    def read(
        self, table: str, readers: int = 1, split_by: str | None = None
    ) -> DataFrame:
        """Read a table over ``readers`` parallel connections. Filters are pushed down to the database.

        The read is range-partitioned on ``split_by`` (default: the first column), which may be numeric, date,
        timestamp or string. Null keys go to the first partition. Other types fall back to a single partition.
        """
        df = self._load(table)
        if readers == 1:
            return df
        dialect = self._dialect()
        key = dialect.quoteIdentifier(split_by or df.columns[0])
        low, high = self._load(
            f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) bounds"
        ).first()
        if isinstance(low, bool) or not isinstance(low, _Key):
            return df
        split_points = [
            dialect.compileValue(point)
            for point in compute_split_points(low, high, readers)
        ]
        # Assign each row to the first split point above its key, so the ranges are disjoint under any collation.
        lower_predicates = [f"{key} >= {point}" for point in split_points]
        ranges = [
            " AND ".join([*lower_predicates[:i], f"{key} < {point}"])
            for i, point in enumerate(split_points)
        ]
        return self._load(
            table,
            [
                f"({ranges[0]} OR {key} IS NULL)",
                *ranges[1:],
                " AND ".join(lower_predicates),
            ],
        )

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def compute_split_points(low: _Key, high: _Key, num_partitions: int) -> list:
    """Return evenly spaced split points. Strings are interpolated on the two characters after any common prefix."""
    if isinstance(low, int):
        return [
            low + (high - low + 1) * i // num_partitions
            for i in range(1, num_partitions)
        ]
    if isinstance(low, Decimal):
        # Preserve the column's scale, since the database may reject a literal with more digits.
        exponent = low.as_tuple().exponent
        unscaled_points = compute_split_points(
            int(low.scaleb(-exponent)), int(high.scaleb(-exponent)), num_partitions
        )
        return [Decimal(f"{point}E{exponent}") for point in unscaled_points]
    if not isinstance(low, str):
        return [
            low + (high - low) / num_partitions * i for i in range(1, num_partitions)
        ]
    prefix = commonprefix([low, high])
    base = len(_KEY_CHARACTERS)

    def encode_key(text: str) -> int:
        first, second = (
            min(bisect_left(_KEY_CHARACTERS, c), base - 1)
            for c in text[len(prefix) :].ljust(2)[:2]
        )
        return first * base + second

    encoded_points = compute_split_points(
        *sorted([encode_key(low), encode_key(high)]), num_partitions
    )
    return [
        prefix + _KEY_CHARACTERS[point // base] + _KEY_CHARACTERS[point % base]
        for point in encoded_points
    ]


def connect(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
) -> Database:
    """Return a ``JdbcDatabase`` for a ``jdbc:`` URL, or a ``ParquetDatabase`` for any other path."""
    return (
        JdbcDatabase(spark, url, properties or {})
        if url.startswith("jdbc:")
        else ParquetDatabase(spark, url)
    )
