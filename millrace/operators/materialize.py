"""Control when and where DataFrames are materialized."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from millrace.session import get_shared_dir

_WORD_BYTES = 8


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame checkpointed to the shared directory, with the metrics collected during the write."""

    frame: DataFrame
    rows: int
    size_bytes: int
    totals: dict[str, object]

    def renamed(self, names: Sequence[str]) -> "Snapshot":
        """Return a snapshot with its columns renamed to ``names``."""
        return replace(self, frame=self.frame.toDF(*names))

    def where(self, condition: Column) -> "Snapshot":
        """Filter the rows, keeping the original metrics as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def union(self, other: "Snapshot") -> "Snapshot":
        """Union two snapshots without a new checkpoint. Sums row counts and sizes, and discards ``totals``."""
        return Snapshot(
            self.frame.union(other.frame),
            self.rows + other.rows,
            self.size_bytes + other.size_bytes,
            {},
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, where it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def snapshot(df: DataFrame, **aggregates: Column) -> Snapshot:
    """Checkpoint a DataFrame, collecting its row count, size and any numeric ``aggregates`` in the same pass."""
    row_bytes = F.expr(_fields_bytes_sql(df.schema))
    # An ``Observation`` object would leave the session unserializable in Spark 4.1, which breaks every
    # ``pyspark.ml`` model that keeps a training summary. Metrics observed by name have no such effect.
    observed = df.observe(
        "snapshot", F.count("*"), F.sum(row_bytes), *aggregates.values()
    )
    checkpointed = checkpoint(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("snapshot")
    n_rows, size_bytes, *aggregate_values = (
        metrics.get(i) for i in range(2 + len(aggregates))
    )
    return Snapshot(
        checkpointed, n_rows, size_bytes or 0, dict(zip(aggregates, aggregate_values))
    )


def _fields_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL estimating the in-memory bytes of a row or struct: a word per field plus variable-length data."""
    size_exprs = [
        _content_bytes_sql(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in schema
    ]
    return " + ".join(
        [
            f"{_WORD_BYTES * (len(schema) + 1)}L",
            *[sql for sql in size_exprs if sql != "0"],
        ]
    )


def _content_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({expr}) + {_WORD_BYTES}, 0)"
    if isinstance(data_type, StructType):
        return _fields_bytes_sql(data_type, f"{expr}.")
    if isinstance(data_type, ArrayType):
        item_sql = (
            f"{_WORD_BYTES} + {_content_bytes_sql('item', data_type.elementType)}"
        )
        return f"coalesce(aggregate({expr}, {2 * _WORD_BYTES}L, (total, item) -> total + {item_sql}), 0)"
    if isinstance(data_type, MapType):
        keys_sql = _content_bytes_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"{keys_sql} + {_content_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    return "0"


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block.

    Lineage is preserved, so partitions can be recomputed after executor loss.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python values, such as model weights. Reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so downstream filters do not recompute them.

    Spark inlines a projected expression into every filter that it pushes below the projection. It
    does not push filters below a generator, so the columns are produced by a single-row generator.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_columns, F.inline(F.array(values)))


def with_global_aggregates(df: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as global means, using a scalar subquery instead of a join."""
    subquery = aggregates.select(F.struct(*aggregates.columns)).scalar()
    return df.withColumn("_overall", subquery).select(*df.columns, "_overall.*")
