"""Run user-defined Python functions over Arrow batches on the executors.

Use these only for logic that Spark's built-in functions cannot express; a column expression is always faster.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 10_000

# A task flushes its partial aggregates once it has buffered more than this many keys.
MAX_OPEN_KEYS = 10_000


def make_udf(
    func: Callable, return_type: str, on_batches: bool = False
) -> Callable[..., Column]:
    """Wrap a scalar Python function as a UDF. Use ``spark.udf.register`` to make it available in SQL.

    With ``on_batches``, create a pandas UDF instead, which takes and returns Series and is much faster.
    """
    return (
        F.pandas_udf(func, return_type)
        if on_batches
        else F.udf(func, return_type, useArrow=True)
    )


def flat_map_records(
    df: DataFrame,
    func: Callable[[dict], Iterable[Sequence]],
    schema: StructType | str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` on each record, passed as a dict, and emit the zero or more tuples it yields as rows.

    The input columns in ``keep`` are prepended to each output row. To process whole batches, use ``df.mapInArrow``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = StructType([*[df.schema[name] for name in keep], *schema])
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        rows = (
            (*map(record.get, keep), *row) for record in records for row in func(record)
        )
        while chunk := list(islice(rows, BATCH_ROWS)):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(flat_map_batches, schema)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Reduce each key's non-null values with an associative, commutative function, returning null if it has none.

    ``reducer`` combines two arrays element-wise, like ``numpy.gcd``; wrap a scalar function with ``numpy.vectorize``.
    Each call combines pairs of values for all keys at once. A map-side combine runs first, so few values are
    shuffled even for a hot key. The partial results are then sorted by key and reduced in a streaming pass.
    """
    input_df = df.select(*keys, column)
    max_buffered_keys = MAX_OPEN_KEYS

    def reduce_table(table: pa.Table) -> pa.Table:
        indexed = table.append_column("_row", pa.array(np.arange(len(table))))
        groups = indexed.group_by(keys, use_threads=False).aggregate(
            [(column, "list"), ("_row", "max")]
        )
        groups = groups.sort_by("_row_max")
        value_lists = groups[f"{column}_list"].combine_chunks()
        group_ids = (
            pc.list_parent_indices(value_lists)
            .filter(value_lists.flatten().is_valid())
            .to_numpy()
        )
        values = (
            value_lists.flatten()
            .drop_null()
            .to_numpy(zero_copy_only=False, writable=True)
        )
        while (has_next := np.append(group_ids[:-1] == group_ids[1:], False)).any():
            is_even_offset = (
                np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
            ) % 2 == 0
            left_indices = np.flatnonzero(is_even_offset & has_next)
            values[left_indices] = reducer(
                values[left_indices], values[left_indices + 1]
            )
            group_ids = group_ids[is_even_offset]
            values = values[is_even_offset]
        results = pa.array(values, table[column].type).take(
            pc.index_in(np.arange(len(groups)), pa.array(group_ids))
        )
        return pa.table([*groups.select(keys).columns, results], schema=table.schema)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            reduced = reduce_table(pa.Table.from_batches([*buffer, batch]))
            # Always keep the last key buffered, since its rows may continue in the next batch.
            flush_count = len(reduced) - 1 if len(reduced) > max_buffered_keys else 0
            yield from reduced[:flush_count].to_batches()
            buffer = reduced[flush_count:].to_batches()
        yield from buffer

    partial_df = input_df.mapInArrow(reduce_batches, input_df.schema)
    return (
        partial_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(reduce_batches, input_df.schema)
    )
