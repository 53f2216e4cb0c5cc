"""Row numbers, running sums and rankings that avoid moving a whole table or group to a single partition.

A standard window sorts each group in a single task, and an unpartitioned window does so for the whole
table. These operators range-partition the rows by sort key, so a large group spans many tasks. The
window is evaluated per range, then adjusted by the aggregate carried over from the preceding ranges.

``order_by`` always sorts ascending with nulls first. Negate a number to sort descending, and see
``functions.columns.nulls_last``. The input is scanned more than once, so pass a ``Snapshot`` if it is
expensive to compute. Where supported, pass a known row count as ``rows`` to skip a count.
"""

import json
import math
import operator
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, array_literal, as_column, sort_key
from millrace.operators.materialize import (
    Snapshot,
    create_local_df,
    with_columns_no_pushdown,
)
from millrace.operators.reshape import repeat_rows

# Target limits on the number of rows per range, subject to MAX_RANGES.
MIN_RANGE_ROWS = 500
MAX_RANGE_ROWS = 4_000_000
MAX_RANGES = 50_000

# A window can spill to disk but a collected list cannot, so lists use smaller ranges.
MAX_LIST_RANGE_ROWS = 250_000

# Size of the key sample used to choose range bounds.
SAMPLED_KEYS_PER_RANGE = 200
MAX_SAMPLED_KEYS = 1_000_000

_RANGE = "_range"


class _RangePartitioner:
    """Assigns rows to contiguous ranges of the sort key ``(*by, *order_by)``.

    The range bounds are literals, so the assignment is deterministic across scans and task retries.
    """

    def __init__(
        self,
        table: DataFrame | Snapshot,
        by: Sequence[str],
        order_by: Sequence[ColumnOrName],
        max_rows: int | None = None,
        rows: int | None = None,
    ):
        df, rows = (
            (table.frame, table.rows)
            if isinstance(table, Snapshot)
            else (table, rows or table.count())
        )
        self.by, self.order = by, order_by
        self.key = sort_key([*by, *order_by])
        keys = df.select(self.key.alias("key"))
        bounds = _sample_range_bounds(keys, rows, max_rows or MAX_RANGE_ROWS)
        self.count = len(bounds) + 1
        key_type = keys.schema["key"].dataType
        bounds_array = array_literal(bounds, key_type)
        self.lower_cut = F.get(bounds_array, F.col(_RANGE) - 1)
        self.upper_cut = F.get(bounds_array, _RANGE)

        # Binary search for the number of bounds at or below the row's key, one bit per step. Each step
        # references the previous one twice, so the result must not be inlined into downstream filters.
        bucketed = df.withColumn(_RANGE, F.lit(0))
        for bit in reversed(range(len(bounds).bit_length())):
            pivots = array_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], key_type)
            bit_value = F.when(F.get(pivots, _RANGE) <= self.key, 1).otherwise(0)
            bucketed = bucketed.withColumn(_RANGE, F.col(_RANGE) * 2 + bit_value)
        self.frame = with_columns_no_pushdown(bucketed, **{_RANGE: F.col(_RANGE)})

    def one_task_per_range(self, df: DataFrame) -> DataFrame:
        """Repartition rows of ``frame`` by range ID so that ``window`` needs no further shuffle."""
        return df.repartitionById(self.count, _RANGE)

    @property
    def window(self) -> WindowSpec:
        """A cumulative window partitioned by range and group."""
        window_spec = Window.partitionBy(_RANGE, *self.by).orderBy(*self.order)
        return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def is_cut_group(self) -> Column:
        """Whether a row's group contains a range bound. Only these groups, at most two per range, span ranges."""
        return self._in_group_of(self.lower_cut) | self._in_group_of(self.upper_cut)

    def carried_in(
        self, aggregates: Mapping[str, Column], combine: Callable
    ) -> dict[str, Column]:
        """Return each aggregate's value over the rows of the current group in preceding ranges.

        Only groups containing a range bound matter, so at most two rows per range are collected to the driver.
        """
        if self.count == 1:
            return dict.fromkeys(aggregates, F.lit(None))
        is_continuation = self._in_group_of(self.lower_cut)
        partials = (
            self.frame.where(self.is_cut_group)
            .groupBy(_RANGE, *self.by)
            .agg(*[expr.alias(name) for name, expr in aggregates.items()])
            .withColumns(
                {"_group": F.to_json(sort_key(self.by)), "_continued": is_continuation}
            )
        )
        sorted_partials = sorted(partials.collect(), key=operator.itemgetter(_RANGE))

        def build_carryover(name: str) -> Column:
            per_range, acc_by_group = [None] * self.count, {}
            for row in sorted_partials:
                acc = acc_by_group.get(row["_group"])
                if row["_continued"]:
                    per_range[row[_RANGE]] = acc
                if row[name] is not None:
                    acc_by_group[row["_group"]] = (
                        row[name] if acc is None else combine(acc, row[name])
                    )
            return F.when(
                is_continuation,
                F.get(array_literal(per_range, partials.schema[name].dataType), _RANGE),
            )

        return {name: build_carryover(name) for name in aggregates}

    def _in_group_of(self, bound: Column) -> Column:
        is_same_group = F.lit(True)
        for i, name in enumerate(self.by):
            is_same_group &= F.col(name).eqNullSafe(bound[f"k{i}"])
        return is_same_group


def _sample_range_bounds(keys: DataFrame, rows: int, max_rows: int) -> list[dict]:
    """Return distinct, evenly spaced quantiles of a bounded key sample as JSON values, in ascending order."""
    parallelism = keys.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(
        rows // MIN_RANGE_ROWS, max(parallelism, math.ceil(rows / max_rows)), MAX_RANGES
    )
    if n_ranges < 2:
        return []
    fraction = min(n_ranges * SAMPLED_KEYS_PER_RANGE, MAX_SAMPLED_KEYS, rows) / rows
    sample = keys.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )
    bounds = F.transform(
        F.sequence(F.lit(1), F.lit(n_ranges - 1)),
        lambda i: F.get("keys", (i / n_ranges * F.size("keys")).cast("int")),
    )
    # The JSON round trip may lose precision, which is harmless as long as the bounds are sorted afterwards.
    round_tripped = F.from_json(
        F.to_json(F.array_compact(bounds)), sample.schema["keys"].dataType
    )
    return json.loads(
        sample.select(F.to_json(F.sort_array(F.array_distinct(round_tripped)))).first()[
            0
        ]
    )


def with_running_sums(
    table: DataFrame | Snapshot,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add running sums per group, including the current row. ``sums`` maps output names to input columns."""
    partitioner = _RangePartitioner(table, by, order_by, rows=rows)
    totals = {name: F.sum(value) for name, value in sums.items()}
    offsets = partitioner.carried_in(totals, operator.add)
    zero = F.lit(0)
    running_sums = {
        name: F.coalesce(total.over(partitioner.window), zero)
        + F.coalesce(offsets[name], zero)
        for name, total in totals.items()
    }
    return (
        partitioner.one_task_per_range(partitioner.frame)
        .withColumns(running_sums)
        .drop(_RANGE)
    )


def with_row_index(
    table: DataFrame | Snapshot,
    order_by: Sequence[ColumnOrName],
    name: str = "row_index",
    by: Sequence[str] = (),
    start: int = 0,
    rows: int | None = None,
) -> DataFrame:
    """Add a consecutive row index per group. ``order_by`` should be unique within each group."""
    numbered = with_running_sums(table, order_by, {name: F.lit(1)}, by, rows)
    return numbered.withColumn(name, F.col(name) + (start - 1))


def forward_fill(
    table: DataFrame | Snapshot,
    column: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in a string or numeric column with the last preceding non-null value in the group."""
    partitioner = _RangePartitioner(table, by, order_by)
    last_non_null = F.max_by(
        column, F.when(F.col(column).isNotNull(), sort_key(order_by))
    )
    carryover = partitioner.carried_in({column: last_non_null}, lambda _, newer: newer)
    filled = F.coalesce(
        F.last(column, ignorenulls=True).over(partitioner.window), carryover[column]
    )
    return (
        partitioner.one_task_per_range(partitioner.frame)
        .withColumn(column, filled)
        .drop(_RANGE)
    )


def with_take_while_flag(
    table: DataFrame | Snapshot,
    condition: Column,
    order_by: Sequence[ColumnOrName],
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag the rows in each group that precede the first row where ``condition`` is false or null."""
    failure_counts = with_running_sums(
        table, order_by, {name: F.when(condition, 0).otherwise(1)}, by
    )
    return failure_counts.withColumn(name, F.col(name) == 0)


def repartition_with_overlap(
    df: DataFrame, order_by: Sequence[ColumnOrName], max_rows: int | None = None
) -> DataFrame:
    """Range-partition rows so that a window over ``range_no`` can read the previous row without another shuffle.

    Every range but the first starts with a copy of the previous range's last row, flagged as ``is_overlap``.
    ``order_by`` must consist of integer or string columns.
    """
    partitioner = _RangePartitioner(df, (), order_by, max_rows)
    on_bound = partitioner.key.eqNullSafe(partitioner.lower_cut)
    copies = partitioner.frame.withColumn(
        "is_overlap", F.explode(F.array_distinct(F.array(F.lit(False), on_bound)))
    )
    reassigned = copies.withColumn(
        "range_no", F.col(_RANGE) - (on_bound & ~F.col("is_overlap")).cast("int")
    )
    return reassigned.drop(_RANGE).repartitionById(partitioner.count, "range_no")


def collect_ordered_lists(
    table: DataFrame | Snapshot,
    lists: Mapping[str, str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
) -> DataFrame:
    """Collect non-null values into ordered lists, one row per group. ``lists`` maps output names to input columns.

    Groups that span ranges are collected and sorted per range, then the partial lists are concatenated.
    Each final list is a single value, so it must fit in one row.
    """

    def collect_sorted(
        rows: DataFrame, keys: Sequence[str], position: Column, finalize: Callable
    ) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct(position, *lists))).alias(
            "_entries"
        )
        return (
            rows.groupBy(*keys)
            .agg(entries)
            .select(*keys, *[finalize(F.col("_entries")[n]).alias(n) for n in lists])
        )

    def collect_per_range(rows: DataFrame) -> DataFrame:
        values = [F.col(column).alias(name) for name, column in lists.items()]
        entries = partitioner.one_task_per_range(rows).select(
            _RANGE, *by, sort_key(order_by).alias("_position"), *values
        )
        return collect_sorted(
            entries, [_RANGE, *by], F.col("_position"), F.array_compact
        )

    partitioner = _RangePartitioner(table, by, order_by, MAX_LIST_RANGE_ROWS)
    merged = collect_sorted(
        collect_per_range(partitioner.frame.where(partitioner.is_cut_group)),
        by,
        F.col(_RANGE),
        F.flatten,
    )
    return (
        collect_per_range(partitioner.frame.where(~partitioner.is_cut_group))
        .drop(_RANGE)
        .union(merged)
    )


def number_sorted_rows(
    df: DataFrame, name: str = "row_index", rows: int | None = None
) -> DataFrame:
    """Add a 0-based index to a table without a key, sorted by all columns. Duplicates get consecutive indices.

    Range partitioning cannot split duplicates. However, a heavily duplicated row will be sampled as a range
    bound, so rows equal to a bound are only counted, then regenerated across all tasks.
    """
    partitioner = _RangePartitioner(df, (), df.columns, rows=rows)
    on_bound = partitioner.key.eqNullSafe(partitioner.lower_cut)
    range_sizes = [0] * partitioner.count
    bound_counts = [0] * partitioner.count
    for i, size, n_copies in (
        partitioner.frame.groupBy(_RANGE)
        .agg(F.count("*"), F.count_if(on_bound))
        .collect()
    ):
        range_sizes[i], bound_counts[i] = size, n_copies
    range_offset = F.get(
        array_literal(list(accumulate(range_sizes, initial=0)), "bigint"), _RANGE
    )

    interior_offset = range_offset + F.get(
        array_literal(bound_counts, "bigint"), _RANGE
    )
    interior_rows = partitioner.one_task_per_range(
        partitioner.frame.where(~on_bound)
    ).select(
        (interior_offset + F.row_number().over(partitioner.window) - 1).alias(name),
        *df.columns,
    )
    bound_counts_df = create_local_df(
        df.sparkSession, enumerate(bound_counts), f"{_RANGE} int, copies bigint"
    )
    boundary_rows = repeat_rows(bound_counts_df, "copies", "copy_no").select(
        range_offset + F.col("copy_no"),
        *[partitioner.lower_cut[f"k{i}"] for i in range(len(df.columns))],
    )
    return interior_rows.union(boundary_rows)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], rank_column: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows in sort order with a 1-based rank. Each task emits only its local top ``k``."""
    sortable_row = F.struct(
        sort_key(order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    top = (
        df.orderBy(*map(as_column, order_by))
        .limit(k)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("best"))
    )
    return top.select(F.posexplode("best")).select(
        "col.row.*", (F.col("pos") + 1).alias(rank_column)
    )


def top_k_matching(
    df: DataFrame,
    condition: Column,
    k: int,
    order_by: Sequence[ColumnOrName],
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows matching ``condition``, each with its 1-based rank among all rows.

    A row's rank is computed by counting the rows at or before it, which avoids a global sort. ``order_by``
    must be unique across all rows.
    """
    keyed = df.withColumn("_key", sort_key(order_by))
    top_matches = (
        keyed.where(condition)
        .orderBy("_key")
        .limit(k)
        .agg(F.collect_list(F.struct(*keyed.columns)))
    )
    return (
        keyed.select("_key", top_matches.scalar().alias("winners"))
        .select("_key", F.explode_outer("winners").alias("winner"))
        .where(F.col("_key") <= F.col("winner._key"))
        .groupBy(*[F.col("winner")[name].alias(name) for name in df.columns])
        .agg(F.count("*").alias(rank_column))
    )
