"""Column expressions for arrays and maps."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column, evaluate_once


def array_positions(values: ColumnOrName, target: object) -> Column:
    """Return the zero-based indices of ``target`` in an array, in ascending order."""
    return F.array_compact(
        F.transform(values, lambda value, position: F.when(value == target, position))
    )


def array_tail(values: ColumnOrName) -> Column:
    """Drop the first element of an array. An empty array stays empty."""
    return F.slice(values, 2, F.array_size(values))


def list_sum(values: ColumnOrName, data_type: str = "bigint") -> Column:
    """Return the sum of an array's non-null elements, or 0 if there are none."""
    zero = F.lit(0).cast(data_type)
    return F.aggregate(values, zero, lambda acc, value: acc + F.coalesce(value, zero))


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    return F.try_divide(
        list_sum(values, "double"), F.array_size(F.array_compact(values))
    )


def count_entries(values: ColumnOrName) -> Column:
    """Return a ``(value, count)`` struct per distinct element, sorted by value. The array must not contain nulls."""

    def run_length_encode(sorted_values: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, i: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
                return F.struct(
                    F.get(sorted_values, end).alias("value"), length.alias("count")
                )

            return F.transform(run_ends, encode_run)

        ends = F.transform(
            sorted_values,
            lambda value, i: F.when(~value.eqNullSafe(F.get(sorted_values, i + 1)), i),
        )
        return evaluate_once(F.array_compact(ends), encode_runs)

    return evaluate_once(F.sort_array(values), run_length_encode)


def recode(
    value: ColumnOrName,
    aliases_by_name: Mapping[str, Iterable[str]],
    default: str | None = None,
) -> Column:
    """Map a value to its canonical name in ``aliases_by_name``, or to ``default`` if no alias matches."""
    value = as_column(value)
    cases = [
        F.when(value.isin(list(aliases)), name)
        for name, aliases in aliases_by_name.items()
    ]
    return F.coalesce(*cases, F.lit(default))
