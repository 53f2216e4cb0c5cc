"""Profile the columns of a table. Each profile covers all its columns in one scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.numeric import integer_divide
from millrace.operators.materialize import create_local_df, snapshot
from millrace.operators.ordering import with_running_sums

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a standard error of about 0.8%.
SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with the aggregates from ``build_metrics(name)``, even for empty input."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[expr.alias(metric) for metric, expr in build_metrics(name).items()],
        )
        for name in columns
    ]
    return df.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum and maximum of each numeric column, as numbers."""

    def build_metrics(name: str) -> dict[str, Column]:
        value = df[name].cast("double")
        return {
            "n_values": F.count(value),
            "mean_value": F.avg(value),
            "stddev_value": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return aggregate_per_column(df, columns, build_metrics)


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and approximate distinct count (including null) per column. Shuffles only sketches."""

    def build_metrics(name: str) -> dict[str, Column]:
        # Hash the values first, because the sketch ignores nulls and empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64(name), SKETCH_BITS)
        return {"n_rows": F.count("*"), "n_distinct": F.hll_sketch_estimate(sketch)}

    return aggregate_per_column(df, columns, build_metrics)


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count (including null), null count and empty string count per column."""
    column_types = {name: df.schema[name].dataType for name in columns}
    # Preserve types when unpivoting by using one value column (slot) per data type, with strings first.
    slot_types = list(dict.fromkeys([StringType(), *column_types.values()]))
    slots = [f"slot_{i}" for i in range(len(slot_types))]
    typed_nulls = [F.lit(None).cast(slot_type) for slot_type in slot_types]
    stack_args = []
    for name in columns:
        slot_index = slot_types.index(column_types[name])
        stack_args += [
            F.lit(name),
            *typed_nulls[:slot_index],
            df[name],
            *typed_nulls[slot_index + 1 :],
        ]
    unpivoted = df.select(
        F.stack(F.lit(len(columns)), *stack_args).alias("column_name", *slots)
    )
    value_counts = unpivoted.groupBy("column_name", *slots).count()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_null = F.coalesce(
        *[F.when(F.col(slot).isNotNull(), False) for slot in slots], F.lit(True)
    )
    column_names_df = create_local_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return (
        value_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count("count").alias("n_distinct"),
            count_rows_where(is_null).alias("n_null"),
            count_rows_where(F.col(slots[0]) == "").alias("n_empty"),
        )
    )


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and value. Nulls and empty strings are counted separately."""
    strings_df = df.select(*[df[name].cast("string") for name in columns])
    unpivoted = strings_df.unpivot([], list(columns), "column_name", "category")
    return unpivoted.groupBy("column_name", "category").agg(
        F.count("*").alias("n_rows")
    )


def totals_by_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``count``, ``total`` and ``mean`` of a column's non-null values per key."""
    return df.groupBy(*keys).agg(
        F.count(column).alias("count"),
        F.sum(column).alias("total"),
        F.avg(column).alias("mean"),
    )


def _value_counts(df: DataFrame, column: ColumnOrName) -> DataFrame:
    grouped = df.select(as_column(column).cast("bigint").alias("value")).groupBy(
        "value"
    )
    return grouped.agg(F.count("value").alias("n")).where(F.col("n") > 0)


def _aggregate_bins(counts: DataFrame, bin_index: Column, bins: int) -> DataFrame:
    empty_bins = counts.sparkSession.range(bins, numPartitions=1).withColumn(
        "n", F.lit(0)
    )
    binned = counts.select(bin_index.alias("bin_no"), "n").union(empty_bins)
    return binned.groupBy(F.col("bin_no").cast("int").alias("bin_no")).agg(
        F.sum("n").alias("n")
    )


def fixed_width_histogram(
    df: DataFrame, column: ColumnOrName, low: int, width: int, bins: int
) -> DataFrame:
    """Count integers in ``bins`` fixed-width bins starting at ``low``. Returns ``bin_from`` and ``n`` (0 if empty)."""
    counts = _value_counts(df, column).where(
        F.col("value").between(low, low + width * bins - 1)
    )
    histogram = _aggregate_bins(
        counts, integer_divide(F.col("value") - low, width), bins
    )
    return histogram.select((F.col("bin_no") * width + low).alias("bin_from"), "n")


def relative_histogram(df: DataFrame, column: ColumnOrName, bins: int) -> DataFrame:
    """Count integers in equal-width bins between their minimum and maximum. The last bin includes the maximum.

    Returns ``bin_no``, ``bin_from``, ``n`` and ``share``. The result is empty if there are no non-null values.
    """
    counts = snapshot(
        _value_counts(df, column),
        low=F.min("value"),
        high=F.max("value"),
        total=F.sum("n"),
    )
    low, high, total = (counts.totals[name] or 0 for name in ("low", "high", "total"))
    raw_bin_index = integer_divide((F.col("value") - low) * bins, max(high - low, 1))
    bin_index = F.when(F.col("value") < high, raw_bin_index).otherwise(bins - 1)
    return _aggregate_bins(counts.frame, bin_index, bins if total else 0).select(
        "bin_no",
        (F.col("bin_no") * float(high - low) / bins + low).alias("bin_from"),
        "n",
        F.try_divide("n", F.lit(total)).alias("share"),
    )


def integer_mean_and_median(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return one row with the exact ``mean`` and ``median`` of an integer column, both truncated toward zero.

    The median of an even number of values is the mean of the middle two. It is computed from the cumulative
    counts of the distinct values, which avoids collecting the values on a single node.
    """
    counts = snapshot(_value_counts(df, column), total=F.sum("n"))
    total = counts.totals["total"] or 0
    as_decimal = F.col("value").cast("decimal(20,0)")
    lower, upper = (
        F.min(F.when(F.col("up_to") >= rank, as_decimal))
        for rank in ((total + 1) // 2, total // 2 + 1)
    )
    return with_running_sums(counts, ["value"], {"up_to": "n"}).agg(
        integer_divide(F.sum(as_decimal * F.col("n")), F.sum("n")).alias("mean"),
        integer_divide(lower + upper, 2).alias("median"),
    )


def estimate_medians(
    df: DataFrame, key: str, column: str, rank_error: float = 0.002
) -> DataFrame:
    """Return the count ``n``, the ``mean`` truncated toward zero, and an approximate ``median`` per key.

    Keys with only null values are omitted. The median is one of the key's integer values, and its rank is
    within ``rank_error * n`` of the true median's.
    """
    summary = df.groupBy(key).agg(
        F.count(column).alias("n"),
        F.sum(column).alias("total"),
        F.percentile_approx(column, 0.5, int(1 / rank_error)).alias("median"),
    )
    mean = integer_divide(F.col("total"), F.col("n")).cast(df.schema[column].dataType)
    return summary.where(F.col("n") > 0).select(key, "n", mean.alias("mean"), "median")
