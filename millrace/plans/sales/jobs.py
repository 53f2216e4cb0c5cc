"""Jobs that process CSV sales datasets, such as a training set and a test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml.metrics import regression_metrics
from millrace.operators.materialize import checkpoint
from millrace.operators.positions import with_position
from millrace.plans.reports import Report, collect_single_row
from millrace.plans.sales import forecast, preparation, profile
from millrace.plans.sales.preparation import TARGET
from millrace.sources.delimited import read_with_inferred_schema, write_delimited
from millrace.sources.filesystem import FileSystem
from millrace.sources.inference import (
    profile_fields,
    read_headerless,
    with_inferred_types,
)

# Schema inference picks the narrowest type that fits, or string for an all-null column, so widen these columns.
_WIDE_TYPES = {
    "line_id": "bigint",
    "item_weight": "double",
    "item_visibility": "double",
    "item_mrp": "double",
    "outlet_establishment_year": "int",
    TARGET: "double",
}


def read_sales(
    spark: SparkSession, sets: list[str], line_separator: str | None = None
) -> DataFrame:
    """Read and union CSV datasets with headers, inferring the schema. Add a ``line_id`` column if it is missing."""
    df = read_with_inferred_schema(spark, sets, line_end=line_separator)
    df = df.toDF(*[name.lower() for name in df.columns])
    df = df if TARGET in df.columns else df.withColumn(TARGET, F.lit(None))
    df = df if "line_id" in df.columns else with_position(df, "line_id")
    return df.withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in _WIDE_TYPES.items()
        }
    )


def load_headerless(
    spark: SparkSession,
    uri: str,
    output: str,
    *,
    separator: str = ",",
    copy_first: bool = False,
) -> Report:
    """Load a headerless file or directory into a typed Parquet table, and report column types, nulls and ranges.

    Set ``copy_first`` if the executors cannot access the source, such as a file local to the driver.
    """
    FileSystem(spark).require_absent(output)
    fields = read_headerless(spark, uri, separator, copy_first)
    field_stats = checkpoint(profile_fields(fields))
    with_inferred_types(fields, field_stats).write.parquet(output)
    table = spark.read.parquet(output)
    columns = [row.asDict() for row in sorted(field_stats.collect())]
    return {"schema": dict(table.dtypes), "n_rows": table.count(), "columns": columns}


def load_delimited(
    spark: SparkSession,
    sets: list[str],
    output: str,
    *,
    separator: str = ",",
    no_header: bool = False,
    splittable: bool = False,
) -> Report:
    """Union delimited datasets, given by path or URI, into a Parquet table and report the inferred schema.

    ``splittable`` lets multiple tasks read each file. It is only safe if no field contains a line break.
    """
    FileSystem(spark).require_absent(output)
    read_with_inferred_schema(
        spark, sets, separator, header=not no_header, splittable=splittable
    ).write.parquet(output)
    table = spark.read.parquet(output)
    return {"schema": dict(table.dtypes), "n_rows": table.count()}


def profile_sales(spark: SparkSession, sets: list[str], output: str) -> None:
    """Write summary statistics, distinct counts, category frequencies and sales per outlet type."""
    FileSystem(spark).require_absent(output)
    sales = checkpoint(read_sales(spark, sets))
    report_builders = (
        profile.describe,
        profile.distinct_counts,
        profile.category_frequencies,
        profile.sales_by_outlet_type,
    )
    for build_report in report_builders:
        write_delimited(
            build_report(sales), f"{output}/{build_report.__name__}", header=True
        )


def prepare_sales(spark: SparkSession, sets: list[str], output: str) -> Report:
    """Write training and test features and row counts per category, and report missing value counts."""
    FileSystem(spark).require_absent(output)
    sales = checkpoint(read_sales(spark, sets))
    for name, split_df in zip(
        ("train", "test"), preparation.split_by_target(preparation.features(sales))
    ):
        split_df.write.parquet(f"{output}/{name}")
    imputed = preparation.with_derived_columns(preparation.impute(sales))
    groupings = {
        "outlet_sizes": ["outlet_type", "outlet_size"],
        "families": ["item_family"],
        "fat": ["item_fat"],
    }
    for name, keys in groupings.items():
        write_delimited(
            imputed.groupBy(*keys).agg(F.count("*").alias("n_rows")),
            f"{output}/{name}",
            header=True,
        )
    missing_counts = preparation.build_missing_value_report(sales).collect()
    return {
        name: {"missing_before": before, "missing_after": after}
        for name, before, after in missing_counts
    }


def predict_sales(spark: SparkSession, sets: list[str], output: str) -> Report:
    """Fit a linear model to raw sales files, write its predictions, and report model and baseline metrics."""
    FileSystem(spark).require_absent(output)
    sales = checkpoint(read_sales(spark, sets))
    forecast.predict_linear(sales).write.parquet(output)
    return {
        "model": collect_single_row(
            regression_metrics(spark.read.parquet(output), TARGET)
        ),
        "baseline": collect_single_row(
            regression_metrics(forecast.predict_baseline(sales), TARGET)
        ),
    }
