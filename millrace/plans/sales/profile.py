"""Exploratory profiling of the raw sales data."""

from pyspark.sql import DataFrame

from millrace.operators import profiling
from millrace.plans.sales.preparation import TARGET

NUMERIC_COLUMNS = (
    "item_weight",
    "item_visibility",
    "item_mrp",
    "outlet_establishment_year",
    TARGET,
)
CATEGORY_COLUMNS = (
    "item_fat_content",
    "item_type",
    "outlet_size",
    "outlet_location_type",
    "outlet_type",
)


def describe(sales: DataFrame) -> DataFrame:
    """Compute summary statistics for the numeric columns."""
    return profiling.describe_columns(sales, NUMERIC_COLUMNS)


def distinct_counts(sales: DataFrame) -> DataFrame:
    """Count distinct, null and empty values per column, excluding metadata columns."""
    return profiling.count_distinct_values(
        sales, sales.drop("line_id", "file_name").columns
    )


def category_frequencies(sales: DataFrame) -> DataFrame:
    """Count the occurrences of each value in the categorical columns."""
    return profiling.category_frequencies(sales, CATEGORY_COLUMNS)


def sales_by_outlet_type(sales: DataFrame) -> DataFrame:
    """Return the count, sum and mean of non-null sales per outlet type."""
    totals = profiling.totals_by_key(sales, ["outlet_type"], TARGET)
    return totals.toDF("outlet_type", "n_sales", "total_sales", "mean_sales")
