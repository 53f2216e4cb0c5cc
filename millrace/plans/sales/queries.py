"""Queries on the ``outlet_sales`` table, the union of a training file and a test file."""

from pyspark.sql import DataFrame, SparkSession

from millrace.ml import metrics
from millrace.operators.cleaning import fill_with_group_mode
from millrace.plans.sales import assortment, forecast, preparation, profile
from millrace.plans.sales.recoding import ColumnRule, build_recode_report
from millrace.sources.tables import load_table


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "outlet_sales")


def sales_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each numeric column."""
    return profile.describe(_load_sales(spark, data_dir))


def sales_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of distinct, null and empty values per column."""
    return profile.distinct_counts(_load_sales(spark, data_dir))


def sales_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per value of each categorical column to reveal inconsistent spellings."""
    return profile.category_frequencies(_load_sales(spark, data_dir))


def sales_mean_by_outlet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean sales per outlet type."""
    return profile.sales_by_outlet_type(_load_sales(spark, data_dir))


def sales_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's weight, visibility and outlet size, with missing values imputed."""
    return preparation.impute(_load_sales(spark, data_dir)).select(
        "line_id", *preparation.MISSING_VALUE_MARKERS
    )


def sales_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing weight, visibility and outlet size values before and after imputation."""
    return preparation.build_missing_value_report(_load_sales(spark, data_dir))


def outlet_size_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's outlet size, imputing missing values with the mode for the outlet type."""
    sizes = _load_sales(spark, data_dir).select("line_id", "outlet_type", "outlet_size")
    return fill_with_group_mode(
        sizes,
        "outlet_size",
        preparation.MISSING_VALUE_MARKERS["outlet_size"],
        "outlet_type",
    )


def sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row as four numeric and fifteen one-hot model features."""
    return preparation.features(_load_sales(spark, data_dir))


def sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales for all training and test rows using linear regression."""
    return forecast.predict_linear(_load_sales(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the baseline that predicts each outlet type's mean sales."""
    return metrics.regression_metrics(
        forecast.predict_baseline(_load_sales(spark, data_dir)), preparation.TARGET
    )


def outlet_type_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outlet and product type combinations, so that reports can include those with no sales."""
    return assortment.build_outlet_type_grid(_load_sales(spark, data_dir))


def outlet_price_map_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per outlet and product type, preferring the test file over the training file."""
    return assortment.merge_prices(
        _load_sales(spark, data_dir), old_file="train", new_file="test"
    )


def sales_recode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive item family, fat class and outlet age with Python UDFs, then aggregate by family and fat class."""
    family_by_prefix = {
        prefix: name
        for name, prefixes in preparation.FAMILY_PREFIXES.items()
        for prefix in prefixes
    }
    fat_class_by_alias = {
        alias: name
        for name, aliases in preparation.FAT_CONTENT_ALIASES.items()
        for alias in aliases
    }

    def get_item_family(identifier: str | None) -> str | None:
        return family_by_prefix.get((identifier or "")[:2])

    def get_fat_class(fat_content: str | None) -> str | None:
        return fat_class_by_alias.get(fat_content)

    def get_outlet_age(
        establishment_year: int | None, reference_year: int
    ) -> int | None:
        return (
            None if establishment_year is None else reference_year - establishment_year
        )

    return build_recode_report(
        _load_sales(spark, data_dir),
        ColumnRule(get_item_family, "string", ["item_identifier"]),
        ColumnRule(get_fat_class, "string", ["item_fat_content"]),
        ColumnRule(
            get_outlet_age,
            "bigint",
            ["outlet_establishment_year"],
            [preparation.SALES_YEAR],
        ),
    )
