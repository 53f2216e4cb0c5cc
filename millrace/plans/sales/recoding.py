"""Aggregate sales by columns derived from user-defined rules."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.custom import make_udf


@dataclass(frozen=True)
class ColumnRule:
    """A Python function and its return type. It is called with the values of ``columns``, then ``constants``."""

    function: Callable
    result_type: str
    columns: Sequence[str]
    constants: Sequence[object] = ()

    def result(self) -> Column:
        """Return a column expression that applies the rule as a UDF."""
        return make_udf(self.function, self.result_type)(
            *self.columns, *map(F.lit, self.constants)
        )


def build_recode_report(
    sales: DataFrame,
    family_rule: ColumnRule,
    fat_class_rule: ColumnRule,
    age_rule: ColumnRule,
) -> DataFrame:
    """Return the row count and the mean, min and max age in years per item family and fat class.

    Rows are pre-aggregated by the rules' input columns, so the rules run once per distinct combination of inputs.
    """
    rules = {"item_family": family_rule, "fat_class": fat_class_rule, "years": age_rule}
    input_columns = dict.fromkeys(
        name for rule in rules.values() for name in rule.columns
    )
    row_count, age = F.col("count"), F.col("years")
    return (
        sales.groupBy(*input_columns)
        .count()
        .withColumns({name: rule.result() for name, rule in rules.items()})
        .groupBy("item_family", "fat_class")
        .agg(
            F.sum(row_count).alias("n_rows"),
            (
                F.sum(row_count * age.cast("double"))
                / F.sum(F.when(age.isNotNull(), row_count))
            ).alias("mean_years"),
            F.min(age).alias("min_years"),
            F.max(age).alias("max_years"),
        )
    )
