"""Compute summary statistics for feature vectors and scale them to unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, array_literal
from millrace.operators.materialize import create_local_df


def feature_statistics(df: DataFrame, features: ColumnOrName = "features") -> DataFrame:
    """Compute the mean, minimum, maximum, sample variance and non-zero count per zero-based vector ``position``."""
    value = F.col("value")
    # Merging partial variances leaves a rounding error even for a constant feature, which scaling would amplify.
    variance = F.when(F.min(value) < F.max(value), F.var_samp(value)).otherwise(0.0)
    # A non-outer explode would make Spark evaluate the vectors twice, once just to filter out the empty ones.
    return (
        df.select(F.posexplode_outer(features).alias("position", "value"))
        .where(F.col("position").isNotNull())
        .groupBy("position")
        .agg(
            F.avg(value).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            variance.alias("variance_value"),
            F.count_if(value != 0).alias("n_nonzero"),
        )
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each feature's mean and sample standard deviation. Constant features scale to 0."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def identity(cls, n_features: int) -> "Scaler":
        """Return a scaler that leaves features unchanged."""
        return cls((0.0,) * n_features, (1.0,) * n_features)

    @classmethod
    def fit(
        cls, df: DataFrame, n_features: int, features: ColumnOrName = "features"
    ) -> "Scaler":
        """Fit a scaler in one pass. If there are no vectors, return an identity scaler of size ``n_features``."""
        scaler = cls.from_table(
            feature_statistics(df, features).withColumn(
                "deviation", F.sqrt("variance_value")
            )
        )
        return scaler if scaler.means else cls.identity(n_features)

    @classmethod
    def of_flags(cls, counts: Sequence[int]) -> "Scaler":
        """Build a scaler for one-hot features from the row count of each category."""
        n_rows = sum(counts)
        stddevs = (
            (count * (n_rows - count) / (n_rows * max(n_rows - 1, 1))) ** 0.5
            for count in counts
        )
        return cls(tuple(count / n_rows for count in counts), tuple(stddevs))

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> "Scaler":
        """Load a scaler from a DataFrame in the format returned by ``to_table``."""
        rows = sorted(stats_df.select("position", "mean_value", "deviation").collect())
        return cls(
            tuple(row["mean_value"] for row in rows),
            tuple(row["deviation"] for row in rows),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, so the scaler can be saved and applied to other data."""
        rows = zip(range(len(self.means)), self.means, self.deviations)
        return create_local_df(
            spark, rows, "position int, mean_value double, deviation double"
        )

    def __add__(self, other: "Scaler") -> "Scaler":
        """Combine two scalers into one for their concatenated feature vectors."""
        return Scaler(self.means + other.means, self.deviations + other.deviations)

    @property
    def factors(self) -> np.ndarray:
        """The scale factor of each centred feature: ``1 / stddev``, or 0 for a constant feature."""
        return np.array(
            [1 / stddev if stddev > 0 else 0.0 for stddev in self.deviations]
        )

    def scale_value(
        self, value: Column, position: Column, center: bool = True
    ) -> Column:
        """Divide a feature value by its standard deviation, first subtracting its mean if ``center`` is set."""
        stddev = F.get(array_literal(self.deviations, "double"), position)
        shifted = (
            value - F.get(array_literal(self.means, "double"), position)
            if center
            else value
        )
        return F.when(stddev > 0, shifted / stddev).otherwise(0.0)
