"""Feature scaling for labelled sparse vectors parsed by ``sources.libsvm``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.vectors import densify, max_abs, norm
from millrace.ml.scaling import Scaler


def fit_scaler(vectors: DataFrame, num_features: int) -> Scaler:
    """Compute the mean and standard deviation of each feature, treating missing entries as 0."""
    return Scaler.fit(vectors, num_features, densify("indices", "values", num_features))


def standardize_features(
    vectors: DataFrame, num_features: int, scaler: Scaler
) -> DataFrame:
    """Return one row per vector and 1-based feature index, with raw, scaled and mean-centered scaled values."""
    exploded_df = vectors.select(
        "line_id", "label", F.posexplode(densify("indices", "values", num_features))
    )
    position, value = F.col("pos"), F.col("col")
    return exploded_df.select(
        "line_id",
        (position + 1).alias("feature_index"),
        "label",
        value.alias("raw_value"),
        scaler.scale_value(value, position, center=False).alias("scaled_value"),
        scaler.scale_value(value, position, center=True).alias("centered_value"),
    )


def normalize_features(vectors: DataFrame, p: float = 2.0) -> DataFrame:
    """Return one row per vector and non-zero feature, with the value divided by the vector's ``p``-norm."""
    # Divide by the maximum absolute value first to avoid overflow and underflow when raising to the power p.
    max_abs_value = F.col("largest")
    scaled_norm = norm(
        F.transform("values", lambda value: F.try_divide(value, max_abs_value)), p
    ).alias("length")
    exploded_df = (
        vectors.withColumn("largest", max_abs("values"))
        .select("*", scaled_norm)
        .select(
            "line_id",
            max_abs_value,
            "length",
            F.inline(F.arrays_zip("indices", "values")).alias("index", "value"),
        )
    )
    unit_value = (F.col("value") / max_abs_value / F.col("length")).alias("unit_value")
    return exploded_df.where(F.col("value") != 0).select(
        "line_id", F.col("index").alias("feature_index"), unit_value
    )
