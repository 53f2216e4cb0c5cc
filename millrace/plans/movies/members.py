"""Demographic and regional aggregations of users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import to_integer
from millrace.functions.text import field_at
from millrace.operators.materialize import with_global_aggregates
from millrace.operators.profiling import fixed_width_histogram, relative_histogram

UNKNOWN_REGION = "Unknown"


def summarize_demographics(users: DataFrame) -> DataFrame:
    """Count users per occupation, adding the overall user count and distinct gender, occupation and zip code counts."""
    # Wrap each column in a struct so that count_distinct counts null as a value.
    distinct_count_cols = {
        "n_genders": "gender",
        "n_occupations": "occupation",
        "n_zip_codes": "zip_code",
    }
    global_stats = users.agg(
        F.count("*").alias("total_users"),
        *[
            F.count_distinct(F.struct(column)).alias(name)
            for name, column in distinct_count_cols.items()
        ],
    )
    return with_global_aggregates(
        users.groupBy("occupation").agg(F.count("*").alias("n_users")), global_stats
    )


def age_bands(users: DataFrame, bin_width: int = 5, num_bins: int = 17) -> DataFrame:
    """Count users in fixed-width age bins, starting at age 0."""
    return fixed_width_histogram(users, to_integer("age"), 0, bin_width, num_bins).toDF(
        "age_from", "n_users"
    )


def age_shares(users: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute the share of users in equal-width bins between the minimum and maximum age."""
    return relative_histogram(users, to_integer("age"), num_bins).toDF(
        "bin_no", "age_from", "n_users", "user_share"
    )


def count_per_region(addresses: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Count addresses per region by ``zip_code`` prefix, using the last postcode row for duplicate prefixes.

    Addresses are pre-aggregated by prefix, so both sides have one row per join key.
    """
    prefix = field_at("zip_code", " ", 0).alias("prefix")
    counts = addresses.where(F.col("zip_code") != "").groupBy(prefix).count()
    regions = postcodes.groupBy("prefix").agg(
        F.max_by("region_name", "line_id").alias("region_name")
    )
    return (
        counts.join(regions, "prefix", "left")
        .groupBy(F.coalesce("region_name", F.lit(UNKNOWN_REGION)).alias("region_name"))
        .agg(F.sum("count").alias("n_users"))
    )
