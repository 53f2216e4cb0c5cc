"""Infer the schema of a headerless delimited file in a single pass over all its values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import is_full_match
from millrace.operators.materialize import create_local_df
from millrace.session import new_scratch_path
from millrace.sources.delimited import CSV_DIALECT
from millrace.sources.filesystem import FileSystem

_INTEGER = "[+-]?[0-9]+"
_REAL = r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan)"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Value kind -> (bit flag, Spark type). A column is assigned the first kind whose flag is set for all its values.
_VALUE_KINDS = {"integer": (1, "bigint"), "real": (2, "double"), "date": (4, "date")}
_PROFILE_SCHEMA = (
    "column_no int, column_name string, value_kind string, "
    "n_rows bigint, n_null bigint, min_value double, max_value double"
)


def read_headerless(
    spark: SparkSession, uri: str, separator: str = ",", copy_first: bool = False
) -> DataFrame:
    """Read a headerless file or directory as string columns ``_c0``, ``_c1``, ... Empty fields become null.

    Set ``copy_first`` to stage a source that only the driver can access in shared storage for the executors.
    HTTP(S) sources are always staged.
    """
    if copy_first or uri.startswith(("http:", "https:")):
        staging_path = (
            f"{new_scratch_path(spark, 'copy')}/{uri.rstrip('/').rpartition('/')[2]}"
        )
        FileSystem(spark).copy(uri, staging_path)
        uri = staging_path
    return spark.read.options(**CSV_DIALECT, sep=separator).csv(uri)


def profile_fields(df: DataFrame) -> DataFrame:
    """Profile each string column: ``value_kind`` (integer, real, date or text), counts and numeric range."""
    if not df.columns:
        return create_local_df(df.sparkSession, [], _PROFILE_SCHEMA)
    value = F.col("value")
    kind_mask = (
        F.when(value.isNull(), None)
        .when(
            is_full_match(value, _INTEGER),
            _VALUE_KINDS["integer"][0] | _VALUE_KINDS["real"][0],
        )
        .when(is_full_match(value, _REAL), _VALUE_KINDS["real"][0])
        .when(
            is_full_match(value, _DATE) & value.try_cast("date").isNotNull(),
            _VALUE_KINDS["date"][0],
        )
        .otherwise(0)
    )

    def has_kind(kind: str) -> Column:
        return F.col("bits").bitwiseAND(_VALUE_KINDS[kind][0]) > 0

    return (
        df.select(F.posexplode(F.array(*df.columns)).alias("column_no", "value"))
        .withColumn("bits", kind_mask)
        .withColumn(
            "number",
            F.when(has_kind("real"), F.nanvl(value.try_cast("double"), F.lit(None))),
        )
        .groupBy("column_no")
        .agg(
            F.bit_and("bits"),
            F.count("*"),
            F.count_if(value.isNull()),
            F.min("number"),
            F.max("number"),
        )
        .toDF("column_no", "bits", "n_rows", "n_null", "min_value", "max_value")
        .select(
            "column_no",
            F.get(F.lit(df.columns), "column_no").alias("column_name"),
            F.coalesce(
                *[F.when(has_kind(kind), kind) for kind in _VALUE_KINDS], F.lit("text")
            ).alias("value_kind"),
            "n_rows",
            "n_null",
            *[
                F.when(has_kind("real"), F.col(name)).alias(name)
                for name in ("min_value", "max_value")
            ],
        )
    )


def with_inferred_types(df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Cast columns to their inferred types. Integers that may overflow 64 bits stay strings to preserve precision."""
    column_types = {
        stats.column_name: _VALUE_KINDS[stats.value_kind][1]
        for stats in profile_df.where(F.col("value_kind") != "text").collect()
        if stats.value_kind != "integer"
        or max(-stats.min_value, stats.max_value) < 2**63
    }
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )
