"""Readers for the two airport list file formats."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.parsing import to_number
from millrace.sources.delimited import read_delimited, read_fields_by_position

CODE_LIST_SCHEMA = "city string, state_code string, country string, iata string"

# Zero-based field positions in the world airport list.
WORLD_LIST_FIELDS = {"airport_name": 1, "city": 2, "country": 3, "latitude": 6}


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV file of airport codes with a header. Lines may end in a bare CR."""
    return read_delimited(spark, path, CODE_LIST_SCHEMA, separator="\t", header=True)


def read_world_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless CSV file of airport locations. Quoted fields may contain commas."""
    return read_fields_by_position(spark, path, WORLD_LIST_FIELDS).withColumn(
        "latitude", to_number("latitude")
    )
