"""Queries over the ``airports`` table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.airports import geography
from millrace.sources.tables import load_table

NORTHWEST_STATES = ("WA", "BC")


def airports_in_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports in Washington and British Columbia."""
    airports = geography.filter_by_states(
        load_table(spark, data_dir, "airports"), NORTHWEST_STATES
    )
    return airports.select("city", "state_code", "country", "iata")


def airports_above_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports north of the 40th parallel."""
    return geography.filter_north_of(load_table(spark, data_dir, "airports"), 40)


def airports_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports in Canada, formatted as lines of text."""
    return geography.format_country_airports(
        load_table(spark, data_dir, "airports"), "Canada"
    )


def airport_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all north-south pairs of airports in Washington and British Columbia."""
    return geography.north_south_pairs(
        geography.filter_by_states(
            load_table(spark, data_dir, "airports"), NORTHWEST_STATES
        )
    )
