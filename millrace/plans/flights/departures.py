"""Transformations on raw departures, independent of the flight network. All departure columns are strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import (
    ColumnTransform,
    clamp,
    kilometres_to_feet,
    polynomial,
    safe_sqrt,
)
from millrace.functions.parsing import to_integer
from millrace.operators.joins import join_lookup
from millrace.operators.profiling import estimate_medians

SCHEMA = (
    "dep_date string, delay string, distance string, origin string, destination string"
)
SORT_ORDER = ("dep_date", "origin", "destination", "delay", "distance")

# Delays exceeding this many minutes count as long delays.
LONG_DELAY_THRESHOLD = 100


def aggregate_by_route(departures: DataFrame) -> DataFrame:
    """Aggregate flight counts and delay metrics by ``origin`` and ``destination``. Supports streaming input."""
    delay = F.col("delay")
    return (
        departures.withColumn("delay", to_integer("delay"))
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("n_flights"),
            F.count(delay).alias("n_timed"),
            F.count_if(delay > 0).alias("n_delayed"),
            F.sum(delay).alias("total_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def with_origin_state(departures: DataFrame, airports: DataFrame) -> DataFrame:
    """Join departures to origin airports, returning ``origin``, ``dep_date`` and ``state_code`` for each match."""
    states = airports.select(F.col("iata").alias("origin"), "state_code")
    return join_lookup(departures.select("origin", "dep_date"), states, "origin")


def total_delay(departures: DataFrame, origin: str, destination: str) -> DataFrame:
    """Return a single row with the flight count and total delay for a route."""
    route_flights = departures.where(
        (F.col("origin") == origin) & (F.col("destination") == destination)
    )
    return route_flights.agg(
        F.count("*").alias("n_flights"), F.sum(to_integer("delay")).alias("total_delay")
    )


def summarize_delays_by_origin(departures: DataFrame) -> DataFrame:
    """Compute the count, mean and approximate median of parseable delays for each origin."""
    delays = departures.where(F.col("origin") != "").select(
        "origin", to_integer("delay").alias("delay")
    )
    return estimate_medians(delays, "origin", "delay").toDF(
        "origin", "n_delays", "mean_delay", "median_delay"
    )


def build_numeric_features(
    departures: DataFrame, to_feet: ColumnTransform = kilometres_to_feet
) -> DataFrame:
    """Build numeric features for each departure. ``to_feet`` can be composed with ``chain_transforms``."""
    parsed_df = departures.select(
        to_integer("delay").alias("delay"), to_integer("distance").alias("distance")
    )
    delay = F.col("delay")
    return parsed_df.withColumns(
        {
            "delay_poly": polynomial(delay.cast("bigint"), [1, 3, 6]),
            "delay_abs": F.abs(delay.cast("bigint")),
            "delay_sign": F.signum(delay).cast("int"),
            "delay_capped": clamp(delay, high=LONG_DELAY_THRESHOLD),
            "delay_mod_60": delay % 60,
            "distance_root": safe_sqrt("distance"),
            "distance_feet": to_feet(F.col("distance")),
        }
    )
