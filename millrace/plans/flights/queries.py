"""Queries over the ``departure_delays`` and ``airports`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ordering import number_sorted_rows
from millrace.operators.profiling import estimate_distinct
from millrace.operators.sampling import sample_rows
from millrace.plans.flights import departures
from millrace.plans.flights.network import FlightNetwork
from millrace.sources.tables import load_table, row_position_hash

HOME_AIRPORT, PARTNER_AIRPORT = "SEA", "SFO"


def _departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "departure_delays")


def _load_network(spark: SparkSession, data_dir: str) -> FlightNetwork:
    return FlightNetwork(
        _departures(spark, data_dir), load_table(spark, data_dir, "airports")
    )


def flight_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one graph edge per flight between known airports, with typed columns and airport locations."""
    return _load_network(spark, data_dir).edges()


def flight_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one graph vertex per known airport referenced by a departure."""
    return _load_network(spark, data_dir).vertices()


def flight_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport count, the total, on-time and delayed flight counts, and the maximum delay."""
    return _load_network(spark, data_dir).delay_summary()


def long_delays_from_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights from the home airport delayed by more than 100 minutes."""
    return _load_network(spark, data_dir).long_delays(HOME_AIRPORT)


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals (in-degree) and departures (out-degree) for each airport."""
    return (
        _load_network(spark, data_dir).graph().degrees().withColumnRenamed("id", "iata")
    )


def transfer_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten likely transfer hubs: airports with nearly equal arrival and departure counts."""
    return _load_network(spark, data_dir).transfer_hubs()


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest routes."""
    return _load_network(spark, data_dir).top_routes()


def direct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct flights from the home airport to the partner airport."""
    return _load_network(spark, data_dir).direct_flights(
        F.col("id") == HOME_AIRPORT, F.col("id") == PARTNER_AIRPORT
    )


def shortest_route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shortest paths by hop count from the home airport to each reachable airport."""
    return _load_network(spark, data_dir).shortest_routes(F.col("id") == HOME_AIRPORT)


def state_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts and delay metrics by origin and destination state."""
    return _load_network(spark, data_dir).state_delays()


def flights_with_origin_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each departure to its origin state, returning one row per matching airport record."""
    return departures.with_origin_state(
        _departures(spark, data_dir), load_table(spark, data_dir, "airports")
    )


def route_total_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total delay of all departures from the home airport to the partner airport."""
    return departures.total_delay(
        _departures(spark, data_dir), HOME_AIRPORT, PARTNER_AIRPORT
    )


def origin_delay_median_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and approximate median delay for each origin."""
    return departures.summarize_delays_by_origin(_departures(spark, data_dir))


def flight_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numeric features from each departure's delay and distance."""
    return departures.build_numeric_features(_departures(spark, data_dir))


def flight_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count for each departure column."""
    departures_df = _departures(spark, data_dir)
    return estimate_distinct(departures_df, departures_df.columns)


def flight_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all departures with a zero-based row index, ordered by time and route."""
    return number_sorted_rows(
        _departures(spark, data_dir).select(*departures.SORT_ORDER)
    )


def flight_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.001, seed: int = 123
) -> DataFrame:
    """Return a reproducible random sample of departures. Duplicate rows are sampled independently."""
    return sample_rows(
        _departures(spark, data_dir),
        [row_position_hash("departure_delays")],
        fraction,
        seed,
    )
