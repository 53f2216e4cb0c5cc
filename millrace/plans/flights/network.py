"""The flight network, with airports as vertices and one edge per flight between known airports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import nulls_last
from millrace.functions.dates import parse_compact_timestamp
from millrace.functions.parsing import to_integer
from millrace.operators.graph import Graph
from millrace.operators.grouping import first_per_key
from millrace.operators.joins import join_lookup, join_role_playing_dimension
from millrace.operators.materialize import checkpoint, snapshot, with_global_aggregates
from millrace.operators.ordering import top_k
from millrace.plans.flights.departures import LONG_DELAY_THRESHOLD, aggregate_by_route

# Departure timestamps do not include a year.
DEPARTURE_YEAR = 2014

_ENDPOINT_ALIASES = {"origin": "src", "destination": "dst"}


def _get_endpoint_columns(endpoint: str) -> list[str]:
    """Return the airport column names for a flight endpoint (``src`` or ``dst``)."""
    return [endpoint, f"city_{endpoint}", f"state_{endpoint}", f"country_{endpoint}"]


class FlightNetwork:
    """Build reports from raw departures and a raw airport list.

    Most reports aggregate departures by route first, which keeps the join with airports small.
    """

    def __init__(
        self, departures: DataFrame, airports: DataFrame, year: int = DEPARTURE_YEAR
    ):
        self._departures, self._year = departures, year
        self._route_totals = aggregate_by_route(departures).withColumnsRenamed(
            _ENDPOINT_ALIASES
        )
        self._routes_stored = False
        valid_airports = airports.where(F.col("iata") != "").select(
            F.col("iata").alias("id"),
            "city",
            F.col("state_code").alias("state"),
            "country",
        )
        # Deduplicate by IATA code so that joins do not duplicate flights.
        self._airports = first_per_key(
            valid_airports, ["id"], nulls_last("city", "state")
        )

    def store_routes(self) -> None:
        """Checkpoint the route aggregates so that subsequent reports share a single scan of the departures."""
        if not self._routes_stored:
            self._route_totals, self._routes_stored = (
                checkpoint(self._route_totals),
                True,
            )

    def _flights(self, departures: DataFrame) -> DataFrame:
        """Return parsed departures between known airports, with each endpoint's city, state and country."""
        roles = {endpoint: f"_{endpoint}" for endpoint in _ENDPOINT_ALIASES.values()}
        enriched_df = join_role_playing_dimension(
            departures.withColumnsRenamed(_ENDPOINT_ALIASES),
            snapshot(self._airports),
            "id",
            roles,
        )
        return enriched_df.withColumns(
            {name: to_integer(name) for name in ("delay", "distance")}
        )

    def vertices(self) -> DataFrame:
        """Return the known airports referenced by any departure, even if its other endpoint is unknown."""
        endpoint_ids = self._route_totals.select(
            F.stack(F.lit(2), "src", "dst").alias("id")
        ).distinct()
        return self._airports.join(endpoint_ids, "id", "semi")

    def edges(self) -> DataFrame:
        """Return one row per flight, with typed columns, airport locations and a unique ``edge_id``."""
        return self._flights(
            self._departures.withColumn("edge_id", F.monotonically_increasing_id())
        ).select(
            "edge_id",
            parse_compact_timestamp("dep_date", self._year).alias("local_time"),
            *(
                "delay",
                "distance",
                "src",
                "dst",
                "city_src",
                "state_src",
                "city_dst",
                "state_dst",
            ),
        )

    def routes(self) -> DataFrame:
        """Return one row per directed airport pair, with locations, flight counts and delay metrics."""
        routes = self._route_totals
        for endpoint in _ENDPOINT_ALIASES.values():
            routes = routes.join(
                self._airports.toDF(*_get_endpoint_columns(endpoint)), endpoint
            )
        return routes

    def graph(self) -> Graph:
        """Return the network as a generic ``Graph``."""
        return Graph(
            self._airports,
            self.routes().select("src", "dst", F.col("n_flights").alias("n_edges")),
        )

    def delay_summary(self) -> DataFrame:
        """Return a single-row summary of network size and on-time performance."""
        self.store_routes()
        zero = F.lit(0)
        flight_totals = self.routes().agg(
            F.coalesce(F.sum("n_flights"), zero).alias("n_flights"),
            F.coalesce(F.sum(F.col("n_timed") - F.col("n_delayed")), zero).alias(
                "n_on_time"
            ),
            F.coalesce(F.sum("n_delayed"), zero).alias("n_delayed"),
            F.max("max_delay").alias("max_delay"),
        )
        return with_global_aggregates(
            self.vertices().agg(F.count("*").alias("n_airports")), flight_totals
        )

    def long_delays(
        self, origin: str, minutes: int = LONG_DELAY_THRESHOLD
    ) -> DataFrame:
        """Return the flights from ``origin`` delayed by more than ``minutes``, with destination details."""
        flights = self._flights(self._departures.where(F.col("origin") == origin))
        return flights.where(F.col("delay") > minutes).select(
            "dep_date", "delay", "dst", "city_dst", "state_dst"
        )

    def state_delays(self) -> DataFrame:
        """Aggregate flight counts and delay metrics by origin and destination state."""
        return (
            self.routes()
            .groupBy("state_src", "state_dst")
            .agg(
                F.sum("n_flights").alias("n_flights"),
                F.sum("n_delayed").alias("n_delayed"),
                F.try_divide(F.sum("total_delay"), F.sum("n_timed")).alias(
                    "mean_delay"
                ),
                F.max("max_delay").alias("max_delay"),
            )
        )

    def top_routes(self, k: int = 20) -> DataFrame:
        """Return the top ``k`` routes by ``trips``, the number of flights with a known delay."""
        trips = self.routes().select("src", "dst", F.col("n_timed").alias("trips"))
        return top_k(trips, k, [-F.col("trips"), "src", "dst"])

    def transfer_hubs(
        self, min_ratio: float = 0.9, max_ratio: float = 1.1, k: int = 10
    ) -> DataFrame:
        """Return the ``k`` airports with the lowest arrival-to-departure ratios in ``[min_ratio, max_ratio]``."""
        ratio = (F.col("in_degree") / F.col("out_degree")).alias("degree_ratio")
        candidates = (
            self.graph()
            .degrees()
            .select("id", ratio)
            .where(F.col("degree_ratio").between(min_ratio, max_ratio))
        )
        hubs = candidates.join(self._airports, "id").select(
            F.col("id").alias("iata"), "city", "degree_ratio"
        )
        return top_k(hubs, k, ["degree_ratio", "iata"])

    def direct_flights(self, src_filter: Column, dst_filter: Column) -> DataFrame:
        """Return flights whose endpoints match the given filters on ``id``, ``city``, ``state`` or ``country``."""
        flights = self._departures.withColumnsRenamed(_ENDPOINT_ALIASES)
        airports = snapshot(self._airports)
        for endpoint, condition in (("src", src_filter), ("dst", dst_filter)):
            flights = join_lookup(
                flights,
                airports.where(condition).renamed(_get_endpoint_columns(endpoint)),
                endpoint,
            )
        return flights.select(
            "src",
            "city_src",
            "dep_date",
            to_integer("delay").alias("delay"),
            "dst",
            "city_dst",
        )

    def shortest_routes(
        self,
        src_filter: Column,
        dst_filter: Column | None = None,
        max_hops: int | None = None,
        nearest: bool = False,
    ) -> DataFrame:
        """Return all shortest paths by hop count, with the number of flight combinations along each.

        Arguments are forwarded to ``Graph.shortest_paths``.
        """
        return (
            self.graph()
            .shortest_paths(src_filter, dst_filter, max_hops, nearest)
            .select(
                "dst",
                F.array_join("path", ">").alias("route"),
                (F.size("path") - 1).alias("hops"),
                F.col("n_walks").alias("n_itineraries"),
            )
        )
