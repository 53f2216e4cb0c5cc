"""Jobs that process departure CSV files and an airport code TSV file, both with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ordering import number_sorted_rows
from millrace.plans.airports.files import read_code_list
from millrace.plans.flights.departures import (
    SCHEMA,
    SORT_ORDER,
    aggregate_by_route,
    with_origin_state,
)
from millrace.plans.flights.network import DEPARTURE_YEAR, FlightNetwork
from millrace.plans.reports import Report, collect_single_row
from millrace.sources.batches import KeyedTable
from millrace.sources.delimited import read_delimited, write_delimited
from millrace.sources.filesystem import FileSystem
from millrace.sources.layout import partition_into_even_files
from millrace.streaming.spool import read_spool_records
from millrace.streaming.totals import upsert_totals


def read_departures(spark: SparkSession, path: str) -> DataFrame:
    """Read raw departures with all columns as strings."""
    return read_delimited(spark, path, SCHEMA, header=True)


def build_flight_graph(
    spark: SparkSession,
    departures: str,
    airports: str,
    output: str,
    *,
    year: int = DEPARTURE_YEAR,
) -> Report:
    """Write the flight graph's vertices and edges as Parquet tables, and register both as temporary views."""
    FileSystem(spark).require_absent(output)
    network = FlightNetwork(
        read_departures(spark, departures), read_code_list(spark, airports), year
    )
    report = {}
    for name, df in (("vertices", network.vertices()), ("edges", network.edges())):
        df.write.parquet(f"{output}/{name}")
        saved_df = spark.read.parquet(f"{output}/{name}")
        saved_df.createOrReplaceTempView(f"flight_{name}")
        report[f"n_{name}"] = saved_df.count()
    return report


def report_flights(
    spark: SparkSession, departures: str, airports: str, output: str
) -> Report:
    """Write airport degrees, transfer hubs, top routes and delays by state, and report on-time performance."""
    FileSystem(spark).require_absent(output)
    network = FlightNetwork(
        read_departures(spark, departures), read_code_list(spark, airports)
    )
    network.store_routes()
    tables = {
        "degrees": network.graph().degrees(),
        "transfer_hubs": network.transfer_hubs(),
        "top_routes": network.top_routes(),
        "state_delays": network.state_delays(),
    }
    for name, df in tables.items():
        write_delimited(df, f"{output}/{name}", header=True)
    return collect_single_row(network.delay_summary())


def find_routes(
    spark: SparkSession,
    departures: str,
    airports: str,
    output: str,
    start: str,
    *,
    goal: str = "true",
    max_hops: int | None = None,
    nearest: bool = False,
) -> None:
    """Write the shortest paths by hop count between airports matching SQL predicates, such as "id = 'SEA'"."""
    network = FlightNetwork(
        read_departures(spark, departures), read_code_list(spark, airports)
    )
    write_delimited(
        network.shortest_routes(F.expr(start), F.expr(goal), max_hops, nearest),
        output,
        header=True,
    )


def attach_origin_states(
    spark: SparkSession, departures: str, airports: str, output: str
) -> None:
    """Write the origin airport, departure time and origin state for each departure."""
    enriched_df = with_origin_state(
        read_departures(spark, departures), read_code_list(spark, airports)
    )
    write_delimited(enriched_df, output, header=True)


def number_departures(
    spark: SparkSession, departures: str, output: str, *, files: int = 8
) -> Report:
    """Sort and index all departures, and write them in order to evenly sized files."""
    departures_df = read_departures(spark, departures).select(*SORT_ORDER)
    n_rows = departures_df.count()
    indexed_df = number_sorted_rows(departures_df, rows=n_rows)
    write_delimited(
        partition_into_even_files(indexed_df, "row_index", n_rows, files),
        output,
        header=True,
    )
    return {"n_rows": n_rows}


def get_route_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``track_routes``."""
    return KeyedTable(spark, path, ["origin", "destination"])


def track_routes(
    spark: SparkSession,
    spool: str,
    table: str,
    progress: str,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    follow: bool = False,
    escaped: bool = False,
) -> None:
    """Stream departure files from a directory and upsert flight counts and delay totals per route.

    Each line is a record. In escaped files, such as those written by table imports, fields may contain line breaks.
    """
    stream_df = read_spool_records(
        spark,
        spool,
        SCHEMA,
        header=True,
        files_per_batch=files_per_batch,
        escaped=escaped,
    )
    totals = aggregate_by_route(
        stream_df.where("origin != '' AND destination != ''")
    ).drop("n_timed")
    upsert_totals(
        totals, get_route_table(spark, table), progress, follow, state_partitions
    ).awaitTermination()
