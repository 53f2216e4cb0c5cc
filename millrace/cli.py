"""Command-line interface: ``python -m millrace COMMAND ...``.

Each subcommand maps to a job function. Parameters after ``spark`` become positional arguments, and
keyword-only parameters become options. The job's return value is printed as JSON.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from millrace.plans import catalog
from millrace.plans.airports import jobs as airports
from millrace.plans.corpus import jobs as corpus
from millrace.plans.flights import jobs as flights
from millrace.plans.ingest import jobs as ingest
from millrace.plans.logs import jobs as logs
from millrace.plans.movies import jobs as movies
from millrace.plans.orders import jobs as orders
from millrace.plans.pages import jobs as pages
from millrace.plans.ratings import jobs as ratings
from millrace.plans.sales import jobs as sales
from millrace.plans.staff import jobs as staff
from millrace.plans.vectors import jobs as vectors
from millrace.session import create_session

JOBS: tuple[Callable, ...] = (
    catalog.run_query,
    catalog.run_sql,
    flights.build_flight_graph,
    flights.report_flights,
    flights.find_routes,
    flights.attach_origin_states,
    flights.number_departures,
    flights.track_routes,
    airports.list_northern_airports,
    airports.list_country_airports,
    airports.list_state_airports,
    logs.merge_logs,
    logs.compact_logs,
    logs.sample_logs,
    logs.intersect_logs,
    logs.subtract_logs,
    logs.parse_logs,
    logs.spool_logs,
    logs.track_hosts,
    logs.log_socket_lines,
    corpus.count_words,
    corpus.total_texts,
    corpus.search_texts,
    corpus.sum_numbers,
    corpus.weigh_terms,
    corpus.learn_word_vectors,
    corpus.list_text_files,
    movies.profile_movies,
    movies.encode_titles,
    movies.find_similar_words,
    movies.profile_users,
    movies.count_addresses,
    ratings.profile_ratings,
    ratings.fold_ratings,
    ratings.cross_validate_ratings,
    ratings.hold_out_ratings,
    orders.find_empty_orders,
    orders.find_yearly_highs,
    orders.average_listings,
    sales.load_delimited,
    sales.load_headerless,
    sales.profile_sales,
    sales.prepare_sales,
    sales.predict_sales,
    pages.clean_pages,
    pages.classify_pages,
    pages.export_page_predictions,
    pages.fit_page_weights,
    pages.run_page_experiment,
    pages.measure_scores,
    vectors.scale_vectors,
    vectors.normalize_vector_files,
    vectors.fit_vector_logistic,
    vectors.fit_vector_network,
    staff.load_dump,
    staff.check_dump,
    staff.report_pay,
    staff.find_current_departments,
    ingest.list_tables,
    ingest.import_table,
    ingest.import_database,
    ingest.import_new_rows,
    ingest.import_cells,
    ingest.ingest_documents,
    ingest.list_documents,
    ingest.fetch_document,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="millrace", description="Run a job on Spark.")
    parser.add_argument(
        "--list-queries",
        action="store_true",
        help="show the queries that run-query offers",
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="override a session setting",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    if arg_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(arg_type) is list:
        kwargs = {"type": get_args(arg_type)[0], "nargs": "+"}
    else:
        kwargs = {"type": arg_type}

    if parameter.kind is parameter.KEYWORD_ONLY:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)r", **kwargs
        )
    else:
        parser.add_argument(parameter.name, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job", None)
    settings = dict(args.pop("conf"))
    if args.pop("list_queries"):
        print(catalog.describe_queries())
    elif job is None:
        parser.error("name a command")
    elif (report := job(create_session(settings=settings), **args)) is not None:
        print(json.dumps(report, indent=2, ensure_ascii=False, default=str))
