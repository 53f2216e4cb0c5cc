"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from millrace.plans.catalog import get_all_queries
from millrace.plans.flights import queries as flights
from millrace.plans.flights.sql import FLIGHT_EDGES_WITHOUT_IDS
from millrace.plans.ratings.queries import rating_capped_holdout
from millrace.plans.ratings.sql import RATING_CAPPED_HOLDOUT
from tests.support import assert_matches_sql


def _queries_with_sql() -> dict[str, tuple]:
    """Map query names to ``(query, sql)`` pairs, looking up each uppercased name in the sibling ``sql`` module."""
    queries = {}
    for name, query in get_all_queries().items():
        sql_module = import_module(query.__module__.replace(".queries", ".sql"))
        if hasattr(sql_module, name.upper()):
            queries[name] = (query, getattr(sql_module, name.upper()))
    return queries


QUERIES = _queries_with_sql()

# These queries use a different code path for large tables.
SIZE_DEPENDENT_QUERIES = [
    "audience_rating_report",
    "current_department",
    "flight_row_index",
    "flights_with_origin_state",
    "rating_capped_holdout",
    "rating_cross_validation",
    "rating_leading_span",
    "rating_user_holdout",
    "regression_metrics",
    "score_metrics",
    "staff_constraint_check",
    "tf_idf_terms",
    "title_term_vectors",
    "user_movie_lists",
]

# These queries return a fixed set of rows or eagerly collect statistics while building the plan.
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "best_f1_threshold",
    "db_catalog_import",
    "flight_delay_summary",
    "flight_row_index",
    "libsvm_standard_scale",
    "movie_year_imputation",
    "orders_items_outer_join",
    "page_bayes_smoothing_sweep",
    "page_category_features",
    "rating_cross_validation",
    "rating_five_folds",
    "regression_metrics",
    "sales_describe",
    "sales_distinct_counts",
    "score_metrics",
    "shortest_route_paths",
    "top_raters_aged_35",
    "user_age_histogram",
    "user_age_shares",
    "wide_column_load",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_rows(spark, data_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_on_large_table_code_path(
    spark, data_dir, name, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("millrace.operators.ordering.MIN_RANGE_ROWS", 10)
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_flight_edges_have_unique_ids(spark, data_dir):
    edges_df = flights.flight_graph_build(spark, data_dir)
    assert_matches_sql(edges_df.drop("edge_id"), FLIGHT_EDGES_WITHOUT_IDS, data_dir)
    ids = [row["edge_id"] for row in edges_df.collect()]
    assert None not in ids and len(set(ids)) == len(ids)


def test_capped_holdout_limits_test_set_size(spark, data_dir):
    holdout_df = rating_capped_holdout(spark, data_dir, cap=50)
    assert_matches_sql(
        holdout_df, RATING_CAPPED_HOLDOUT.replace("100000", "50"), data_dir
    )
    assert holdout_df.where("is_test").count() == 100
