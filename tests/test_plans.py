"""Tests that physical plans scale: predicate pushdown, column pruning, shuffle counts and join strategies."""

import re

import pytest

from millrace.plans.corpus import queries as corpus
from millrace.plans.corpus.sql import TF_IDF_TERMS
from millrace.plans.flights import queries as flights
from millrace.plans.logs import queries as logs
from millrace.plans.orders import queries as orders
from millrace.plans.ratings import queries as ratings
from millrace.plans.sales import queries as sales
from millrace.plans.staff import queries as staff
from millrace.plans.vectors import queries as vectors
from millrace.session import changed_setting
from tests.support import assert_matches_sql, get_physical_plan


@pytest.mark.parametrize(
    "query, pushed",
    [
        (flights.route_total_delay, "EqualTo(origin,SEA), EqualTo(destination,SFO)"),
        (flights.long_delays_from_origin, "EqualTo(origin,SEA)"),
        (flights.direct_flights, "EqualTo(destination,SFO)"),
        (logs.log_common_hosts, "EqualTo(log_name,july)"),
        (vectors.normalize_vectors, "EqualTo(file_name,binary)"),
    ],
)
def test_filters_are_pushed_down(spark, data_dir, query, pushed):
    assert pushed in get_physical_plan(query(spark, data_dir))


def test_unused_columns_are_pruned(spark, data_dir):
    assert "ReadSchema: struct<origin:string,destination:string>" in get_physical_plan(
        flights.airport_degrees(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (flights.flight_graph_build, 0),
        (flights.flight_sample, 0),
        (logs.log_parse_fields, 0),
        (logs.log_sample, 0),
        (orders.line_charges, 0),
        (ratings.rating_take_sample, 0),
        (corpus.hashed_tf_idf, 0),
        (corpus.tf_idf_terms, 0),
        (logs.log_common_lines, 1),
        (ratings.rating_user_holdout, 1),
        (sales.sales_features, 1),
        (staff.sql_dump_load, 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, data_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, data_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("EvalPython|MapInArrow|CartesianProduct|NestedLoopJoin", plan)


def test_tf_idf_shuffles_only_rare_terms_for_large_vocabulary(spark, data_dir):
    with changed_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        tf_idf_df = corpus.tf_idf_terms(spark, data_dir)
        joins = re.findall(r"\w+Join (?:Inner|Left\w+)", get_physical_plan(tf_idf_df))
        assert_matches_sql(tf_idf_df, TF_IDF_TERMS, data_dir)
    assert sorted(joins) == [
        "BroadcastHashJoin Inner",
        "BroadcastHashJoin LeftAnti",
        "ShuffledHashJoin LeftOuter",
    ]
