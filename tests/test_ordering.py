"""Tests for row numbering, running sums and ranking, checked against plain Python on skewed data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators import ordering
from millrace.operators.materialize import Snapshot
from millrace.operators.positions import with_position, zip_by_position
from millrace.operators.splits import is_in_first_n, with_contiguous_folds
from tests.support import assert_rows, max_partition_rows


@pytest.fixture(scope="module")
def rows():
    """Return rows with unique ids in random order. About half share one hot key, and some have a null key."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", "", "z", "é", None]
    values = [None] * 6 + [-3, 5]
    return [
        (rng.choice(groups), i, rng.choice(values))
        for i in rng.sample(range(1000), 300)
    ]


@pytest.fixture
def skewed(table, rows, tiny_pieces):
    return table(rows, "g string, id int, v int")


def test_running_sums_accumulate_across_range_partitions(skewed, rows):
    totals, expected = Counter(), []
    for group, i, value in sorted(rows, key=lambda row: -row[1]):
        totals[group] += value or 0
        expected.append((group, i, value, totals[group]))
    running_sums_df = ordering.with_running_sums(
        skewed, [-F.col("id")], {"total": "v"}, by=["g"]
    )
    assert_rows(running_sums_df, expected)
    assert max_partition_rows(running_sums_df) < len(rows) / 10


def test_global_row_index_has_no_gaps(skewed, rows):
    expected = [
        (*row, index) for index, row in enumerate(sorted(rows, key=lambda row: row[1]))
    ]
    assert_rows(ordering.with_row_index(skewed, ["id"]), expected)


def test_forward_fill_stays_within_group(skewed, rows):
    last_non_null, expected = {}, []
    for group, i, value in sorted(rows, key=lambda row: row[1]):
        last_non_null[group] = (
            last_non_null.get(group) if value is None or i > 300 else value
        )
        expected.append((group, i, last_non_null[group]))
    sparse_df = skewed.withColumn("v", F.when(F.col("id") <= 300, F.col("v")))
    assert_rows(ordering.forward_fill(sparse_df, "v", ["id"], by=["g"]), expected)


def test_collected_lists_preserve_order_across_range_partitions(skewed, rows):
    def get_group_values(group):
        return [
            v
            for g, _, v in sorted(rows, key=lambda row: row[1])
            if g == group and v is not None
        ]

    expected = [(group, get_group_values(group)) for group in {row[0] for row in rows}]
    assert_rows(
        ordering.collect_ordered_lists(skewed, {"values": "v"}, ["id"], by=["g"]),
        expected,
    )


def test_duplicate_rows_are_numbered_consecutively_across_partitions(skewed, rows):
    pairs = sorted(
        ((g, v) for g, _, v in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )
    numbered_df = ordering.number_sorted_rows(skewed.select("g", "v"))
    assert_rows(numbered_df, [(index, *pair) for index, pair in enumerate(pairs)])
    assert max_partition_rows(numbered_df) < pairs.count(("hot", None)) / 2


def test_row_index_is_exact_when_range_boundaries_lose_precision(spark, tiny_pieces):
    timestamps_df = spark.range(100).select(
        F.timestamp_micros(F.col("id") * 37).alias("at"), "id"
    )
    assert_rows(
        ordering.with_row_index(timestamps_df, ["at"]).drop("at"),
        [(i, i) for i in range(100)],
    )


def test_query_plan_stays_small_with_thousands_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 1)
    monkeypatch.setattr(ordering, "MAX_RANGE_ROWS", 2)
    df = spark.range(10_000)
    plan = (
        ordering.with_row_index(Snapshot(df, 10_000, 0, {}), ["id"])
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert len(plan.toString()) < 200_000


def test_top_k_rows_include_global_rank(skewed, rows):
    ranked = sorted(rows, key=lambda row: -row[1])
    assert_rows(
        ordering.top_k(skewed, 3, [-F.col("id")]),
        [(*row, i + 1) for i, row in enumerate(ranked[:3])],
    )
    matching = [(*row, i + 1) for i, row in enumerate(ranked) if row[0] == "a"]
    assert_rows(
        ordering.top_k_matching(skewed, F.col("g") == "a", 4, [-F.col("id")]),
        matching[:4],
    )
    assert_rows(ordering.top_k_matching(skewed, F.col("g") == "none", 4, ["id"]), [])


def test_folds_are_contiguous_and_balanced(table):
    folds_df = with_contiguous_folds(
        table([(i * i,) for i in range(7)], "id int"), ["id"], 3, "fold"
    )
    assert_rows(folds_df, zip([i * i for i in range(7)], [1, 1, 1, 2, 2, 3, 3]))


def test_is_in_first_n_selects_first_matching_rows(skewed, rows):
    first_n_df = skewed.where(
        is_in_first_n(skewed, F.col("g") == "hot", ["id"], 40)
    ).select("id")
    assert_rows(first_n_df, sorted((i,) for group, i, _ in rows if group == "hot")[:40])


def test_with_position_follows_input_order(spark):
    uneven_df = spark.range(100, 0, -1, numPartitions=9).where("id > 90 OR id < 30")
    assert_rows(
        with_position(uneven_df), enumerate([*range(100, 90, -1), *range(29, 0, -1)])
    )


def test_zip_by_position_is_independent_of_partitioning(spark):
    left_df = spark.range(20, numPartitions=3)
    right_df = spark.range(50, 30, -1, numPartitions=7).toDF("other")
    assert_rows(zip_by_position(left_df, right_df), [(i, i, 50 - i) for i in range(20)])
    with pytest.raises(ValueError, match="20 rows with one of 19"):
        zip_by_position(left_df, right_df.where("other < 50"))
