"""Tests that joins match a reference join and keep partitions balanced when one key accounts for half the rows."""

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from millrace.operators.joins import find_hot_keys, join_children, join_lookup
from millrace.operators.materialize import snapshot
from millrace.operators.pairs import tiled_cross_join, inequality_join
from millrace.session import changed_setting
from tests.support import assert_rows, max_partition_rows, get_physical_plan

N_FACTS = 16_000


@pytest.fixture
def facts(spark):
    """Yield a skewed fact table in which half the rows have join key 7 and a quarter have a null key."""
    join_key = F.expr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 1000 END")
    with changed_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield spark.range(N_FACTS, numPartitions=32).withColumn("k", join_key)


@pytest.fixture
def lookup(table):
    return table(
        [(7, "again"), (None, "none"), *[(k, f"v{k}") for k in range(500)]],
        "k bigint, v string",
    )


def reference_join(left_df, right_df, how, null_safe=False):
    right_df = right_df.withColumnRenamed("k", "other")
    return (
        left_df.join(right_df, F.expr("k <=> other" if null_safe else "k = other"), how)
        .drop("other")
        .collect()
    )


def test_finds_hot_keys_by_sampling_or_weight_column(facts):
    assert (
        set(find_hot_keys(facts, "k"))
        == set(find_hot_keys(facts.groupBy("k").count(), "k", "count"))
        == {7, None}
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, lookup):
    joined_df = join_lookup(facts, lookup, "k", "left")
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "hashpartitioning" not in get_physical_plan(joined_df)
    assert_rows(joined_df, reference_join(facts, lookup, "left"))


def test_lookup_above_threshold_is_not_broadcast(spark, facts, lookup, no_broadcasts):
    lookup_snapshot = snapshot(lookup)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert lookup_snapshot.rows == 502 and lookup_snapshot.size_bytes > 1024
    assert "Broadcast" not in get_physical_plan(
        join_lookup(facts, lookup_snapshot, "k")
    )


@pytest.mark.parametrize(
    "how, null_safe",
    [("inner", True), ("left", False), ("semi", False), ("anti", False)],
)
def test_large_lookup_uses_salted_join(facts, lookup, no_broadcasts, how, null_safe):
    joined_df = join_lookup(facts, lookup, "k", how, null_safe=null_safe)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_rows(joined_df, reference_join(facts, lookup, how, null_safe))
    assert max_partition_rows(joined_df) < joined_df.count() / 3


@pytest.mark.parametrize("key", ["k", "id"], ids=["skewed", "even"])
def test_large_lookup_join_uses_requested_partition_count(
    facts, lookup, no_broadcasts, key
):
    facts = facts.withColumn("k", F.col(key))
    joined_df = join_lookup(facts, lookup, "k", tasks=19)
    assert_rows(joined_df, reference_join(facts, lookup, "inner"))
    assert joined_df.rdd.getNumPartitions() == 19


def test_join_children_adds_no_spurious_rows_for_skewed_parent(
    facts, lookup, no_broadcasts
):
    # Identical child rows in a partition get the same salt, so most replicas of the hot-key parent are unmatched.
    children_df = facts.withColumn("id", F.lit(1))
    joined_df = join_children(lookup, children_df, "k", "matched")
    expected = [
        (*row, row["id"] is not None)
        for row in reference_join(lookup, children_df, "left")
    ]
    assert_rows(joined_df, expected)
    assert max_partition_rows(joined_df) < len(expected) / 2


def test_tiled_cross_join_returns_each_pair_once(spark):
    pairs_df = tiled_cross_join(spark.range(40).toDF("a"), spark.range(30).toDF("b"))
    assert_rows(pairs_df, product(range(40), range(30)))
    assert max_partition_rows(pairs_df) < 1200 / 4
    assert "Cartesian" not in get_physical_plan(
        pairs_df
    ) and "Broadcast" not in get_physical_plan(pairs_df)


@pytest.mark.parametrize(
    "numbers", [[*map(float, range(30)), *[7.0] * 15, -math.inf], []]
)
def test_inequality_join_matches_only_strictly_smaller_values(table, numbers):
    df = table(zip([*numbers, None, math.nan]), "a double")
    pairs_df = inequality_join(df, df.toDF("b"), "a", "b")
    assert_rows(pairs_df, [(a, b) for a, b in product(numbers, numbers) if b < a])
