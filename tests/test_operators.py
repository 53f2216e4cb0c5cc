"""Tests for the reshaping, set, profiling, sampling and UDF operators."""

import math
import operator
from collections import Counter

import numpy as np
import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from millrace.operators import cleaning, custom, profiling, sampling, sets
from millrace.operators.constraints import (
    ForeignKey,
    NotNull,
    Table,
    Unique,
    find_violations,
)
from millrace.operators.encoding import DictionaryEncoder
from millrace.operators.materialize import cached, snapshot
from millrace.operators.reshape import repeat_rows, to_wide_column_cells
from millrace.session import changed_setting
from tests.support import assert_rows


def test_repeat_rows_handles_chunk_size_boundaries(table, tiny_pieces):
    counts = [0, 1, 3, 4, 24, 25, 100]
    repeated_df = repeat_rows(table([(n,) for n in counts], "n int"), "n", "copy_no")
    assert_rows(repeated_df, [(n, i) for n in counts for i in range(n)])


def test_set_operations_are_null_safe(table):
    left_df = table([("a",), ("a",), ("b",), ("b",), (None,), ("",)], "v string")
    right_df = table([("b",), (None,), ("c",)], "v string")
    assert_rows(sets.subtract_rows(left_df, right_df), [("a",), ("a",), ("",)])
    assert_rows(sets.intersect_rows(left_df, right_df), [("b",), (None,)])
    assert_rows(
        sets.union_by_name(right_df.limit(1), table([(1,)], "w int")),
        [("b", None), (None, 1)],
    )


def test_wide_column_cells_reject_null_row_key(table):
    with pytest.raises(Exception, match="Row key id is null"):
        to_wide_column_cells(
            table([(None, "x")], "id int, v string"), "id", "cf"
        ).collect()


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 9], (4, 2)),
        ([-4, -1, None], (-2, -2)),
        ([5] * 50 + list(range(100)), (34, 24)),
        ([None], (None, None)),
    ],
)
def test_integer_mean_and_median_truncate_toward_zero(
    table, tiny_pieces, values, expected
):
    assert_rows(
        profiling.integer_mean_and_median(table([(v,) for v in values], "v int"), "v"),
        [expected],
    )


def test_histogram_puts_constant_values_in_last_bin(table):
    histogram_df = profiling.relative_histogram(
        table([(4,), (4,)], "v int"), "v", bins=2
    )
    assert_rows(histogram_df, [(0, 4.0, 0, 0.0), (1, 4.0, 2, 1.0)])


def test_imputation_keeps_sentinels_when_no_valid_values_exist(table):
    df = table([(1900, None)], "year int, weight double")
    imputed_df = cleaning.fill_with_mean(
        cleaning.fill_with_median(df, "year", [1900]), {"weight": [None]}
    )
    assert_rows(imputed_df, [(1900, None)])


def test_dictionary_encoder_handles_known_and_unseen_values(table):
    encoder = DictionaryEncoder(
        table([("b",), ("c",), ("c",), ("a",), (None,)], "v string"),
        "v",
        by_frequency=True,
    )
    assert_rows(encoder.entries, [("c", 0, 2), ("a", 1, 1), ("b", 2, 1)])
    assert (encoder.size, encoder.index_of("b"), encoder.index_of("new")) == (
        3,
        2,
        None,
    )
    input_df = table([("a",), ("new",)], "v string")
    assert_rows(
        encoder.one_hot(input_df, "flags"),
        [("a", 1, [0, 1, 0]), ("new", None, [0, 0, 0])],
    )


def test_finds_constraint_violations_in_typed_tables(table):
    cities = Table(
        "cities",
        {"name": "string", "land": "string"},
        (NotNull(), Unique("key", ("name", "land"))),
    )
    visits = Table(
        "visits",
        {"city": "string"},
        (ForeignKey("known_city", ("city",), "cities", ("name",)),),
    )
    city_rows = [
        (1, "a 1:b", "c"),
        (2, "a", "b 1:c"),
        (3, "a", "b 1:c"),
        (4, "d", None),
        (5, "d", None),
    ]
    tuples_df = cities.tuples_of(
        table(city_rows, "id int, name string, land string"), "id"
    ).union(
        visits.tuples_of(
            table([(1, "d"), (2, "e"), (3, None)], "id int, city string"), "id"
        )
    )
    expected = [
        (3, "key", "cities"),
        (4, "not_null", "cities"),
        (5, "not_null", "cities"),
        (2, "known_city", "visits"),
    ]
    assert_rows(find_violations(tuples_df, [cities, visits]), expected)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(n_partitions, seed):
        return set(
            sampling.sample_rows(
                spark.range(9000, numPartitions=n_partitions), ["id"], 0.1, seed
            ).collect()
        )

    sample = collect_sample(3, seed=1)
    assert sample == collect_sample(11, seed=1)
    assert abs(len(sample) - 900) < 5 * math.sqrt(900)
    assert abs(len(sample & collect_sample(3, seed=2)) - 90) < 5 * math.sqrt(90)


@pytest.mark.parametrize("mean", [0.1, 3.0])
def test_sample_with_replacement_follows_poisson_distribution(spark, mean):
    n = 20_000
    counts = Counter(
        row.id
        for row in sampling.sample_with_replacement(
            spark.range(n), ["id"], mean, 5
        ).collect()
    )
    for k in (1, 2, 3):
        expected = n * math.exp(-mean) * mean**k / math.factorial(k)
        assert (
            abs(list(counts.values()).count(k) - expected) < 5 * math.sqrt(expected) + 3
        )


def test_take_sample_returns_requested_size_or_all_rows(spark):
    assert (
        len(set(sampling.take_sample(spark.range(1000), ["id"], 7, 1).collect())) == 7
    )
    assert_rows(sampling.take_sample(spark.range(2), ["id"], 7, 1), [(0,), (1,)])


@pytest.mark.parametrize("n", [12_345, 30_000, 30_001])
def test_large_take_sample_selects_lowest_random_values_and_preserves_partitions(
    spark, n
):
    df = spark.range(30_000, numPartitions=5)
    sample_df = sampling.take_sample(df, ["id"], n, 1)
    assert_rows(sample_df, df.orderBy(sampling.uniform_draw(["id"], 1)).take(n))
    assert sample_df.select(F.spark_partition_id()).distinct().count() == 5


def test_random_splits_are_disjoint_and_complete(spark):
    first, second = (
        split_df.collect()
        for split_df in sampling.random_split(spark.range(5000), ["id"], [3, 2], 1)
    )
    assert sorted(first + second) == [(i,) for i in range(5000)]
    assert abs(len(first) - 3000) < 5 * math.sqrt(5000 * 0.24)


def test_reduce_by_key_returns_one_row_per_key_when_tasks_flush_early(
    spark, monkeypatch
):
    monkeypatch.setattr(custom, "MAX_OPEN_KEYS", 3)
    df = spark.range(200).selectExpr(
        "nullif(id % 20, 0) AS k", "IF(id % 20 = 1, NULL, id) AS v"
    )
    assert_rows(
        custom.reduce_by_key(df, ["k"], "v", operator.add),
        df.groupBy("k").sum("v").collect(),
    )


def test_reduce_by_key_applies_scalar_reducer_across_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(custom, "MAX_OPEN_KEYS", 2)
    df = spark.range(300).selectExpr("least(id % 30, 20) AS k", "string(id) AS v")
    with changed_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3):
        reduced_df = custom.reduce_by_key(
            df, ["k"], "v", np.vectorize(max, otypes=[object])
        )
        assert_rows(reduced_df, df.groupBy("k").agg(F.max("v")).collect())


def test_make_udf_supports_vectorized_functions(spark):
    scale_udf = custom.make_udf(
        lambda values, factor: values * factor, "bigint", on_batches=True
    )
    assert_rows(spark.range(3).select(scale_udf("id", F.lit(2))), [(0,), (2,), (4,)])


def test_flat_map_records_yields_zero_or_more_rows_per_record(table):
    def explode_letters(record):
        for letter in record["word"] or "":
            yield record["id"], letter

    words_df = table(
        [(2**62 + 1, "ab"), (2, None), (None, "c")], "id bigint, word string"
    )
    letters_df = custom.flat_map_records(
        words_df, explode_letters, "id bigint, letter string"
    )
    assert_rows(letters_df, [(2**62 + 1, "a"), (2**62 + 1, "b"), (None, "c")])


def test_udf_works_in_dataframe_api_and_sql(spark, table):
    pad_udf = custom.make_udf(
        lambda word, width: word and word.center(width, "*"), "string"
    )
    spark.udf.register("padded", pad_udf)
    words_df = table([("a",), (None,)], "word string")
    assert_rows(
        words_df.select(pad_udf("word", F.lit(3)), F.expr("padded(word, 3)")),
        [("*a*", "*a*"), (None, None)],
    )


def test_snapshot_size_includes_nested_values(table):
    schema = "a array<string>, m map<string,string>, s struct<t string>"
    nested_df = table([(["x" * 1000], {"k": "y" * 1000}, ("z" * 1000,))], schema)
    result = snapshot(nested_df, longest=F.max(F.size("a")))
    assert (result.rows, result.totals) == (1, {"longest": 1})
    assert 3000 < result.size_bytes < 3500


def test_cached_unpersists_only_when_outermost_context_exits(spark):
    df = spark.range(13)
    with cached(df, StorageLevel.DISK_ONLY):
        with cached(df):
            pass
        assert df.storageLevel == StorageLevel.DISK_ONLY
    assert df.storageLevel == StorageLevel.NONE
