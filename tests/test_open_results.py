"""Tests for queries with no exact SQL equivalent: samples, approximations and fitted models."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from millrace.plans.corpus import queries as corpus
from millrace.plans.flights import queries as flights
from millrace.plans.logs import queries as logs
from millrace.plans.logs.sql import LOG_MERGE
from millrace.plans.movies import queries as movies
from millrace.plans.movies.catalogue import find_similar_title_words
from millrace.plans.ratings import queries as ratings
from millrace.plans.sales import queries as sales
from millrace.plans.sales.preparation import FEATURES, TARGET
from millrace.plans.sales.sql import SALES_FEATURES
from millrace.plans.sql import integer_sql
from millrace.plans.vectors import queries as vectors
from millrace.plans.vectors.sql import LIBSVM_STANDARD_SCALE
from tests.brute_force import sigmoid
from tests.support import open_tables


def run_sql(data_dir, sql):
    with open_tables(data_dir) as conn:
        return conn.sql(sql).fetchall()


def tokenize(text):
    return re.findall("[^ \n\r]+", text)


def unit_vectors(rows):
    return {
        row.word: np.array(row.word_vector) / np.linalg.norm(row.word_vector)
        for row in rows
    }


def test_flight_sample_is_deterministic_subset(spark, training_dir):
    population = Counter(run_sql(training_dir, "FROM departure_delays"))
    sample, rerun = (
        Counter(map(tuple, flights.flight_sample(spark, training_dir).collect()))
        for _ in range(2)
    )
    expected = population.total() / 1000
    assert (
        sample == rerun
        and sample <= population
        and abs(sample.total() - expected) < 5 * math.sqrt(expected)
    )


def test_log_sample_returns_about_ten_percent_of_requests(spark, training_dir):
    population = run_sql(training_dir, LOG_MERGE)
    sample = list(map(tuple, logs.log_sample(spark, training_dir).collect()))
    expected = len(population) / 10
    assert set(sample) <= set(population) and abs(
        len(sample) - expected
    ) < 5 * math.sqrt(expected)


def test_rating_take_sample_returns_two_distinct_rows(spark, data_dir):
    sample = set(map(tuple, ratings.rating_take_sample(spark, data_dir).collect()))
    assert len(sample) == 2 and sample <= set(run_sql(data_dir, "FROM movie_ratings"))


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, empty_dir):
    estimates = flights.flight_distinct_estimates(spark, data_dir).collect()
    assert len(estimates) == 5
    for column, n_rows, n_distinct in estimates:
        values = run_sql(data_dir, f"SELECT {column} FROM departure_delays")
        assert n_rows == len(values) and n_distinct == pytest.approx(
            len(set(values)), rel=0.03
        )
    assert {
        tuple(row[1:])
        for row in flights.flight_distinct_estimates(spark, empty_dir).collect()
    } == {(0, 0)}


def test_approx_medians_are_within_rank_tolerance(spark, data_dir):
    delays_sql = f"SELECT origin, {integer_sql('delay')} AS d FROM departure_delays WHERE origin <> '' AND d NOTNULL"
    delays_by_origin = dict(
        run_sql(data_dir, f"SELECT origin, list(d) FROM ({delays_sql}) GROUP BY origin")
    )
    for origin, n, mean, median in flights.origin_delay_median_estimate(
        spark, data_dir
    ).collect():
        values = np.array(delays_by_origin.pop(origin))
        assert (n, mean) == (len(values), int(values.mean())) and median in values
        assert max((values < median).sum(), (values > median).sum()) <= 0.51 * n
    assert not delays_by_origin


def test_hashed_tf_idf_weights_are_consistent_with_slot_counts(
    spark, data_dir, empty_dir
):
    terms = {
        i: tokenize(text)
        for i, text in run_sql(
            data_dir, "SELECT doc_id, text FROM documents WHERE text NOTNULL"
        )
    }
    tf_idf_df = corpus.hashed_tf_idf(spark, data_dir)
    rows = tf_idf_df.collect()
    doc_freq = Counter(slot for row in rows for slot in row.slots)
    assert sorted(row.doc_id for row in rows) == sorted(terms) and max(doc_freq) < 2**20
    assert sum(len(row.slots) for row in rows) >= 0.99 * sum(
        len(set(doc_terms)) for doc_terms in terms.values()
    )
    for row in rows:
        assert row.n_terms == sum(row.slot_counts) == len(terms[row.doc_id])
        assert row.slots == sorted(set(row.slots)) and len(row.slots) <= len(
            set(terms[row.doc_id])
        )
        idf = np.log([(len(terms) + 1) / (doc_freq[slot] + 1) for slot in row.slots])
        np.testing.assert_allclose(row.weights, row.slot_counts * idf)
    empty_df = corpus.hashed_tf_idf(spark, empty_dir)
    assert empty_df.dtypes == tf_idf_df.dtypes and empty_df.isEmpty()


def test_similar_title_words_returns_cooccurring_words(table):
    rng = np.random.default_rng(0)
    topics = [[f"{topic}{n}" for n in range(8)] for topic in "abcdef"]
    titles = [
        (i, " ".join(rng.choice(topics[i % 6], 3, replace=False)) + " (1990)")
        for i in range(1500)
    ]
    similar_df = find_similar_title_words(
        table(titles, "movie_id bigint, title string"), "a0", k=7, seed=1
    )
    assert {row.word for row in similar_df.collect()} == set(topics[0][1:])


def test_identical_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    arrow_table = (
        spark.range(3000)
        .selectExpr("string(id) AS line", "'july' AS log_name")
        .toArrow()
    )
    for name, day in product(("web_logs", "departure_delays"), range(20)):
        (partition_dir := tmp_path / f"{name}.parquet" / f"day={day}").mkdir(
            parents=True
        )
        pq.write_table(arrow_table, partition_dir / "part-0.parquet")
    for query, min_distinct in ((flights.flight_sample, 30), (logs.log_sample, 2400)):
        assert (
            query(spark, str(tmp_path)).select("line").distinct().count() > min_distinct
        )


def test_compaction_preserves_lines_and_balances_files(spark, data_dir, empty_dir):
    rows = logs.log_file_compaction(spark, data_dir).collect()
    assert sorted((row.line,) for row in rows) == sorted(
        run_sql(data_dir, "SELECT line FROM web_logs")
    )
    rows_per_file = Counter(row.file_no for row in rows)
    assert (
        set(rows_per_file) == set(range(8))
        and max(rows_per_file.values()) - min(rows_per_file.values()) <= 8
    )
    assert logs.log_file_compaction(spark, empty_dir).isEmpty()


def test_similar_title_words_are_ranked(spark, training_dir, empty_dir):
    rows = sorted(
        movies.title_similar_words(spark, training_dir).collect(),
        key=lambda row: -row.similarity,
    )
    assert [row.place for row in rows] == list(range(1, 41))
    assert "Dead" not in {row.word for row in rows} and rows[0].similarity <= 1
    assert movies.title_similar_words(spark, empty_dir).isEmpty()


def test_sales_regression_matches_least_squares_fit(spark, data_dir):
    with open_tables(data_dir) as conn:
        features = conn.sql(f"{SALES_FEATURES} ORDER BY line_id").df()
    predictions = (
        sales.sales_regression(spark, data_dir).toArrow().sort_by("line_id").to_pandas()
    )
    is_train = features[TARGET].notna()
    assert (
        predictions["is_train"].equals(is_train)
        and np.isfinite(predictions["prediction"]).all()
    )
    x = features[list(FEATURES)].assign(intercept=1.0)[is_train].to_numpy()
    y = features[TARGET][is_train].to_numpy()
    # Without this scaling, a single extreme outlier would make NumPy treat all other columns as zero.
    x = x / np.maximum(np.abs(x).max(axis=0), 1)
    expected_mse = np.mean((x @ np.linalg.lstsq(x, y)[0] - y) ** 2)
    assert np.mean((predictions["prediction"][is_train] - y) ** 2) == pytest.approx(
        expected_mse, rel=1e-6
    )


def test_elastic_net_is_near_optimal_and_uses_best_f1_threshold(spark, training_dir):
    vector_sql = "SELECT list(centered_value ORDER BY feature_index) FROM ({}) GROUP BY line_id ORDER BY line_id"
    x = np.array(
        [
            [*vector, 1.0]
            for (vector,) in run_sql(
                training_dir, vector_sql.format(LIBSVM_STANDARD_SCALE)
            )
        ]
    )
    result = (
        vectors.elastic_net_logistic(spark, training_dir)
        .toArrow()
        .sort_by("line_id")
        .to_pandas()
    )
    y = result["label"].to_numpy()
    probability = result["probability"].to_numpy()

    def objective(w):
        return (
            np.logaddexp(0, -(2 * y - 1) * (x @ w)).mean()
            + 0.3 * (0.8 * np.abs(w[:-1]) + 0.1 * w[:-1] ** 2).sum()
        )

    w_opt = np.zeros(x.shape[1])
    for _ in range(2000):
        w_opt -= 0.5 * (sigmoid(x @ w_opt) - y) @ x / len(y)
        w_opt[:-1] = (w_opt[:-1] - np.clip(w_opt[:-1], -0.12, 0.12)) / 1.03
    assert objective(
        np.linalg.lstsq(x, np.log(probability / (1 - probability)))[0]
    ) < 1.01 * objective(w_opt)

    _, threshold = max(
        (2 * y[probability >= t].sum() / ((probability >= t).sum() + y.sum()), t)
        for t in probability
    )
    assert (
        set(result["threshold"]) == {threshold}
        and (result["prediction"] == (probability >= threshold)).all()
    )


def test_elastic_net_objective_decreases_from_baseline(spark, data_dir):
    iterations, objectives = zip(
        *sorted(vectors.elastic_net_objective_history(spark, data_dir).collect())
    )
    assert iterations == tuple(range(len(iterations))) and len(iterations) <= 11
    assert list(objectives) == sorted(objectives, reverse=True) and objectives[
        -1
    ] < objectives[0] <= math.log(2)


def test_multiclass_perceptron_meets_minimum_holdout_accuracy(spark, training_dir):
    result = vectors.multiclass_perceptron(spark, training_dir).toArrow().to_pandas()
    holdout = result[result["is_test"]]
    assert result["line_id"].is_unique and abs(
        len(holdout) - 0.4 * len(result)
    ) < 5 * math.sqrt(0.24 * len(result))
    assert (holdout["prediction"] == holdout["label"]).mean() >= 0.85
