"""Tests for solvers, decision trees and evaluation metrics on small datasets."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator

from millrace.ml import metrics
from millrace.ml.blocks import packed
from millrace.ml.descent import GradientDescentConfig, fit_gradient_descent
from millrace.ml.elastic_net import ElasticNetConfig, fit_elastic_nets, best_model_index
from millrace.ml.linear import LinearModel, score_with_models
from millrace.ml.scaling import Scaler
from millrace.ml.trees import leaf_counts
from tests.support import assert_rows

SCHEMA = "label int, features array<double>"


@pytest.fixture
def scored(spark):
    """Return labels and scores, with a third of the rows tied on the same score."""
    label = "double(hash(id) % 3 = 0) AS label"
    score = "IF(id % 3 = 0, 0.5D, (id % 40 + 10 * label) / 50) AS score"
    return spark.range(600).selectExpr(label, score)


def test_auc_metrics_match_spark_evaluator(scored, tiny_pieces):
    actual = metrics.ranking_metrics(metrics.score_counts(scored), cutoff=0.5).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert actual["area_roc"] == pytest.approx(evaluator.evaluate(scored))
    assert actual["area_pr"] == pytest.approx(
        evaluator.setMetricName("areaUnderPR").evaluate(scored)
    )


def test_auc_metrics_are_null_for_single_class(table):
    single_class_df = table(
        [(1, 0.9), (1, 0.1), (None, 0.5), (0, None)], "y int, p double"
    )
    assert_rows(
        metrics.ranking_metrics(metrics.score_counts(single_class_df, "y", "p"), 0.5),
        [(2, 0.5, None, None)],
    )


def test_best_f1_breaks_ties_by_highest_threshold(table):
    scores_df = table(
        [(1, 4.0), (0, 3.0), (0, 2.0), (1, 1.0)], "label int, score double"
    )
    assert_rows(
        metrics.best_f1(metrics.threshold_table(metrics.score_counts(scores_df))),
        [(4.0, 2 / 3)],
    )


def test_regression_metrics_match_spark_evaluator(scored):
    evaluator = RegressionEvaluator(predictionCol="score")
    expected = [
        evaluator.setMetricName(name).evaluate(scored)
        for name in ("mse", "rmse", "r2", "var")
    ]
    assert_rows(
        metrics.regression_metrics(scored, "label", "score"), [(600, *expected)]
    )
    assert (
        metrics.regression_metrics(scored.where("label = 1"), "label", "score").first()[
            "r2"
        ]
        is None
    )


def test_two_level_block_aggregation_is_stable_after_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr("millrace.ml.blocks.MAX_FETCHED_SUMS", 2)
    monkeypatch.setattr("millrace.ml.blocks.MAX_TASK_BYTES", 48)
    train_df = spark.range(10, numPartitions=5).selectExpr(
        "int(id > 1) AS label", "array(double(id), 1D) AS features"
    )
    with packed(train_df, 2, Scaler.identity(2)) as blocks:
        initial_mean = blocks.mean(lambda signed_block: signed_block.sum(axis=0))
        spark.catalog.clearCache()
        assert (
            list(blocks.mean(lambda signed_block: signed_block.sum(axis=0)))
            == list(initial_mean)
            == [4.3, 0.6]
        )


@pytest.mark.parametrize("rows", [0, 1, 197])
def test_packed_fits_scaler_when_none_is_provided(spark, rows):
    features_expr = "array(0.1D, 1e9 + id % 7, id * 1e-12) AS features"
    train_df = spark.range(rows, numPartitions=4).selectExpr(
        "int(id % 2) AS label", features_expr
    )
    expected = Scaler.fit(train_df, 3)
    with packed(train_df, 3) as blocks:
        assert blocks.scaler.means == pytest.approx(expected.means, rel=1e-12, abs=0)
        assert blocks.scaler.deviations == pytest.approx(
            expected.deviations, rel=1e-6, abs=0
        )


def test_unknown_loss_raises_value_error():
    with pytest.raises(ValueError, match="squared"):
        GradientDescentConfig("squared")


def test_single_example_scoring_matches_batch_scoring(table):
    df = table([(1, [2.0, 1.0]), (0, [0.0, 3.0])], SCHEMA)
    good_model = LinearModel((1.0, -1.0), 0.5)
    bad_model = LinearModel((-1.0, 0.0))
    assert good_model.margin_of([2.0, 1.0]) == 1.5
    assert_rows(good_model.score(df).drop("features"), [(1, 1.5, 1), (0, -2.5, 0)])
    expected = [(1, 0, -2.0), (1, 1, 1.5), (0, 0, 0.0), (0, 1, -2.5)]
    assert_rows(
        score_with_models(df, [bad_model, good_model]).drop("features"), expected
    )
    assert best_model_index([bad_model, good_model, good_model], df) == 1


def test_elastic_net_handles_single_class_and_constant_feature(table):
    train_df = table([(1, [5.0, float(i)]) for i in range(4)], SCHEMA).coalesce(1)
    (model,) = fit_elastic_nets(train_df, 2, [ElasticNetConfig(0.1, True, 0.5)])
    assert model.weights[0] == 0 and 5 < model.margin_of([5.0, 0.0]) < np.inf


def test_scaling_factors_are_zero_for_single_vector(table):
    assert list(Scaler.fit(table([(1, [3.0, -1.0])], SCHEMA), 2).factors) == [0, 0]


@pytest.mark.parametrize("constant", [1.0, 0.1, 0.9])
@pytest.mark.parametrize("rows", [12, 196, 2811])
def test_constant_column_has_zero_variance_across_partitions(spark, constant, rows):
    df = spark.range(rows, numPartitions=4).selectExpr(
        "id", f"{constant}D AS y", "array(y, id) AS features"
    )
    assert Scaler.fit(df, 2).deviations[0] == 0
    assert metrics.regression_metrics(df, "y", "id").first()["r2"] is None


def test_elastic_net_warns_if_not_converged_within_max_passes(table):
    train_df = table([(int(i > 3), [i + i % 2 * 2.0]) for i in range(8)], SCHEMA)
    with pytest.warns(UserWarning, match="did not converge"):
        (model,) = fit_elastic_nets(
            train_df, 1, [ElasticNetConfig(0.01, True, 0.0)], max_passes=1
        )
    assert (
        not model.converged
        and fit_elastic_nets(train_df, 1, [ElasticNetConfig(0.01, True, 0.0)])[
            0
        ].converged
    )


def test_high_cardinality_one_hot_features_are_not_densified(spark):
    n_categories = 150_000
    train_df = spark.range(n_categories).selectExpr(
        "int(id % 2) AS label", "array(1D) AS features", "id AS flag"
    )
    (model,) = fit_gradient_descent(
        train_df,
        Scaler.identity(1),
        [GradientDescentConfig(iterations=2)],
        Scaler.of_flags([1] * n_categories),
    )
    assert (
        score_with_models(train_df, [model], n_categories)
        .where("(score > 0) != (label = 1)")
        .isEmpty()
    )


def test_leaf_counts_are_computed_for_each_max_depth(table):
    rows = (
        [(0, [0.0, 0.0])] * 8
        + [(0, [0.0, 1.0])] * 8
        + [(1, [1.0, 0.0])] * 5
        + [(0, [1.0, 1.0])] * 2
    )
    leaves_df = leaf_counts(table(rows, SCHEMA), ["gini"], [0, 1, 5]).drop(
        "impurity", "leaf"
    )
    assert_rows(
        leaves_df, [(0, 5, 18), (1, 0, 16), (1, 5, 2), (5, 0, 16), (5, 5, 0), (5, 0, 2)]
    )
