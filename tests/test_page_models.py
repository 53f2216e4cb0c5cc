"""Tests for the page models, checked against NumPy when deterministic and by holdout accuracy otherwise."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression

from millrace.ml.elastic_net import ElasticNetConfig, fit_elastic_nets
from millrace.ml.estimators import fit
from millrace.operators.sampling import uniform_draw
from millrace.plans.pages import queries, sql
from millrace.plans.pages.classifiers import DEFAULT_SEED, LOGISTIC_GRID
from millrace.plans.pages.features import NUMERIC_COLUMNS, to_examples
from millrace.sources.tables import load_table
from tests import brute_force
from tests.brute_force import gradient_descent, margins, quality, standardize
from tests.support import assert_rows, open_tables


@pytest.fixture(scope="module")
def pages(training_dir):
    """Return the page features and labels as NumPy arrays, ordered by ``urlid``."""
    with open_tables(training_dir) as conn:
        query = f"FROM ({sql.PAGE_FEATURE_CLEAN}) JOIN ({sql.CATEGORY_FREQUENCY_INDEX}) USING (urlid) ORDER BY urlid"
        pdf = conn.sql(query).df()
    x = np.ascontiguousarray(pdf[list(NUMERIC_COLUMNS)])
    one_hot = (
        pdf["category"].to_numpy()[:, None] == np.unique(pdf["category"])
    ).astype(float)
    return SimpleNamespace(
        x=x,
        y=pdf["label"].to_numpy(),
        flags=one_hot,
        full=standardize(np.hstack([one_hot, x])),
    )


def collect_in_page_order(predictions_df, pages, test_ratio):
    pdf = predictions_df.toArrow().sort_by("urlid").to_pandas()
    assert list(pdf["label"]) == list(pages.y)
    if test_ratio:
        assert abs(pdf["is_test"].mean() - test_ratio) < 5 * math.sqrt(
            test_ratio * (1 - test_ratio) / len(pdf)
        )
    return pdf


def assert_model_quality(pdf):
    assert (
        pdf["score"].between(0, 1).all()
        and (pdf["prediction"] == (pdf["score"] > 0.5)).all()
    )
    holdout = pdf[pdf["is_test"]]
    assert (holdout["prediction"] == holdout["label"]).mean() >= 0.62


def test_gradient_descent_weights(spark, training_dir, pages):
    expected = zip(
        NUMERIC_COLUMNS, gradient_descent(standardize(pages.x), pages.y).tolist()
    )
    assert_rows(queries.page_logistic_descent(spark, training_dir), expected)


def test_svm_margins(spark, training_dir, pages):
    pdf = collect_in_page_order(queries.page_linear_svm(spark, training_dir), pages, 0)
    scaled = standardize(pages.x)
    np.testing.assert_allclose(
        pdf["margin"],
        margins(scaled, gradient_descent(scaled, pages.y, l2=0.01, hinge=True)),
    )
    assert (pdf["prediction"] == pdf["label"]).mean() >= 0.7


def test_naive_bayes_log_odds(spark, training_dir, pages):
    pdf = collect_in_page_order(
        queries.page_naive_bayes(spark, training_dir), pages, 0.1
    )
    counts = np.maximum(pages.x[:, 1:], 0)
    is_train = ~pdf["is_test"]
    np.testing.assert_allclose(
        pdf["log_odds"],
        brute_force.bayes_log_odds(counts[is_train], pages.y[is_train], counts),
    )
    assert (pdf["prediction"] == (pdf["log_odds"] > 0)).all()


def test_decision_tree_scores_match_training_positive_rate_per_leaf(
    spark, training_dir, pages
):
    pdf = collect_in_page_order(
        queries.page_decision_tree(spark, training_dir), pages, 0.1
    )
    assert_model_quality(pdf)
    positive_rates = pdf[~pdf["is_test"]].groupby("score")["label"].mean()
    assert len(positive_rates) <= 32
    np.testing.assert_allclose(positive_rates.index, positive_rates)


@pytest.mark.parametrize(
    "query", [queries.page_random_forest, queries.page_boosted_trees]
)
def test_tree_ensembles_meet_minimum_holdout_accuracy(
    spark, training_dir, pages, query
):
    pdf = collect_in_page_order(query(spark, training_dir), pages, 0.1)
    assert_model_quality(pdf)
    assert pdf["score"].nunique() > 10 * 32


def get_split_random_values(spark, training_dir, seed):
    """Return the uniform random values that assign pages to splits for the given seed."""
    sorted_df = load_table(spark, training_dir, "page_features").orderBy("urlid")
    return np.array(sorted_df.select(uniform_draw(["urlid"], seed)).collect()).ravel()


def test_grid_search_selects_config_with_best_validation_accuracy(
    spark, table, training_dir, pages
):
    pdf = collect_in_page_order(
        queries.page_logistic_grid(spark, training_dir), pages, 0.2
    )
    assert_model_quality(pdf)
    (best_params,) = set(
        pdf[["reg_param", "fit_intercept", "elastic_net"]].itertuples(index=False)
    )

    x = pages.x[:, 1:]
    is_train_or_val = ~pdf["is_test"].to_numpy()
    is_val = is_train_or_val & (
        get_split_random_values(spark, training_dir, DEFAULT_SEED + 1) >= 0.8
    )
    is_train = is_train_or_val & ~is_val
    train_df = table(
        zip(pages.y[is_train].tolist(), x[is_train].tolist()),
        "label int, features array<double>",
    )
    models = fit_elastic_nets(train_df, x.shape[1], LOGISTIC_GRID)
    correct_counts = [
        ((x @ model.weights + model.intercept > 0) == pages.y)[is_val].sum()
        for model in models
    ]
    assert (
        ElasticNetConfig(*best_params) == LOGISTIC_GRID[np.argmax(correct_counts)]
        and len(set(LOGISTIC_GRID)) == 20
    )


def test_elastic_net_objective_matches_spark_ml_solver(table, pages):
    train_df = table(
        zip(pages.y.tolist(), pages.x.tolist()), "label int, features array<double>"
    ).coalesce(1)
    configs = [
        ElasticNetConfig(0.01, True, 0.5),
        ElasticNetConfig(0.1, False, 0.0),
        ElasticNetConfig(0.01, False, 1.0),
    ]

    def objective(config, weights, intercept):
        loss = np.logaddexp(
            0, -(2 * pages.y - 1) * (pages.x @ weights + intercept)
        ).mean()
        w_scaled = weights * pages.x.std(axis=0, ddof=1)
        penalty = (
            config.elastic_net * np.abs(w_scaled).sum()
            + (1 - config.elastic_net) / 2 * w_scaled @ w_scaled
        )
        return loss + config.reg_param * penalty

    for config, model in zip(
        configs, fit_elastic_nets(train_df, len(NUMERIC_COLUMNS), configs)
    ):
        estimator = LogisticRegression(
            regParam=config.reg_param,
            fitIntercept=config.fit_intercept,
            elasticNetParam=config.elastic_net,
        )
        spark_model = fit(estimator, train_df)
        actual = objective(config, np.array(model.weights), model.intercept)
        assert (
            -1e-3
            < actual
            - objective(
                config, spark_model.coefficients.toArray(), spark_model.intercept
            )
            < 1e-6
        )
        assert (model.intercept != 0) == config.fit_intercept


def test_classifier_comparison(spark, training_dir, pages):
    x, y = pages.x, pages.y
    results = {
        name: metrics
        for name, *metrics in queries.page_classifier_comparison(
            spark, training_dir
        ).collect()
    }
    scores = {
        "logistic": margins(x, gradient_descent(x, y)),
        "svm": margins(x, gradient_descent(x, y, l2=0.01, hinge=True)),
        "naive_bayes": brute_force.bayes_log_odds(
            np.maximum(x, 0), y, np.maximum(x, 0)
        ),
    }
    for name, score in scores.items():
        assert results[name] == pytest.approx([len(y), *quality(score, y)], abs=1e-6)
    assert results["tree"][0] == len(y) and results["tree"][1] > max(
        y.mean(), 1 - y.mean()
    )


def test_feature_set_comparison(spark, training_dir, pages):
    feature_sets = {
        "raw": pages.x,
        "scaled": standardize(pages.x),
        "scaled_category": pages.full,
    }
    scores = {
        name: margins(x, gradient_descent(x, pages.y))
        for name, x in feature_sets.items()
    }
    scores["category_only"] = brute_force.bayes_log_odds(
        pages.flags, pages.y, pages.flags
    )
    expected = [(name, *quality(score, pages.y)) for name, score in scores.items()]
    assert_rows(queries.page_feature_set_comparison(spark, training_dir), expected)


def test_gradient_descent_sweep(spark, training_dir, pages):
    sweep_params = [("iterations", n) for n in (1, 5, 10, 50)]
    sweep_params += [
        (name, value) for name in ("step", "l2") for value in (0.001, 0.01, 0.1, 1, 10)
    ]

    def compute_auc(**params):
        return brute_force.area_roc(
            margins(pages.full, gradient_descent(pages.full, pages.y, **params)),
            pages.y,
        )

    expected = [
        (name, float(value), compute_auc(**{name: value}))
        for name, value in sweep_params
    ]
    assert_rows(queries.page_logistic_sweep(spark, training_dir), expected)


def test_holdout_sweep(spark, training_dir, pages):
    is_test = get_split_random_values(spark, training_dir, 123) < 0.4
    assert abs(is_test.mean() - 0.4) < 5 * math.sqrt(0.24 / len(is_test))
    expected = []
    for l2 in (0.0, 0.001, 0.0025, 0.005, 0.01):
        scores = margins(
            pages.full, gradient_descent(pages.full[~is_test], pages.y[~is_test], l2=l2)
        )
        aucs = [
            brute_force.area_roc(scores[mask], pages.y[mask])
            for mask in (~is_test, is_test)
        ]
        expected.append(
            (l2, len(is_test), int((~is_test).sum()), int(is_test.sum()), *aucs)
        )
    assert_rows(queries.page_holdout_sweep(spark, training_dir), expected)


def test_export_contains_predictions_and_labels_in_page_order(
    spark, training_dir, pages
):
    scaled = standardize(pages.x)
    predictions, labels = [
        [f"{value:.1f}" for value in values.tolist()]
        for values in (scaled @ gradient_descent(scaled, pages.y) > 0, pages.y)
    ]
    pairs = ["prediction,label", *map(",".join, zip(predictions, labels))]
    files = {"predictions": predictions, "labels": labels, "pairs": pairs}
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows(queries.page_prediction_export(spark, training_dir), expected)


def test_tree_depth_sweep(spark, training_dir, pages):
    rows = sorted(queries.page_tree_depth_sweep(spark, training_dir).collect())
    for impurity in ("entropy", "gini"):
        aucs = {row.max_depth: row.area_roc for row in rows if row.impurity == impurity}
        assert list(aucs) == [1, 2, 3, 4, 5, 10, 20]
        assert (
            list(aucs.values()) == sorted(aucs.values())
            and aucs[1] >= 0.5
            and aucs[5] >= 0.75
        )
    assert all(
        row.n_pages == len(pages.y) and 2 <= row.n_leaves <= 2**row.max_depth
        for row in rows
    )
    train_df = to_examples(load_table(spark, training_dir, "page_features"))
    for row in rows:
        if row.impurity == "gini" and row.max_depth in (3, 5):
            assert (
                2 * row.n_leaves - 1
                == fit(
                    DecisionTreeClassifier(maxDepth=row.max_depth), train_df
                ).numNodes
            )


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (queries.page_logistic_descent, 0),
        (queries.page_logistic_grid, 0),
        (queries.page_prediction_export, 1),
        (queries.page_boosted_trees, 0),
        (queries.page_classifier_comparison, 4),
        (queries.page_feature_set_comparison, 4),
        (queries.page_tree_depth_sweep, 14),
    ],
)
def test_page_queries_handle_empty_input(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
