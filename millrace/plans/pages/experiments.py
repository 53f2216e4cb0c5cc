"""Experiments comparing models, feature sets and hyperparameters for page classification.

The models in an experiment share training passes over the data and are evaluated in one additional pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.bayes import (
    category_score_counts,
    fit_one_hot_naive_bayes,
    fit_naive_bayes,
    clip_negative_features,
)
from millrace.ml.descent import GradientDescentConfig, fit_gradient_descent
from millrace.ml.linear import LinearModel, score_with_models
from millrace.ml.metrics import ranking_metrics, score_counts
from millrace.ml.scaling import Scaler
from millrace.ml.trees import leaf_counts, leaf_counts_to_score_counts
from millrace.operators.materialize import cached, checkpoint, create_local_df
from millrace.operators.sampling import is_sampled
from millrace.operators.sets import union_by_name
from millrace.plans.pages.features import NUM_FEATURES, to_examples, encode_category

# Hyperparameter values for the sweeps.
LOG_SCALE_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)
GRADIENT_DESCENT_SWEEPS = {
    "iterations": (1, 5, 10, 50),
    "step": LOG_SCALE_VALUES,
    "l2": LOG_SCALE_VALUES,
}
HOLDOUT_PENALTIES = (0.0, 0.001, 0.0025, 0.005, 0.01)
TREE_DEPTHS = (1, 2, 3, 4, 5, 10, 20)
IMPURITIES = ("entropy", "gini")


def _join_model_descriptions(
    metrics_df: DataFrame, descriptions: Sequence[Sequence], schema: str
) -> DataFrame:
    """Left join model descriptions to their metrics, so models without metrics still have a row."""
    rows = [
        (model_index, *description)
        for model_index, description in enumerate(descriptions)
    ]
    return create_local_df(metrics_df.sparkSession, rows, f"model int, {schema}").join(
        metrics_df, "model", "left"
    )


def compare_classifiers(pages: DataFrame) -> DataFrame:
    """Compute accuracy, ROC AUC and PR AUC for four classifiers trained on unscaled features."""
    with cached(to_examples(pages)) as examples:
        linear_models = fit_gradient_descent(
            examples,
            Scaler.identity(NUM_FEATURES),
            [
                GradientDescentConfig("logistic"),
                GradientDescentConfig("hinge", l2=0.01),
            ],
        )
        clipped = clip_negative_features(examples)
        tree_counts = leaf_counts_to_score_counts(
            leaf_counts(examples, ["entropy"], [5]), by=[]
        )
        counts = union_by_name(
            score_counts(score_with_models(examples, linear_models), by=["model"]),
            score_counts(
                fit_naive_bayes(clipped, NUM_FEATURES).score(clipped)
            ).withColumn("model", F.lit(2)),
            tree_counts.withColumns({"score": F.col("score") - 0.5, "model": F.lit(3)}),
        )
        metrics_df = ranking_metrics(counts, cutoff=0, by=["model"])
    names = [("logistic",), ("svm",), ("naive_bayes",), ("tree",)]
    return _join_model_descriptions(metrics_df, names, "model_name string").select(
        "model_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_pages"),
        "accuracy",
        "area_roc",
        "area_pr",
    )


def compare_feature_sets(pages: DataFrame) -> DataFrame:
    """Compute accuracy, ROC AUC and PR AUC for raw, scaled, scaled plus category, and category-only features."""
    with cached(to_examples(pages)) as examples:
        encoded, category_scaler = encode_category(examples)
        # Each model uses a slice of one shared vector: scaled one-hot categories, scaled features, raw features.
        num_categories = len(category_scaler.means)
        combined = encoded.withColumn("features", F.concat("features", "features"))
        scaler = Scaler.fit(examples, NUM_FEATURES) + Scaler.identity(NUM_FEATURES)
        feature_sets = {
            "raw": range(
                num_categories + NUM_FEATURES, num_categories + 2 * NUM_FEATURES
            ),
            "scaled": range(num_categories, num_categories + NUM_FEATURES),
            "scaled_category": range(num_categories + NUM_FEATURES),
        }
        models = fit_gradient_descent(
            combined,
            scaler,
            [
                GradientDescentConfig(positions=indices)
                for indices in feature_sets.values()
            ],
            category_scaler,
        )
        bayes_model = fit_one_hot_naive_bayes(encoded, num_categories)
        models.append(
            LinearModel(
                bayes_model.weights + (0.0,) * (2 * NUM_FEATURES), bayes_model.intercept
            )
        )
        counts = score_counts(
            score_with_models(combined, models, num_categories), by=["model"]
        )
        metrics_df = ranking_metrics(counts, cutoff=0, by=["model"])
    names = [(name,) for name in (*feature_sets, "category_only")]
    return _join_model_descriptions(metrics_df, names, "feature_set string").drop(
        "model", "n_rows"
    )


def sweep_descent(pages: DataFrame) -> DataFrame:
    """Compute logistic regression ROC AUC, varying one hyperparameter at a time from its default."""
    variants = [
        (name, value)
        for name, values in GRADIENT_DESCENT_SWEEPS.items()
        for value in values
    ]
    with cached(to_examples(pages)) as raw_examples:
        examples, category_scaler = encode_category(raw_examples)
        configs = [GradientDescentConfig(**{name: value}) for name, value in variants]
        models = fit_gradient_descent(
            examples, Scaler.fit(raw_examples, NUM_FEATURES), configs, category_scaler
        )
        counts = score_counts(
            score_with_models(examples, models, len(category_scaler.means)),
            by=["model"],
        )
        metrics_df = ranking_metrics(counts, cutoff=0, by=["model"])
    results = _join_model_descriptions(
        metrics_df, variants, "param_name string, param_value double"
    )
    return results.select("param_name", "param_value", "area_roc")


def sweep_penalty_with_holdout(
    pages: DataFrame, test_fraction: float = 0.4, seed: int = 123
) -> DataFrame:
    """The ROC area on training and on held-out pages for each L2 penalty. A gap between them shows overfitting."""
    with cached(to_examples(pages)) as raw_examples:
        encoded, category_scaler = encode_category(raw_examples)
        examples = encoded.withColumn(
            "is_test", is_sampled(["urlid"], test_fraction, seed)
        )
        configs = [GradientDescentConfig(l2=l2) for l2 in HOLDOUT_PENALTIES]
        models = fit_gradient_descent(
            examples.where(~F.col("is_test")),
            Scaler.fit(raw_examples, NUM_FEATURES),
            configs,
            category_scaler,
        )
        group_cols = ["model", "is_test"]
        counts = score_counts(
            score_with_models(examples, models, len(category_scaler.means)),
            by=group_cols,
        )
        split_metrics = ranking_metrics(counts, cutoff=0, by=group_cols)
    is_test = F.col("is_test")
    n_rows = F.col("n_rows")
    area_roc = F.col("area_roc")
    metrics_df = split_metrics.groupBy("model").agg(
        F.sum(n_rows).alias("n_pages"),
        F.sum(F.when(~is_test, n_rows)).alias("n_train"),
        F.sum(F.when(is_test, n_rows)).alias("n_test"),
        F.max(F.when(~is_test, area_roc)).alias("roc_train"),
        F.max(F.when(is_test, area_roc)).alias("roc_test"),
    )
    results = _join_model_descriptions(
        metrics_df, [(l2,) for l2 in HOLDOUT_PENALTIES], "l2 double"
    )
    return results.drop("model").fillna(0, ["n_pages", "n_train", "n_test"])


def sweep_tree_depth(pages: DataFrame) -> DataFrame:
    """Compute the leaf count and ROC AUC of a decision tree for each impurity measure and maximum depth."""
    spark = pages.sparkSession
    with cached(to_examples(pages)) as examples:
        leaves = checkpoint(leaf_counts(examples, IMPURITIES, TREE_DEPTHS))
    group_cols = ["impurity", "max_depth"]
    param_grid = [(impurity, depth) for impurity in IMPURITIES for depth in TREE_DEPTHS]
    return (
        create_local_df(spark, param_grid, "impurity string, max_depth int")
        .join(
            ranking_metrics(
                leaf_counts_to_score_counts(leaves, group_cols),
                cutoff=0.5,
                by=group_cols,
            ),
            group_cols,
            "left",
        )
        .join(
            leaves.groupBy(*group_cols).agg(F.count("*").alias("n_leaves")),
            group_cols,
            "left",
        )
        .select(*group_cols, F.col("n_rows").alias("n_pages"), "n_leaves", "area_roc")
        .fillna({"n_pages": 0, "n_leaves": 1})
    )


def sweep_smoothing(pages: DataFrame) -> DataFrame:
    """Compute the ROC AUC of category-only naive Bayes for each smoothing value."""
    counts = category_score_counts(to_examples(pages), "category", LOG_SCALE_VALUES)
    metrics_df = ranking_metrics(counts, cutoff=1, by=["model"])
    return _join_model_descriptions(
        metrics_df, [(s,) for s in LOG_SCALE_VALUES], "smoothing double"
    ).select("smoothing", "area_roc")
