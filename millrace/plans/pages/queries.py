"""Queries over the ``page_features`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.vectors import one_hot
from millrace.ml import metrics
from millrace.ml.descent import GradientDescentConfig
from millrace.ml.scaling import Scaler
from millrace.operators.encoding import DictionaryEncoder
from millrace.operators.materialize import (
    create_local_df,
    with_columns_no_pushdown,
    with_global_aggregates,
)
from millrace.plans.pages import experiments, exports, features
from millrace.plans.pages.classifiers import StandardizedModel, classify
from millrace.session import new_scratch_path
from millrace.sources.tables import load_table, repartition_small_scan


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "page_features"), "urlid")


def _load_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled pages that have a category score, used as a precomputed binary classification score."""
    labelled = load_table(spark, data_dir, "page_features").where(
        F.col("label").isin(0, 1)
    )
    return (
        with_columns_no_pushdown(labelled, score=features.parse_category_score())
        .select("urlid", "label", "score")
        .dropna()
    )


def _compute_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_table(
        metrics.score_counts(_load_category_scores(spark, data_dir))
    )


def page_feature_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with its 22 numeric features and a 0/1 label."""
    return features.build_feature_table(_load_pages(spark, data_dir))


def page_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, range, variance and non-zero count to show why scaling is needed."""
    return features.compute_feature_statistics(_load_pages(spark, data_dir))


def page_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hot category and numeric features, raw and standardized, one row per page and feature index."""
    encoded, category_scaler = features.encode_category(
        features.to_examples(_load_pages(spark, data_dir))
    )
    vector = F.concat(one_hot("flag", len(category_scaler.means), "double"), "features")
    exploded = encoded.select(
        "urlid", F.posexplode_outer(vector).alias("feature_index", "raw_value")
    )
    scaler = category_scaler + Scaler.fit(encoded, features.NUM_FEATURES)
    return exploded.withColumn(
        "scaled_value", scaler.scale_value(F.col("raw_value"), F.col("feature_index"))
    )


def category_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each page's category by descending frequency, starting at 0."""
    pages = load_table(spark, data_dir, "page_features").select(
        "urlid", features.category().alias("category")
    )
    encoded = DictionaryEncoder(pages, "category", by_frequency=True).encode(pages)
    return encoded.withColumn("category_index", F.col("category_index").cast("int"))


def page_logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page with the best of 20 logistic regression models and include the selected hyperparameters."""
    result = classify(_load_pages(spark, data_dir), "LR")
    return result.scored.withColumns(
        {name: F.lit(value) for name, value in result.chosen.items()}
    )


def page_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page with a decision tree."""
    return classify(_load_pages(spark, data_dir), "DT").scored


def page_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page with a random forest."""
    return classify(_load_pages(spark, data_dir), "RF").scored


def page_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page with gradient-boosted trees."""
    return classify(_load_pages(spark, data_dir), "GBT").scored


def page_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with its log odds from multinomial naive Bayes."""
    return classify(_load_pages(spark, data_dir), "NB").scored.withColumnRenamed(
        "score", "log_odds"
    )


def page_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with its margin and predicted class from a linear SVM."""
    return (
        classify(_load_pages(spark, data_dir), "SVM")
        .scored.withColumnRenamed("score", "margin")
        .drop("is_test")
    )


def page_logistic_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight of each standardized feature after ten iterations of gradient descent."""
    has_pages = not load_table(spark, data_dir, "page_features").isEmpty()
    weights = (
        StandardizedModel.fit(
            _load_pages(spark, data_dir), GradientDescentConfig()
        ).weights()
        if has_pages
        else {}
    )
    return create_local_df(spark, weights.items(), "feature string, weight double")


def page_prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export logistic regression predictions and true labels, then read back the lines of all three files."""
    pages = _load_pages(spark, data_dir)
    export_dir = new_scratch_path(spark, "predictions")
    exports.write_predictions(
        StandardizedModel.fit(pages, GradientDescentConfig()).score(pages), export_dir
    )
    return exports.read_predictions(spark, export_dir)


def page_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, an SVM, naive Bayes and a decision tree on the raw features."""
    return experiments.compare_classifiers(_load_pages(spark, data_dir))


def page_feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how feature scaling and one-hot category features affect classifier performance."""
    return experiments.compare_feature_sets(_load_pages(spark, data_dir))


def page_logistic_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how iteration count, step size and L2 penalty each affect logistic regression."""
    return experiments.sweep_descent(_load_pages(spark, data_dir))


def page_holdout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and test ROC AUC of logistic regression for five L2 penalties."""
    return experiments.sweep_penalty_with_holdout(_load_pages(spark, data_dir))


def page_tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how maximum depth and impurity measure affect a decision tree."""
    return experiments.sweep_tree_depth(_load_pages(spark, data_dir))


def page_bayes_smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how smoothing affects category-only naive Bayes."""
    return experiments.sweep_smoothing(load_table(spark, data_dir, "page_features"))


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, ROC AUC and PR AUC using the crawler's category score as the only predictor."""
    counts = metrics.score_counts(_load_category_scores(spark, data_dir))
    return metrics.ranking_metrics(counts, cutoff=0.5).withColumnRenamed(
        "n_rows", "n_pages"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the category score, with one point per distinct score."""
    return _compute_threshold_metrics(spark, data_dir).select(
        "threshold", "true_positives", "false_positives", "tpr", "fpr"
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at each category score threshold."""
    return _compute_threshold_metrics(spark, data_dir).select(
        "threshold", "precision", F.col("tpr").alias("recall"), "f1"
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scored page using the category score threshold that maximizes F1."""
    scored = _load_category_scores(spark, data_dir)
    best_threshold = metrics.best_f1(
        metrics.threshold_table(metrics.score_counts(scored))
    )
    prediction = (F.col("score") >= F.col("threshold")).cast("int").alias("prediction")
    return with_global_aggregates(scored, best_threshold).select(
        "urlid", "label", prediction, "threshold", "f1"
    )
