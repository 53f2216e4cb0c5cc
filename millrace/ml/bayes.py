"""Binary multinomial naive Bayes. The log odds are linear, so the model is fitted with a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import array_literal
from millrace.functions.numeric import clamp
from millrace.ml.linear import LinearModel


def clip_negative_features(examples: DataFrame) -> DataFrame:
    """Clip negative features to 0, because the model treats features as counts."""
    return examples.withColumn(
        "features", F.transform("features", lambda value: clamp(value, low=0.0))
    )


def fit_naive_bayes(
    examples: DataFrame, n_features: int, smoothing: float = 1.0
) -> LinearModel:
    """Fit a model whose margin is the log odds of label 1. ``smoothing`` is added to all sums and class counts."""
    exploded_df = examples.select(
        "label", F.posexplode(F.array_append("features", 1.0))
    )
    return _fit_from_sums(exploded_df, n_features, smoothing)


def fit_one_hot_naive_bayes(
    examples: DataFrame, n_categories: int, smoothing: float = 1.0
) -> LinearModel:
    """Fit naive Bayes on one-hot features only. The ``flag`` column holds the index of the active feature."""
    exploded_df = examples.select(
        "label",
        F.explode(F.array("flag", F.lit(n_categories))).alias("pos"),
        F.lit(1.0).alias("col"),
    )
    return _fit_from_sums(exploded_df, n_categories, smoothing)


def _fit_from_sums(
    exploded_df: DataFrame, n_features: int, smoothing: float
) -> LinearModel:
    sums = np.full((2, n_features + 1), float(smoothing))
    for label, position, total in (
        exploded_df.groupBy("label", "pos").sum("col").collect()
    ):
        sums[label, position] += total
    feature_sums = sums[:, :-1]
    class_counts = sums[:, -1]
    log_probs = np.log(feature_sums / feature_sums.sum(axis=1, keepdims=True))
    return LinearModel(
        tuple((log_probs[1] - log_probs[0]).tolist()),
        float(np.log(class_counts[1] / class_counts[0])),
    )


def category_score_counts(
    examples: DataFrame, category_col: str, smoothings: Sequence[float]
) -> DataFrame:
    """Count labels per ``model`` and ``score`` for classifiers on one categorical column, one per smoothing value.

    Such a model ranks a category by the ratio of its smoothed label counts, so the counts are sufficient.
    """
    counts_df = examples.groupBy(category_col).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    per_model_df = counts_df.select(
        "*",
        F.posexplode(array_literal(smoothings, "double")).alias("model", "smoothing"),
    )
    score = (F.col("positives") + F.col("smoothing")) / (
        F.col("negatives") + F.col("smoothing")
    )
    return per_model_df.groupBy("model", score.alias("score")).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
