"""Fit decision trees of several depths and summarise them by their class counts per leaf."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.estimators import prepared, with_feature_vectors
from millrace.operators.materialize import create_local_df

MAX_BINS = 32


def leaf_counts(
    examples: DataFrame, impurities: Sequence[str], depths: Sequence[int], seed: int = 0
) -> DataFrame:
    """Fit a tree for each ``impurity`` and ``max_depth``, and count ``positives`` and ``negatives`` per ``leaf``.

    The trees are fitted concurrently on one cached copy of the examples and applied in a single pass.
    """
    spark = examples.sparkSession
    param_grid = [
        (impurity, depth)
        for depth in sorted(depths, reverse=True)
        for impurity in impurities
    ]
    with prepared(examples) as training_df, ThreadPoolExecutor(len(param_grid)) as pool:
        if training_df is None:
            schema = "impurity string, max_depth int, leaf bigint, positives bigint, negatives bigint"
            return create_local_df(spark, [], schema)

        def fit_tree(impurity: str, depth: int) -> DecisionTreeClassificationModel:
            estimator = DecisionTreeClassifier(
                maxDepth=depth, maxBins=MAX_BINS, impurity=impurity, seed=seed
            )
            estimator.setParams(
                leafCol=f"{impurity}_{depth}", rawPredictionCol="", probabilityCol=""
            )
            return estimator.fit(training_df)

        trees = list(
            pool.map(inheritable_thread_target(spark)(fit_tree), *zip(*param_grid))
        )
    leaves_df = with_feature_vectors(examples)
    for tree in trees:
        leaves_df = tree.transform(leaves_df).drop("prediction")
    stack_args = ", ".join(
        f"'{impurity}', {depth}, bigint({impurity}_{depth})"
        for impurity, depth in param_grid
    )
    return (
        leaves_df.selectExpr(
            "label",
            f"stack({len(param_grid)}, {stack_args}) AS (impurity, max_depth, leaf)",
        )
        .groupBy("impurity", "max_depth", "leaf")
        .agg(
            F.count_if(F.col("label") == 1).alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
        )
    )


def leaf_counts_to_score_counts(
    leaf_counts_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate leaf counts by score, where an example's score is the fraction of positive labels in its leaf."""
    positive_rate = F.col("positives") / (F.col("positives") + F.col("negatives"))
    return leaf_counts_df.groupBy(*by, positive_rate.alias("score")).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
