"""Classifiers for labelled sparse vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml import metrics
from millrace.ml.estimators import fit, predict, predict_probability
from millrace.operators.materialize import cached, checkpoint, with_global_aggregates
from millrace.operators.sampling import is_sampled
from millrace.sources.libsvm import with_dense_features


@dataclass(frozen=True)
class LogisticSummary:
    """Logistic regression training summary with the objective history and each training vector's ``score``."""

    objective_history: list[float]
    scored: DataFrame

    def thresholds(self) -> DataFrame:
        """Return the training ROC curve and the F1 score at each threshold."""
        return metrics.threshold_table(metrics.score_counts(self.scored))

    def area_roc(self) -> float | None:
        """Return the area under the training ROC curve."""
        return metrics.ranking_metrics(
            metrics.score_counts(self.scored), cutoff=0.5
        ).first()["area_roc"]

    def at_best_threshold(self) -> DataFrame:
        """Return each vector's ``probability`` and its ``prediction`` at the ``threshold`` that maximizes F1."""
        return with_global_aggregates(
            self.scored, metrics.best_f1(self.thresholds())
        ).select(
            "line_id",
            "label",
            F.col("score").alias("probability"),
            "threshold",
            (F.col("score") >= F.col("threshold")).cast("int").alias("prediction"),
        )


def fit_elastic_net(
    vectors: DataFrame,
    num_features: int,
    max_iter: int = 10,
    reg_param: float = 0.3,
    l1_ratio: float = 0.8,
) -> LogisticSummary:
    """Fit a logistic regression with a mixed L1 and L2 penalty on the weights of unit-variance features."""
    estimator = LogisticRegression(
        maxIter=max_iter, regParam=reg_param, elasticNetParam=l1_ratio
    )
    with cached(
        with_dense_features(
            vectors.select("line_id", "label", "indices", "values"), num_features
        )
    ) as train_df:
        model = fit(estimator, train_df)
        scored_df = checkpoint(
            predict_probability(model, train_df).select("line_id", "label", "score")
        )
    return LogisticSummary(model.summary.objectiveHistory if model else [], scored_df)


def predict_with_perceptron(
    vectors: DataFrame,
    layers: Sequence[int],
    max_iter: int = 100,
    test_fraction: float = 0.4,
    seed: int = 1234,
) -> DataFrame:
    """Fit a multilayer perceptron on the training split and predict classes for both training and test vectors."""
    df = with_dense_features(vectors, layers[0]).withColumn(
        "is_test", is_sampled(["line_id"], test_fraction, seed)
    )
    estimator = MultilayerPerceptronClassifier(
        layers=list(layers), maxIter=max_iter, blockSize=128, seed=seed
    )
    predictions = predict(fit(estimator, df.where(~F.col("is_test"))), df)
    return predictions.select(
        "line_id", "label", "is_test", F.col("prediction").cast("int")
    )
