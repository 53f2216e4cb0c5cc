"""Linear binary classifiers, independent of the training algorithm."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import array_literal
from millrace.functions.vectors import dot
from millrace.ml.scaling import Scaler


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier that predicts 1 when the margin, ``dot(weights, features) + intercept``, is positive.

    ``converged`` is false if the optimiser reached its pass limit before converging.
    """

    weights: tuple[float, ...]
    intercept: float = 0.0
    converged: bool = True

    @classmethod
    def from_scaled(
        cls, weights: np.ndarray, scaler: Scaler, intercept: float = 0.0
    ) -> "LinearModel":
        """Convert weights fitted on scaled features to an equivalent model that scores raw features directly."""
        raw_weights = weights * scaler.factors
        return cls(
            tuple(raw_weights.tolist()), float(intercept - raw_weights @ scaler.means)
        )

    def scaled_weights(self, scaler: Scaler) -> list[float]:
        """Return the standardised weights, which are comparable across features."""
        return [
            weight * stddev
            for weight, stddev in zip(self.weights, scaler.deviations, strict=True)
        ]

    def margin_of(self, features: Sequence[float]) -> float:
        """Compute the margin for a single feature vector."""
        return (
            sum(x * w for x, w in zip(features, self.weights, strict=True))
            + self.intercept
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the margin as ``score`` and the predicted class as ``prediction``."""
        scored = examples.withColumn(
            "score",
            dot("features", array_literal(self.weights, "double")) + self.intercept,
        )
        return scored.withColumn("prediction", (F.col("score") > 0).cast("int"))

    def score_as_probability(self, examples: DataFrame) -> DataFrame:
        """Add the probability of label 1 as ``score``, and the ``prediction``. Assumes the margin is a log odds."""
        scored = self.score(examples).withColumn(
            "score", 1 / (1 + F.exp(-F.col("score")))
        )
        return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def score_with_models(
    examples: DataFrame, models: Sequence[LinearModel], n_one_hot: int = 0
) -> DataFrame:
    """Return one row per example and model, with the model's index in ``model`` and its margin in ``score``.

    The first ``n_one_hot`` weights belong to one-hot features, whose active index is given by the ``flag`` column.
    """
    weights = np.array([m.weights for m in models])
    intercepts = np.array([m.intercept for m in models])
    offsets = intercepts + (
        weights[:, :n_one_hot].T if n_one_hot else np.zeros((1, len(models)))
    )

    @F.arrow_udf("array<double>")
    def compute_margins(features: pa.Array, one_hot_indices: pa.Array) -> pa.Array:
        feature_matrix = (
            features.flatten()
            .to_numpy()
            .reshape(len(features), weights.shape[1] - n_one_hot)
        )
        # Avoid matrix multiplication: it may sum identical rows in different orders, so their scores would not tie.
        dot_products = np.column_stack(
            [(feature_matrix * w).sum(axis=1) for w in weights[:, n_one_hot:]]
        )
        scores = dot_products + offsets[one_hot_indices.to_numpy()]
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(weights)).cast(
            pa.list_(pa.float64())
        )

    one_hot_index = F.col("flag") if n_one_hot else F.lit(0)
    return examples.select(
        "*",
        F.posexplode_outer(compute_margins("features", one_hot_index)).alias(
            "model", "score"
        ),
    )
