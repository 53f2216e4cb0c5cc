"""Fit a grid of elastic-net logistic regression models in a few shared passes over the data.

``pyspark.ml`` fits each model separately, in up to 100 passes over the examples. Here a single pass
computes the loss, gradient and Hessian of every model, and each then takes a proximal Newton step
(Friedman, Hastie and Tibshirani, 2010). The Hessian grows quadratically with the number of features,
so this is best suited to low-dimensional data.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.blocks import ExampleBlocks, packed
from millrace.ml.linear import LinearModel, score_with_models
from millrace.ml.scaling import Scaler

# Maximum number of coordinate descent sweeps per Newton step. The next pass continues from the result.
MAX_SWEEPS = 2000

# Fitting stops when no model's next step is expected to reduce its objective by more than this.
TOLERANCE = 1e-7


@dataclass(frozen=True)
class ElasticNetConfig:
    """Hyperparameters for one model, with the same objective as ``pyspark.ml``'s ``LogisticRegression``.

    The objective is the mean log loss plus ``reg_param * (elastic_net * sum(|w|) + (1 - elastic_net) / 2 * sum(w^2))``,
    where ``w`` are the weights of unit-variance features.
    """

    reg_param: float
    fit_intercept: bool
    elastic_net: float


def fit_elastic_nets(
    examples: DataFrame,
    n_features: int,
    configs: Sequence[ElasticNetConfig],
    max_passes: int = 100,
) -> list[LinearModel]:
    """Fit one model per config. Each model's margin is the log odds of label 1.

    Models that do not converge within ``max_passes`` trigger a warning and have ``converged=False``.
    """
    scaler = Scaler((0.0,) * n_features, Scaler.fit(examples, n_features).deviations)
    # Model the intercept as the unpenalised weight of an extra feature that is always 1.
    augmented_df = examples.withColumn("features", F.array_append("features", 1.0))
    penalty_mask = np.append(np.ones(n_features), 0.0)
    l1 = np.outer([c.reg_param * c.elastic_net for c in configs], penalty_mask)
    l2 = np.outer([c.reg_param * (1 - c.elastic_net) for c in configs], penalty_mask)
    trainable = np.array([[*(scaler.factors > 0), c.fit_intercept] for c in configs])
    with packed(augmented_df, n_features + 1, scaler + Scaler.identity(1)) as blocks:
        weights, converged = _minimise(blocks, l1, l2, trainable, max_passes)
    if not converged.all():
        warnings.warn(
            f"{(~converged).sum()} elastic nets did not converge in {max_passes} passes",
            stacklevel=2,
        )
    models = [
        LinearModel.from_scaled(row[:-1], scaler, intercept=row[-1]) for row in weights
    ]
    return [
        replace(model, converged=has_converged)
        for model, has_converged in zip(models, converged.tolist())
    ]


def best_model_index(models: Sequence[LinearModel], examples: DataFrame) -> int:
    """Return the index of the most accurate model, breaking ties by lowest index."""
    is_correct = (F.col("score") > 0) == (F.col("label") == 1)
    correct_counts = dict(
        score_with_models(examples, models)
        .groupBy("model")
        .agg(F.count_if(is_correct))
        .collect()
    )
    return max(range(len(models)), key=lambda index: correct_counts.get(index, 0))


def _minimise(
    blocks: ExampleBlocks,
    l1: np.ndarray,
    l2: np.ndarray,
    trainable: np.ndarray,
    max_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run proximal Newton iterations and return each model's weights and convergence flag.

    A step that increases the objective is halved in the next pass.
    """
    best_weights = np.zeros(trainable.shape)
    trial_weights = np.zeros(trainable.shape)
    best_objective = np.full(len(trainable), np.inf)
    converged = np.zeros(len(trainable), bool)
    for _ in range(max_passes):
        loss, gradient, hessian = _loss_expansion(blocks, trial_weights)
        objective = loss + (
            l1 * np.abs(trial_weights) + l2 / 2 * trial_weights**2
        ).sum(axis=1)
        improved = objective <= best_objective + TOLERANCE
        best_weights[improved], best_objective[improved] = (
            trial_weights[improved],
            objective[improved],
        )
        hessian = hessian + l2[:, :, None] * np.eye(trainable.shape[1])
        step = _newton_step(
            trial_weights, gradient + l2 * trial_weights, hessian, l1, trainable
        )
        trial_weights = np.where(
            improved[:, None], trial_weights + step, (best_weights + trial_weights) / 2
        )
        converged = improved & (
            np.einsum("ci,cij,cj->c", step, hessian, step) < TOLERANCE
        )
        if converged.all():
            return trial_weights, converged
    return best_weights, converged


def _loss_expansion(
    blocks: ExampleBlocks, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian for each row of ``weights``."""

    def aggregate_block(signed_features: np.ndarray) -> np.ndarray:
        margins = weights @ signed_features.T
        error_probs = (1 - np.tanh(margins / 2)) / 2
        hessians = [
            ((signed_features.T * var) @ signed_features).ravel()
            for var in error_probs * (1 - error_probs)
        ]
        return np.column_stack(
            [
                np.logaddexp(0, -margins).sum(axis=1),
                -error_probs @ signed_features,
                hessians,
            ]
        )

    n_models, n_features = weights.shape
    means = blocks.mean(aggregate_block)
    return (
        means[:, 0],
        means[:, 1 : n_features + 1],
        means[:, n_features + 1 :].reshape(n_models, n_features, n_features),
    )


def _newton_step(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1: np.ndarray,
    trainable: np.ndarray,
) -> np.ndarray:
    """Find the step that minimises each model's L1-penalised quadratic approximation, using coordinate descent."""
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    diagonal = np.maximum(np.diagonal(hessian, axis1=1, axis2=2), TOLERANCE)
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for j in range(weights.shape[1]):
            rho = diagonal[:, j] * weights[:, j] - current_gradient[:, j]
            updated = (
                trainable[:, j]
                * (rho - np.clip(rho, -l1[:, j], l1[:, j]))
                / diagonal[:, j]
            )
            current_gradient += hessian[:, j] * (updated - weights[:, j])[:, None]
            weights[:, j] = updated
        # A tolerance relative to the step size is sufficient: the next pass corrects the remaining error.
        if (
            np.abs(weights - previous_weights).max()
            <= 1e-3 * np.abs(weights - initial_weights).max()
        ):
            break
    return weights - initial_weights
