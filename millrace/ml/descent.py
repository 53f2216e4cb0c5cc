"""Fit linear classifiers by full-batch gradient descent with a configurable step size.

``pyspark.ml`` picks its own step sizes, so it cannot show how step size and iterations affect a model. Here each
iteration is one pass over the examples, shared by all models in a hyperparameter sweep.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.blocks import ExampleBlocks, packed
from millrace.ml.linear import LinearModel
from millrace.ml.scaling import Scaler

LOSSES = ("logistic", "hinge")


@dataclass(frozen=True)
class GradientDescentConfig:
    """Hyperparameters for one model. Weights are initialized to 0, and no intercept is fitted.

    Iteration ``t`` subtracts ``step / sqrt(t)`` times the gradient of the objective: the mean loss plus ``l2 / 2``
    times the squared weights. If ``positions`` is set, the weights of all other features are fixed at 0.
    """

    loss: str = "logistic"
    iterations: int = 10
    step: float = 1.0
    l2: float = 0.0
    positions: range | None = None

    def __post_init__(self):
        if self.loss not in LOSSES:
            raise ValueError(f"The loss must be one of {LOSSES}, not {self.loss!r}")


def fit_gradient_descent(
    examples: DataFrame,
    scaler: Scaler,
    configs: Sequence[GradientDescentConfig],
    one_hot_scaler: Scaler = Scaler.identity(0),
) -> list[LinearModel]:
    """Fit one model per entry of ``configs`` to the scaled examples. The returned models take unscaled features.

    ``one_hot_scaler`` optionally scales one-hot features that precede the dense ones. They are never materialized:
    the ``flag`` column holds the active index, so the cost per example does not depend on the number of categories.
    """
    if one_hot_scaler.means:
        examples = examples.withColumn(
            "features", F.concat("features", F.array(F.lit(1.0), "flag"))
        )
    block_scaler = scaler + Scaler.identity(2 if one_hot_scaler.means else 0)
    with packed(examples, len(block_scaler.means), block_scaler) as blocks:
        return _run_gradient_descent(blocks, scaler, configs, one_hot_scaler)


def fit_standardized(
    examples: DataFrame, n_features: int, config: GradientDescentConfig
) -> tuple[LinearModel, Scaler]:
    """Standardize the examples and fit one model to them. The examples are computed and cached once."""
    with packed(examples, n_features) as blocks:
        (model,) = _run_gradient_descent(
            blocks, blocks.scaler, [config], Scaler.identity(0)
        )
    return model, blocks.scaler


def _run_gradient_descent(
    blocks: ExampleBlocks,
    scaler: Scaler,
    configs: Sequence[GradientDescentConfig],
    one_hot_scaler: Scaler,
) -> list[LinearModel]:
    combined_scaler = one_hot_scaler + scaler
    n_features = len(combined_scaler.means)
    weights = np.zeros((len(configs), n_features))
    is_trainable = np.array(
        [
            [
                config.positions is None or i in config.positions
                for i in range(n_features)
            ]
            for config in configs
        ]
    )
    is_hinge = np.array([config.loss == "hinge" for config in configs])
    for t in range(1, max(config.iterations for config in configs) + 1):
        active_indices = [
            i for i, config in enumerate(configs) if t <= config.iterations
        ]
        for i, gradient in zip(
            active_indices,
            _loss_gradients(
                blocks,
                weights[active_indices],
                is_hinge[active_indices],
                one_hot_scaler,
            ),
        ):
            weights[i] -= (
                configs[i].step
                / math.sqrt(t)
                * (gradient + configs[i].l2 * weights[i])
                * is_trainable[i]
            )
    return [LinearModel.from_scaled(row, combined_scaler) for row in weights]


def _loss_gradients(
    blocks: ExampleBlocks,
    weights: np.ndarray,
    is_hinge: np.ndarray,
    one_hot_scaler: Scaler,
) -> np.ndarray:
    """Return the gradient of the mean loss for each row of ``weights``."""
    means = np.array(one_hot_scaler.means)
    factors = one_hot_scaler.factors
    one_hot_weights = weights[:, : len(means)] * factors
    dense_weights = weights[:, len(means) :]

    def compute_loss_derivatives(margins: np.ndarray) -> np.ndarray:
        return -np.where(is_hinge[:, None], margins < 1, (1 - np.tanh(margins / 2)) / 2)

    def sum_gradients(signed_features: np.ndarray) -> np.ndarray:
        return compute_loss_derivatives(weights @ signed_features.T) @ signed_features

    def sum_gradients_with_one_hot(rows: np.ndarray) -> np.ndarray:
        signed_features = rows[:, :-2]
        signs = rows[:, -2]
        category_indices = np.abs(rows[:, -1]).astype(int)
        # Centering subtracts the same means from every example, so apply it once to the margins and once to the sums.
        derivatives = compute_loss_derivatives(
            dense_weights @ signed_features.T
            + signs
            * (
                one_hot_weights[:, category_indices]
                - (one_hot_weights @ means)[:, None]
            )
        )
        category_sums = np.array(
            [
                np.bincount(category_indices, row, len(means))
                for row in derivatives * signs
            ]
        )
        return np.hstack(
            [
                (category_sums - category_sums.sum(axis=1, keepdims=True) * means)
                * factors,
                derivatives @ signed_features,
            ]
        )

    return blocks.mean(sum_gradients_with_one_hot if len(means) else sum_gradients)
