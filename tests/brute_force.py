"""NumPy reference implementations of the models and metrics, used to verify the distributed versions."""

import numpy as np


def standardize(x: np.ndarray) -> np.ndarray:
    stddevs = x.std(axis=0, ddof=1)
    return (x - x.mean(axis=0)) / np.where(stddevs > 0, stddevs, np.inf)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def gradient_descent(
    x: np.ndarray, y: np.ndarray, iterations=10, step=1.0, l2=0.0, hinge=False
) -> np.ndarray:
    weights, signs = np.zeros(x.shape[1]), 2 * y - 1
    for t in range(1, iterations + 1):
        errors = (
            -signs * (signs * (x @ weights) < 1) if hinge else sigmoid(x @ weights) - y
        )
        weights = weights - step / np.sqrt(t) * (errors @ x / len(y) + l2 * weights)
    return weights


def margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (x * weights).sum(axis=1)


def bayes_log_odds(x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    likelihoods = [
        (x[y == label].sum(axis=0) + 1) / (x[y == label].sum() + x.shape[1])
        for label in (0, 1)
    ]
    return np.log(((y == 1).sum() + 1) / ((y == 0).sum() + 1)) + margins(
        x_test, np.log(likelihoods[1] / likelihoods[0])
    )


def area_roc(scores: np.ndarray, y: np.ndarray) -> float:
    return float((np.sign(scores[y == 1, None] - scores[y == 0]).mean() + 1) / 2)


def area_pr(scores: np.ndarray, y: np.ndarray) -> float:
    retrieved_labels = [y[scores >= threshold] for threshold in np.unique(scores)[::-1]]
    precision = [labels.mean() for labels in retrieved_labels]
    return float(
        np.trapezoid(
            [precision[0], *precision],
            [0, *[labels.sum() / y.sum() for labels in retrieved_labels]],
        )
    )


def quality(scores: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    return float(((scores > 0) == y).mean()), area_roc(scores, y), area_pr(scores, y)
