"""Six page classifiers with a common entry point. All except the SVM are evaluated on a held-out test set."""

import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.bayes import fit_naive_bayes, clip_negative_features
from millrace.ml.descent import GradientDescentConfig, fit_standardized
from millrace.ml.elastic_net import ElasticNetConfig, fit_elastic_nets, best_model_index
from millrace.ml.estimators import fit, predict_probability
from millrace.ml.linear import LinearModel
from millrace.ml.scaling import Scaler
from millrace.ml.trees import MAX_BINS
from millrace.operators.materialize import cached
from millrace.operators.sampling import is_sampled, random_split
from millrace.plans.pages.features import (
    CONTENT_COLUMNS,
    NUMERIC_COLUMNS,
    NUM_FEATURES,
    to_examples,
)

DEFAULT_SEED = 12345
TREE_DEPTH = 5

LOGISTIC_GRID = [
    ElasticNetConfig(reg_param, fit_intercept, elastic_net)
    for reg_param in (0.1, 0.01)
    for fit_intercept in (True, False)
    for elastic_net in (0.0, 0.25, 0.5, 0.75, 1.0)
]


@dataclass(frozen=True)
class ClassificationResult:
    """Scored pages (``urlid``, ``label``, ``is_test``, ``score``, ``prediction``) and training metadata."""

    scored: DataFrame
    chosen: dict[str, object] = field(default_factory=dict)
    converged: bool = True
    training_seconds: float = 0.0


@dataclass(frozen=True)
class StandardizedModel:
    """A gradient descent classifier on all standardized features. Use ``linear.margin_of`` to score a single page."""

    linear: LinearModel
    scaler: Scaler

    @classmethod
    def fit(
        cls, pages: DataFrame, config: GradientDescentConfig
    ) -> "StandardizedModel":
        """Fit the scaler and linear model on all raw pages."""
        return cls(*fit_standardized(to_examples(pages), NUM_FEATURES, config))

    def weights(self) -> dict[str, float]:
        """Return the weight of each standardized feature, keyed by feature name."""
        return dict(zip(NUMERIC_COLUMNS, self.linear.scaled_weights(self.scaler)))

    def score(self, pages: DataFrame) -> DataFrame:
        """Score raw pages, returning ``urlid``, ``label``, ``score`` (the margin) and ``prediction``."""
        return self.linear.score(to_examples(pages)).drop("category", "features")


def classify(
    pages: DataFrame, algorithm: str, seed: int = DEFAULT_SEED
) -> ClassificationResult:
    """Train one of ``ALGORITHMS`` on raw pages and score every page."""
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"The algorithm must be one of {', '.join(ALGORITHMS)}, not {algorithm!r}"
        )
    start_time = time.perf_counter()
    result = ALGORITHMS[algorithm](pages, seed)
    scored = result.scored.select("urlid", "label", "is_test", "score", "prediction")
    return replace(
        result, scored=scored, training_seconds=time.perf_counter() - start_time
    )


def _assign_train_test_split(
    pages: DataFrame, test_fraction: float, seed: int
) -> DataFrame:
    return to_examples(pages, CONTENT_COLUMNS).withColumn(
        "is_test", is_sampled(["urlid"], test_fraction, seed)
    )


def _fit_and_predict_probability(
    estimator: Estimator, pages: DataFrame, seed: int
) -> ClassificationResult:
    examples = _assign_train_test_split(pages, 0.1, seed)
    return ClassificationResult(
        predict_probability(fit(estimator, examples.where(~F.col("is_test"))), examples)
    )


def _run_decision_tree(pages: DataFrame, seed: int) -> ClassificationResult:
    return _fit_and_predict_probability(
        DecisionTreeClassifier(maxDepth=TREE_DEPTH, maxBins=MAX_BINS, seed=seed),
        pages,
        seed,
    )


def _run_random_forest(pages: DataFrame, seed: int) -> ClassificationResult:
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=TREE_DEPTH, maxBins=MAX_BINS, seed=seed
    )
    return _fit_and_predict_probability(forest, pages, seed)


def _run_gradient_boosted_trees(pages: DataFrame, seed: int) -> ClassificationResult:
    return _fit_and_predict_probability(
        GBTClassifier(maxIter=10, maxDepth=TREE_DEPTH, maxBins=MAX_BINS, seed=seed),
        pages,
        seed,
    )


def _run_tuned_logistic_regression(pages: DataFrame, seed: int) -> ClassificationResult:
    """Run a grid search with a 20% validation split, then refit the most accurate model on the full training set."""
    num_features = len(CONTENT_COLUMNS)
    examples = _assign_train_test_split(pages, 0.2, seed)
    with cached(examples.where(~F.col("is_test"))) as full_train_df:
        train_df, validation_df = random_split(
            full_train_df, ["urlid"], [0.8, 0.2], seed + 1
        )
        candidates = fit_elastic_nets(train_df, num_features, LOGISTIC_GRID)
        best_config = LOGISTIC_GRID[best_model_index(candidates, validation_df)]
        (model,) = fit_elastic_nets(full_train_df, num_features, [best_config])
    converged = all(fitted_model.converged for fitted_model in (*candidates, model))
    return ClassificationResult(
        model.score_as_probability(examples), asdict(best_config), converged
    )


def _run_naive_bayes(pages: DataFrame, seed: int) -> ClassificationResult:
    """Train naive Bayes and score each page with the log odds of label 1."""
    examples = clip_negative_features(_assign_train_test_split(pages, 0.1, seed))
    return ClassificationResult(
        fit_naive_bayes(examples.where(~F.col("is_test")), len(CONTENT_COLUMNS)).score(
            examples
        )
    )


def _run_linear_svm(pages: DataFrame, _seed: int) -> ClassificationResult:
    """Train a deterministic linear SVM on all pages with standardized features. The score is the raw margin."""
    model = StandardizedModel.fit(pages, GradientDescentConfig("hinge", l2=0.01))
    return ClassificationResult(model.score(pages).withColumn("is_test", F.lit(False)))


ALGORITHMS: dict[str, Callable[[DataFrame, int], ClassificationResult]] = {
    "LR": _run_tuned_logistic_regression,
    "DT": _run_decision_tree,
    "RF": _run_random_forest,
    "GBT": _run_gradient_boosted_trees,
    "NB": _run_naive_bayes,
    "SVM": _run_linear_svm,
}
