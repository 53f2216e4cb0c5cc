"""Fit ``pyspark.ml`` estimators and return their predictions as scalar columns."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.materialize import cached

# Estimators run many short jobs, so task scheduling overhead dominates when partitions are small.
MIN_ROWS_PER_TASK = 25_000
MIN_TASKS = 4


def with_feature_vectors(examples: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to the vector type that ``pyspark.ml`` expects."""
    return examples.withColumn("features", array_to_vector(F.col("features")))


@contextmanager
def prepared(examples: DataFrame) -> Iterator[DataFrame | None]:
    """Yield a training DataFrame that is cached for the duration of the block, or ``None`` if the input is empty."""
    with cached(
        with_feature_vectors(examples.select("label", "features"))
    ) as training_df:
        n_rows = training_df.count()
        yield (
            training_df.coalesce(max(MIN_TASKS, n_rows // MIN_ROWS_PER_TASK))
            if n_rows
            else None
        )


def fit(estimator: Estimator, examples: DataFrame) -> Model | None:
    """Fit an estimator and return the model, or ``None`` if the input is empty."""
    with prepared(examples) as training_df:
        return None if training_df is None else estimator.fit(training_df)


def predict(model: Model | None, examples: DataFrame) -> DataFrame:
    """Add a ``prediction`` column of type double, which is null if ``model`` is ``None``."""
    if model is None:
        return examples.withColumn("prediction", F.lit(None).cast("double"))
    return model.transform(with_feature_vectors(examples)).select(
        *examples.columns, "prediction"
    )


def predict_probability(model: Model | None, examples: DataFrame) -> DataFrame:
    """Add the probability of label 1 as ``score``, and a ``prediction`` that is 1 where it exceeds 0.5."""
    if model is None:
        scored_df = examples.withColumn("score", F.lit(None).cast("double"))
    else:
        # A model trained only on label 0 has no probability entry for label 1.
        score = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
        scored_df = model.transform(with_feature_vectors(examples)).select(
            *examples.columns, score.alias("score")
        )
    return scored_df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
