"""Exact evaluation metrics for any DataFrame with label and score columns.

Scores are never binned. Rows are counted per distinct score, and the curves are distributed cumulative sums
of those counts. ``by`` lists grouping columns, such as a model index, whose groups are evaluated separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.operators.materialize import snapshot
from millrace.operators.ordering import with_running_sums
from millrace.operators.positions import zip_by_position

_CUMULATIVE_COUNT_COLUMNS = {
    "true_positives": "positives",
    "false_positives": "negatives",
}


def pair_with_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``prediction`` rows to ``label`` rows by position and add an ``is_correct`` flag."""
    is_correct = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    return zip_by_position(predictions, labels).withColumn("is_correct", is_correct)


def score_counts(
    scored_df: DataFrame,
    label: ColumnOrName = "label",
    score: ColumnOrName = "score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``positives`` (label 1) and ``negatives`` (label 0) per non-null ``score``, ignoring other labels."""
    label = as_column(label)
    counts = (
        scored_df.where(label.isin(0, 1))
        .groupBy(*by, as_column(score).cast("double").alias("score"))
        .agg(
            F.count_if(label == 1).alias("positives"),
            F.count_if(label == 0).alias("negatives"),
        )
    )
    return counts.where(F.col("score").isNotNull())


def threshold_table(counts: DataFrame) -> DataFrame:
    """Compute the ROC, precision-recall and F1 curves, using each distinct score as an inclusive ``threshold``."""
    counts_snapshot = snapshot(
        counts, positives=F.sum("positives"), negatives=F.sum("negatives")
    )
    positives, negatives = (
        F.lit(counts_snapshot.totals[name] or 0) for name in ("positives", "negatives")
    )
    tp = F.col("true_positives")
    predicted_pos = F.col("true_positives") + F.col("false_positives")
    return with_running_sums(
        counts_snapshot, [-F.col("score")], _CUMULATIVE_COUNT_COLUMNS
    ).select(
        F.col("score").alias("threshold"),
        *_CUMULATIVE_COUNT_COLUMNS,
        F.try_divide(tp, positives).alias("tpr"),
        F.try_divide("false_positives", negatives).alias("fpr"),
        (tp / predicted_pos).alias("precision"),
        (tp * 2 / (predicted_pos + positives)).alias("f1"),
    )


def best_f1(thresholds: DataFrame) -> DataFrame:
    """Return one row with the maximum ``f1`` and its ``threshold``, breaking ties by highest threshold."""
    return thresholds.agg(F.max(F.struct("f1", "threshold")).alias("best")).select(
        "best.threshold", "best.f1"
    )


def ranking_metrics(
    counts: DataFrame, cutoff: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` (predicting 1 for scores above ``cutoff``), ``area_roc`` and ``area_pr``.

    The areas use the trapezoidal rule and are null if either class is absent. The precision-recall curve
    starts at recall 0 with the precision of its first point.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    tp = F.col("true_positives")
    predicted_pos = F.col("true_positives") + F.col("false_positives")
    precision = tp / predicted_pos
    previous_precision = F.coalesce(
        F.try_divide(tp - positives, predicted_pos - positives - negatives), precision
    )
    n_correct = F.when(F.col("score") > cutoff, positives).otherwise(negatives)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        with_running_sums(
            snapshot(counts), [-F.col("score")], _CUMULATIVE_COUNT_COLUMNS, by
        )
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum(positives + negatives), F.lit(0)).alias("n_rows"),
            F.try_divide(F.sum(n_correct), F.sum(positives + negatives)).alias(
                "accuracy"
            ),
            F.try_divide(F.sum(negatives * (tp - positives / 2)), n_pairs).alias(
                "area_roc"
            ),
            F.when(
                n_pairs > 0,
                F.sum(positives * (precision + previous_precision) / 2)
                / F.sum(positives),
            ).alias("area_pr"),
        )
    )


def _regression_aggregates(label: Column, prediction: Column) -> list[Column]:
    mse = F.avg((label - prediction) * (label - prediction))
    bias = F.avg(prediction) - F.avg(label)
    return [
        F.count("*").alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            F.min(label) < F.max(label), 1 - F.try_divide(mse, F.var_pop(label))
        ).alias("r2"),
        (F.var_pop(prediction) + bias * bias).alias("explained_variance"),
    ]


def regression_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return one row with ``n_rows``, ``mse``, ``rmse``, ``r2`` and ``explained_variance``.

    Rows with a missing label or prediction are ignored. Explained variance is the mean squared difference
    between the predictions and the mean label.
    """
    aggregates = _regression_aggregates(
        F.col(label).cast("double"), F.col(prediction).cast("double")
    )
    return df.dropna(subset=[label, prediction]).agg(*aggregates)


def classification_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Compute ``accuracy``, followed by the regression metrics of the numeric class labels."""
    accuracy = F.avg((F.col(label) == F.col(prediction)).cast("double")).alias(
        "accuracy"
    )
    aggregates = _regression_aggregates(
        F.col(label).cast("double"), F.col(prediction).cast("double")
    )
    return df.dropna(subset=[label, prediction]).agg(accuracy, *aggregates)
