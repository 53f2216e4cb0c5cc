"""Gradient-boosted tree classifier for candidate PII spans, with a calibrated threshold per kind.

The trees are trained with Spark ML and compiled to a single SQL expression, so a text's candidates are scored within
its row, without a shuffle or a Python UDF.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.pii_candidates import (
    HIGH_RECALL_GENERATORS,
    extract_features,
    generate_candidates,
)
from millrace.llm.rows import text_or_empty
from millrace.operators.materialize import snapshot

HOLDOUT_MODULUS = 4


def extract_candidates(text: Column) -> Column:
    """Return the candidate spans from the high-recall generators, each with its ``features``."""
    return F.transform(
        generate_candidates(text, HIGH_RECALL_GENERATORS),
        lambda span: span.withField("features", extract_features(span)),
    )


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: a SQL expression for the margin of a ``candidate``, and the minimum accepted margin per kind."""

    margin_sql: str
    thresholds: Mapping[str, float]

    def accepted(self, candidates_col: str) -> Column:
        """Filter an ``extract_candidates`` column to the candidates that meet their kind's threshold.

        Kinds without a threshold are never accepted.
        """
        cases = " ".join(
            f"WHEN '{kind}' THEN {margin!r}D"
            for kind, margin in self.thresholds.items()
        )
        threshold = f"CASE candidate.kind {cases} END" if cases else "NULL"
        return F.expr(
            f"filter({candidates_col}, candidate -> {self.margin_sql} >= {threshold})"
        )


def fit_span_model(
    examples: DataFrame,
    precision: float = 0.98,
    n_trees: int = 12,
    max_depth: int = 6,
    max_candidates: int = 100_000,
) -> SpanModel:
    """Train a model on texts whose ``spans`` column labels all their PII by ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches a labelled span. At most ``max_candidates`` are sampled, by hash. A
    quarter of the texts is held out to calibrate the thresholds to ``precision``. Without training examples, the
    model accepts nothing.
    """
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (span["kind"] == candidate["kind"])

    labelled = examples.select(
        "text",
        "spans",
        F.explode(extract_candidates(text_or_empty())).alias("candidate"),
    ).select(
        "candidate",
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
        .cast("double")
        .alias("label"),
        (F.pmod(F.xxhash64("text"), HOLDOUT_MODULUS) == 0).alias("held_out"),
        F.xxhash64("text", "candidate.kind", "candidate.start").alias("draw"),
    )
    sample = snapshot(
        labelled.orderBy("draw").limit(max_candidates),
        training=F.count_if(~F.col("held_out")),
    )
    if not sample.totals["training"]:
        return SpanModel("0D", {})
    training = sample.frame.where(~F.col("held_out")).withColumn(
        "features", array_to_vector(candidate["features"])
    )
    margin_sql = _margin_sql(
        GBTClassifier(maxIter=n_trees, maxDepth=max_depth, stepSize=0.5, seed=0).fit(
            training
        )
    )
    held_out = sample.frame.where("held_out").select(
        "candidate.kind", "label", F.expr(margin_sql).alias("margin")
    )
    return SpanModel(margin_sql, calibrate_thresholds(held_out, precision))


def calibrate_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Return the ``margin`` threshold for each ``kind`` that maximizes recall while meeting the target ``precision``.

    The threshold is the midpoint between the lowest accepted margin and the next lower one. If there is no lower one,
    it is the minimum of that margin and 0 (a probability of 0.5).
    """
    counts = scored.groupBy("kind", "margin").agg(
        F.sum("label").alias("right"), F.count("*").alias("n")
    )
    by_margin_desc = Window.partitionBy("kind").orderBy(F.desc("margin"))
    midpoint = (F.col("margin") + F.lead("margin").over(by_margin_desc)) / 2
    precision_curve = counts.withColumns(
        {
            "precision": F.sum("right").over(by_margin_desc)
            / F.sum("n").over(by_margin_desc),
            "threshold": F.coalesce(midpoint, F.least("margin", F.lit(0.0))),
        }
    )
    valid_thresholds = precision_curve.where(
        (F.col("right") > 0) & (F.col("precision") >= precision)
    )
    return dict(
        sorted(valid_thresholds.groupBy("kind").agg(F.min("threshold")).collect())
    )


def _margin_sql(model: GBTClassificationModel) -> str:
    tree_exprs = [
        _node_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    return " + ".join(
        f"{weight!r}D * {tree_expr}"
        for weight, tree_expr in zip(model.treeWeights, tree_exprs)
    )


def _node_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in a tree's debug string to a SQL expression.

    Nodes are listed in preorder, as lines like ``If (feature 3 <= 0.5)``, ``Else ...`` and ``Predict: 0.9``.
    """
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return f"{tokens[1]}D"
    left_sql = _node_sql(lines)
    next(lines)
    return f"if(candidate.features[{tokens[2]}] <= {tokens[4]}D, {left_sql}, {_node_sql(lines)})"
