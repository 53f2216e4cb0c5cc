"""Jobs that process tab-separated page files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import to_integer
from millrace.functions.text import strip_quotes
from millrace.ml import metrics
from millrace.ml.descent import GradientDescentConfig
from millrace.operators.materialize import checkpoint
from millrace.operators.reshape import parse_fields
from millrace.plans.pages import experiments, exports, features
from millrace.plans.pages.classifiers import DEFAULT_SEED, StandardizedModel, classify
from millrace.plans.reports import Report, collect_single_row
from millrace.sources.filesystem import FileSystem
from millrace.sources.text_files import read_lines, write_lines

FILE_COLUMNS = (
    "url",
    "urlid",
    "boilerplate",
    "alchemy_category",
    *features.NUMERIC_COLUMNS,
    "label",
)

EXPERIMENTS = {
    "classifiers": experiments.compare_classifiers,
    "feature-sets": experiments.compare_feature_sets,
    "descent": experiments.sweep_descent,
    "holdout": experiments.sweep_penalty_with_holdout,
    "tree-depth": experiments.sweep_tree_depth,
    "smoothing": experiments.sweep_smoothing,
}


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse lines into fields, keeping the raw ``line`` and skipping empty lines and headers."""
    lines = (
        read_lines(spark, path)
        .where(F.col("line") != "")
        .withColumn("fields", F.col("line"))
    )
    records = parse_fields(
        lines, "fields", "\t", ", ".join(f"{name} string" for name in FILE_COLUMNS)
    )
    integer_cols = {
        "urlid": to_integer(strip_quotes("urlid"), "bigint"),
        "label": to_integer(strip_quotes("label")),
    }
    return records.where(~strip_quotes("urlid").eqNullSafe("urlid")).withColumns(
        integer_cols
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw pages, with or without a header. See ``quarantine_malformed_lines`` for lines without a numeric ID."""
    return _read_records(spark, path).where(F.col("urlid").isNotNull()).drop("line")


def quarantine_malformed_lines(
    spark: SparkSession, path: str, output: str | None = None
) -> Report:
    """Count lines without a numeric page ID and, given ``output``, write any to a new ``<output>-unreadable`` path."""
    malformed_lines = _read_records(spark, path).where(F.col("urlid").isNull())
    if (count := malformed_lines.count()) and output:
        write_lines(malformed_lines, "line", f"{output.rstrip('/')}-unreadable")
    return {"n_unreadable": count}


def clean_pages(spark: SparkSession, pages: str, output: str) -> Report:
    """Write numeric page features as named columns and as a vector, and register the SQL view clean_pages."""
    feature_table = features.build_feature_table(read_pages(spark, pages))
    feature_table.withColumn(
        "features", F.array(*features.NUMERIC_COLUMNS)
    ).write.parquet(output)
    spark.read.parquet(output).createOrReplaceTempView("clean_pages")
    return quarantine_malformed_lines(spark, pages, output)


def classify_pages(
    spark: SparkSession,
    algorithm: str,
    pages: str,
    output: str,
    *,
    seed: int = DEFAULT_SEED,
    files: int = 1,
) -> Report:
    """Train a page classifier (LR, DT, RF, GBT, NB or SVM), write its predictions and report evaluation metrics.

    The output contains a Parquet table of all scores and three exports sorted by page ID: a CSV of prediction-label
    pairs and one text file each for predictions and labels. Increase the number of files for large datasets.
    """
    FileSystem(spark).require_absent(output)
    result = classify(read_pages(spark, pages), algorithm, seed)
    result.scored.write.parquet(f"{output}/scores")
    scored = spark.read.parquet(f"{output}/scores")
    exports.write_predictions(scored, output, files)

    test_df = scored.where("is_test")
    eval_set_name, eval_df = (
        ("all pages", scored) if test_df.isEmpty() else ("held-out pages", test_df)
    )
    eval_metrics = collect_single_row(metrics.classification_metrics(eval_df))
    training_summary = {
        **result.chosen,
        "converged": result.converged,
        "training_seconds": result.training_seconds,
    }
    return {
        "measured_on": eval_set_name,
        **eval_metrics,
        **training_summary,
        **quarantine_malformed_lines(spark, pages, output),
    }


def export_page_predictions(
    spark: SparkSession, pages: str, output: str, *, files: int = 1
) -> Report:
    """Train logistic regression on all pages and export predictions, labels and pairs, one file each by default."""
    FileSystem(spark).require_absent(output)
    pages_df = read_pages(spark, pages)
    exports.write_predictions(
        StandardizedModel.fit(pages_df, GradientDescentConfig()).score(pages_df),
        output,
        files,
    )
    return quarantine_malformed_lines(spark, pages, output)


def fit_page_weights(
    spark: SparkSession,
    pages: str,
    output: str,
    *,
    iterations: int = 10,
    step: float = 1.0,
    l2: float = 0.0,
) -> Report:
    """Fit logistic regression by gradient descent, write every page's score, and report the weights."""
    FileSystem(spark).require_absent(output)
    pages_df = read_pages(spark, pages)
    model = StandardizedModel.fit(
        pages_df, GradientDescentConfig("logistic", iterations, step, l2)
    )
    model.score(pages_df).write.parquet(output)
    return model.weights() | quarantine_malformed_lines(spark, pages, output)


def run_page_experiment(spark: SparkSession, experiment: str, pages: str) -> Report:
    """Run one experiment: classifiers, feature-sets, descent, holdout, tree-depth or smoothing."""
    if experiment not in EXPERIMENTS:
        raise ValueError(
            f"The experiment must be one of {', '.join(EXPERIMENTS)}, not {experiment!r}"
        )
    rows = EXPERIMENTS[experiment](read_pages(spark, pages)).collect()
    return {
        experiment: [row.asDict() for row in rows],
        **quarantine_malformed_lines(spark, pages),
    }


def measure_scores(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    label: str = "label",
    score: str = "score",
    cutoff: float = 0.5,
) -> Report:
    """Write ROC, precision and F1 curves for any scored Parquet table, and report the AUCs and best F1 threshold."""
    FileSystem(spark).require_absent(output)
    counts = checkpoint(metrics.score_counts(spark.read.parquet(table), label, score))
    metrics.threshold_table(counts).write.parquet(output)
    return collect_single_row(
        metrics.ranking_metrics(counts, cutoff)
    ) | collect_single_row(metrics.best_f1(spark.read.parquet(output)))
