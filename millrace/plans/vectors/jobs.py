"""Feature scaling and model training jobs for LIBSVM text files."""

from pyspark.sql import SparkSession

from millrace.ml.metrics import classification_metrics
from millrace.ml.scaling import Scaler
from millrace.plans.reports import Report
from millrace.plans.vectors import features, models
from millrace.sources.filesystem import FileSystem
from millrace.sources.libsvm import parse_sparse_vectors
from millrace.sources.text_files import read_numbered_lines


def scale_vectors(
    spark: SparkSession,
    vectors: str,
    output: str,
    width: int,
    *,
    figures: str | None = None,
) -> Report:
    """Write standardized vectors and scaler statistics, reusing the statistics saved at ``figures`` if given."""
    FileSystem(spark).require_absent(output)
    lines = read_numbered_lines(spark, vectors)
    valid_df = parse_sparse_vectors(lines, width)
    scaler = (
        Scaler.from_table(spark.read.parquet(figures))
        if figures
        else features.fit_scaler(valid_df, width)
    )
    scaler.to_table(spark).write.parquet(f"{output}/figures")
    features.standardize_features(valid_df, width, scaler).write.parquet(
        f"{output}/scaled"
    )
    num_valid = spark.read.parquet(f"{output}/scaled").count() // width
    return {"n_vectors": num_valid, "n_skipped": lines.count() - num_valid}


def normalize_vector_files(
    spark: SparkSession, vectors: str, output: str, width: int, *, p: float = 2.0
) -> None:
    """Normalize each vector to unit p-norm and write its non-zero features."""
    FileSystem(spark).require_absent(output)
    features.normalize_features(
        parse_sparse_vectors(read_numbered_lines(spark, vectors), width), p
    ).write.parquet(output)


def fit_vector_logistic(
    spark: SparkSession,
    vectors: str,
    output: str,
    width: int,
    *,
    iterations: int = 10,
    penalty: float = 0.3,
    l1_share: float = 0.8,
) -> Report:
    """Fit an elastic-net logistic regression, write its predictions and curves, and report training metrics."""
    FileSystem(spark).require_absent(output)
    valid_df = parse_sparse_vectors(
        read_numbered_lines(spark, vectors), width, labels=(0, 1)
    )
    summary = models.fit_elastic_net(valid_df, width, iterations, penalty, l1_share)
    summary.at_best_threshold().write.parquet(f"{output}/predictions")
    summary.thresholds().write.parquet(f"{output}/thresholds")
    return {
        "objective_history": summary.objective_history,
        "area_roc": summary.area_roc(),
    }


def fit_vector_network(
    spark: SparkSession,
    vectors: str,
    output: str,
    layers: list[int],
    *,
    iterations: int = 100,
    seed: int = 1234,
) -> Report:
    """Train a neural network with the given layer sizes, write its predictions, and report its test accuracy."""
    FileSystem(spark).require_absent(output)
    valid_df = parse_sparse_vectors(
        read_numbered_lines(spark, vectors), layers[0], labels=range(layers[-1])
    )
    models.predict_with_perceptron(
        valid_df, layers, iterations, seed=seed
    ).write.parquet(output)
    test_metrics = classification_metrics(
        spark.read.parquet(output).where("is_test")
    ).first()
    return {"n_test": test_metrics["n_rows"], "test_accuracy": test_metrics["accuracy"]}
