"""Queries over the ``libsvm_lines`` table (a binary and a three-class dataset) and the ``embeddings`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.vectors import is_finite_nonzero_vector
from millrace.operators.materialize import create_local_df
from millrace.plans.vectors import features, models
from millrace.sources.libsvm import parse_sparse_vectors
from millrace.sources.tables import load_table, repartition_small_scan

BINARY_NUM_FEATURES = 40
PERCEPTRON_LAYERS = (4, 5, 4, 3)
EMBEDDING_DIM = 64


def _load_vectors(
    spark: SparkSession, data_dir: str, file_name: str, num_features: int, classes: int
) -> DataFrame:
    df = load_table(spark, data_dir, "libsvm_lines").where(
        F.col("file_name") == file_name
    )
    return parse_sparse_vectors(
        repartition_small_scan(df.select("line_id", "line"), "line_id"),
        num_features,
        range(classes),
    )


def _load_binary_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_vectors(spark, data_dir, "binary", BINARY_NUM_FEATURES, classes=2)


def libsvm_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary dataset's features, both raw and scaled to unit variance with and without centering."""
    vectors = _load_binary_vectors(spark, data_dir)
    return features.standardize_features(
        vectors, BINARY_NUM_FEATURES, features.fit_scaler(vectors, BINARY_NUM_FEATURES)
    )


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary dataset's non-zero features after normalizing each vector to unit L2 norm."""
    return features.normalize_features(_load_binary_vectors(spark, data_dir))


def elastic_net_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the binary dataset with an elastic-net logistic regression at the threshold that maximizes F1."""
    return models.fit_elastic_net(
        _load_binary_vectors(spark, data_dir), BINARY_NUM_FEATURES
    ).at_best_threshold()


def elastic_net_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic net's initial and per-iteration objective values, for checking convergence."""
    history = models.fit_elastic_net(
        _load_binary_vectors(spark, data_dir), BINARY_NUM_FEATURES
    ).objective_history
    return create_local_df(spark, enumerate(history), "iteration int, objective double")


def multiclass_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the three-class dataset with a small multilayer perceptron fitted on a 60% training split."""
    vectors = _load_vectors(
        spark,
        data_dir,
        "multiclass",
        PERCEPTRON_LAYERS[0],
        classes=PERCEPTRON_LAYERS[-1],
    )
    return models.predict_with_perceptron(vectors, PERCEPTRON_LAYERS)
