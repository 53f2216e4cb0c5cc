"""Queries over the ``documents`` table, where each row represents a text file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import split_terms
from millrace.ml.terms import tf_idf_by_term, tf_idf_hashed
from millrace.sources.tables import load_table, repartition_small_scan

LETTER_COUNTS = {"lines_with_a": "a", "lines_with_b": "b"}


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return repartition_small_scan(documents.where(F.col("text").isNotNull()), "doc_id")


def tf_idf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each document."""
    return tf_idf_by_term(
        _load_documents(spark, data_dir), "doc_id", split_terms("text")
    )


def hashed_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as a fixed-size sparse TF-IDF vector."""
    return tf_idf_hashed(
        _load_documents(spark, data_dir), "doc_id", split_terms("text")
    )
