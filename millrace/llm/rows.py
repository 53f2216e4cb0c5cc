"""Build row keys for a corpus and join separately computed results back to its documents."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.materialize import checkpoint
from millrace.session import changed_setting

MIN_SURROGATE_ID = 2**62


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def content_hash(*extra_cols: str) -> Column:
    """Hash the text and any extra columns to distinguish rows that share an id."""
    return F.xxhash64(text_or_empty(), *extra_cols)


def doc_id_or_surrogate() -> Column:
    """Return ``doc_id``, replacing nulls with a surrogate key of at least 2**62 derived only from the text."""
    return F.coalesce(
        F.col("doc_id").cast("bigint"),
        F.shiftrightunsigned(content_hash(), 2) + MIN_SURROGATE_ID,
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``content_hash`` and ``text``, all guaranteed non-null."""
    return docs.select(
        doc_id_or_surrogate().alias("doc_id"),
        content_hash().alias("content_hash"),
        text_or_empty().alias("text"),
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(docs: DataFrame, results: DataFrame, *extra_cols: str) -> DataFrame:
    """Left-join ``results`` to ``docs`` on ``doc_id`` and ``content_hash(*extra_cols)``. Expects at most one result per key."""
    join_keys = {"doc_id": temp_column_name(), "content_hash": temp_column_name()}
    keyed = docs.withColumns(
        dict(
            zip(join_keys.values(), (doc_id_or_surrogate(), content_hash(*extra_cols)))
        )
    )
    result_cols = [name for name in results.columns if name not in join_keys]
    joined = keyed.drop(*result_cols).join(
        results.withColumnsRenamed(join_keys), list(join_keys.values()), "left"
    )
    return joined.drop(*join_keys.values())


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and have Spark clean up its upstream shuffle files before the next large shuffle."""
    with changed_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return checkpoint(df.select("*"))
