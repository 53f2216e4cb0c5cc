"""Jobs that process directories of text files."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import split_terms, format_tuple
from millrace.ml.embeddings import word_vectors
from millrace.ml.terms import tf_idf_by_term, tf_idf_hashed
from millrace.operators import text
from millrace.operators.materialize import snapshot
from millrace.plans.reports import Report, collect_single_row
from millrace.sources.filesystem import FileSystem, get_input_files
from millrace.sources.text_files import (
    read_file_inventory,
    read_lines,
    read_numbered_lines,
    read_whole_files,
    write_lines,
)


def count_words(
    spark: SparkSession, texts: str, output: str, *, drop_empty: bool = False
) -> Report:
    """Write '(count, word)' lines in ascending order to a new directory, and report the most frequent word."""
    FileSystem(spark).require_absent(output)
    counts = snapshot(
        text.count_words(read_lines(spark, texts), keep_empty=not drop_empty),
        n_words=F.coalesce(F.sum("occurrences"), F.lit(0)),
    )
    write_lines(
        counts.frame.orderBy("occurrences", "word"),
        format_tuple("occurrences", "word"),
        output,
    )
    most_frequent = (
        counts.frame.select("occurrences", "word")
        .orderBy(F.desc("occurrences"), F.desc("word"))
        .first()
    )
    return {
        "n_distinct": counts.rows,
        **counts.totals,
        "largest": most_frequent and tuple(most_frequent),
    }


def total_texts(
    spark: SparkSession, texts: str, *, containing: list[str] | None = None
) -> Report:
    """Count the files, lines, words and characters in a directory, and the lines containing each given string."""
    lines = read_lines(spark, texts)
    search_terms = {f"lines_with_{term}": term for term in containing or ()}
    return {
        "n_files": len(get_input_files(lines)),
        **collect_single_row(lines.agg(*text.line_totals(search_terms))),
    }


def search_texts(spark: SparkSession, texts: str, wanted: str, output: str) -> None:
    """Write the lines containing the given substring to a new directory."""
    write_lines(
        read_lines(spark, texts).where(F.col("line").contains(wanted)), "line", output
    )


def sum_numbers(spark: SparkSession, texts: str) -> Report:
    """Report the count and sum of the integer tokens in text files."""
    return collect_single_row(text.sum_number_tokens(read_lines(spark, texts), "line"))


def weigh_terms(
    spark: SparkSession,
    texts: str,
    output: str,
    *,
    hashed: bool = False,
    by_line: bool = False,
) -> None:
    """Write TF-IDF weights for each file or line to Parquet, either by term or as hashed vectors."""
    FileSystem(spark).require_absent(output)
    compute_tf_idf = tf_idf_hashed if hashed else tf_idf_by_term
    if by_line:
        weights = compute_tf_idf(
            read_numbered_lines(spark, texts), "line_id", split_terms("line")
        )
    else:
        weights = compute_tf_idf(
            read_whole_files(spark, texts), "path", split_terms("text")
        )
    weights.write.parquet(output)


def learn_word_vectors(
    spark: SparkSession, texts: str, output: str, *, seed: int = 42, epochs: int = 1
) -> None:
    """Train embeddings for the frequent words in text files and write them to Parquet."""
    FileSystem(spark).require_absent(output)
    sentences = read_numbered_lines(spark, texts).select(
        "line_id", split_terms("line", " ").alias("terms")
    )
    word_vectors(sentences, "line_id", seed, epochs=epochs).write.parquet(output)


def list_text_files(spark: SparkSession, folder: str, output: str) -> Report:
    """Write the contents and line count of each file in a directory to Parquet, and report the file count."""
    read_file_inventory(spark, folder).write.parquet(output)
    return {"n_files": spark.read.parquet(output).count()}
