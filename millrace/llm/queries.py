"""Queries that run each operator on a full table in a data directory, returning digests of texts, ids and files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.jaccard_join import with_near_duplicate_clusters
from millrace.llm.mixing import cycling_weights, with_copy_counts
from millrace.llm.pii import with_pii_spans
from millrace.llm.pii_candidates import BASE_KINDS
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.pii_model import fit_span_model
from millrace.llm.quality_classifier import (
    fit_quality_model,
    is_held_out,
    with_quality_scores,
)
from millrace.llm.quality_rules import apply_quality_rules
from millrace.llm.sentence_pieces import encode_texts
from millrace.llm.substring_dedup import deduplicate_substrings
from millrace.llm.token_files import read_token_files, write_token_files
from millrace.llm.warc import read_archive, write_archive
from millrace.operators.joins import join_lookup
from millrace.operators.materialize import checkpoint
from millrace.session import new_scratch_path
from millrace.sources.tables import load_table, repartition_small_scan


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "documents"), "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document by labeling rule votes, weighted by each rule's estimated accuracy."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = apply_quality_rules(_load_documents(spark, data_dir))
    return scored.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality_probability"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    clustered = with_near_duplicate_clusters(
        _load_documents(spark, data_dir), width=4, percent=85
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with a 20% holdout, then score every document."""
    docs = _load_documents(spark, data_dir)
    model = fit_quality_model(
        docs, load_table(spark, data_dir, "labels").where(~is_held_out())
    )
    scored = with_quality_scores(docs, model, threshold=0.3)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each record's payload size and digest, resolving revisit records."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(
        repartition_small_scan(load_table(spark, data_dir, "pages"), "page_id"),
        archive_dir,
    )
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    archive = read_archive(spark, archive_dir)
    records = checkpoint(
        archive.selectExpr(
            "page_id", *payload_exprs, "record_type", "record_id", "refers_to_record"
        )
    )
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to_record"
    )
    resolved = join_lookup(revisits, originals.distinct(), "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "record_id", "refers_to_record"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources with weights cycling through 1, 2 and 3, using at most three copies of each document."""
    mixed = with_copy_counts(_load_documents(spark, data_dir), cycling_weights(1, 2, 3))
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in every document."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    annotated = with_pii_spans(
        _load_documents(spark, data_dir),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    base_digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        base_digest,
        format_spans("spans").alias("spans"),
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through SentencePiece and return digests of the token ids and decoded text."""
    return encode_texts(_load_documents(spark, data_dir), decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset, token count and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    write_token_files(load_table(spark, data_dir, "documents"), token_dir)
    tokens = read_token_files(spark, token_dir, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word window that also occurs in an earlier document."""
    deduplicated = deduplicate_substrings(_load_documents(spark, data_dir), width=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
