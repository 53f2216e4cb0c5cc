"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII redaction, source mixing and tokenization.

Each stage consumes the output of the previous one. Stage outputs are written as Parquet to shared storage and read
back, so losing an executor only requires recomputing part of a single stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.jaccard_join import without_near_duplicates
from millrace.llm.mixing import cycling_weights, mix_sources
from millrace.llm.pii import redact
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.pii_model import fit_span_model
from millrace.llm.quality_classifier import fit_quality_model, is_held_out
from millrace.llm.sentence_pieces import encode_texts
from millrace.session import new_scratch_path
from millrace.sources.tables import load_table

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop low-scoring documents. Keep all documents if there are no labels."""
    model = fit_quality_model(
        docs, load_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    return docs.where(model.score() >= MIN_QUALITY_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity over five-word shingles, keeping the first document in each cluster."""
    return without_near_duplicates(docs, width=5, percent=80)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return redact(docs, fit_span_model(generate_synthetic_examples(spark))).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights. Copies keep the original ID."""
    return mix_sources(docs, cycling_weights(*SOURCE_WEIGHTS))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token IDs, token count and the SHA-256 digest of the decoded text."""
    return encode_texts(docs, decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
