"""Convert arrays of terms to TF-IDF and binary vectors."""

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.containers import count_entries
from millrace.operators.encoding import DictionaryEncoder
from millrace.operators.joins import can_broadcast, join_lookup
from millrace.operators.materialize import Snapshot, create_local_df, snapshot
from millrace.session import get_broadcast_threshold

NUM_HASH_BUCKETS = 2**20

# Memory overhead per (term, count) entry, excluding the bytes of the term itself.
_ENTRY_BYTES = 32


def tf_idf_by_term(documents: DataFrame, key: str, terms: Column) -> DataFrame:
    """Compute term frequency ``tf``, document frequency ``df`` and ``weight`` per document and distinct ``term``.

    The weight is ``tf * ln((N + 1) / (df + 1))`` for ``N`` documents. Terms are counted within each
    document's row. The most frequent terms are broadcast, up to the session's broadcast threshold, and only
    rows for the remaining terms are shuffled. Terms that occur in a single document need no lookup entry.
    """
    # Append a null sentinel term to every document so that the same scan also counts the documents.
    null_term = F.lit(None).cast("string")
    occurrences = documents.select(
        F.explode(F.array_append(F.array_distinct(terms), null_term)).alias("term")
    )
    doc_freqs = occurrences.groupBy("term").agg(F.count("*").alias("df"))
    doc_freq_lookup = snapshot(doc_freqs.where(F.col("df") > 1), documents=F.max("df"))
    term_counts = documents.select(
        key, F.inline(count_entries(terms)).alias("term", "tf")
    )
    term_counts = term_counts.withColumn("tf", F.col("tf").cast("bigint"))
    weight = F.col("tf") * F.ln(
        ((doc_freq_lookup.totals["documents"] or 1) + 1) / (F.col("df") + 1)
    )
    return (
        _with_frequencies(term_counts, doc_freq_lookup)
        .fillna(1, "df")
        .withColumn("weight", weight)
    )


def _with_frequencies(term_counts: DataFrame, doc_freqs: Snapshot) -> DataFrame:
    if can_broadcast(doc_freqs):
        return join_lookup(term_counts, doc_freqs, "term", "left")
    freq_bin = F.floor(4 * F.log2("df"))
    bin_sizes = (
        doc_freqs.frame.groupBy(freq_bin)
        .agg(F.sum(F.octet_length("term") + _ENTRY_BYTES))
        .dropna()
        .collect()
    )
    remaining_bytes = get_broadcast_threshold(term_counts.sparkSession) - _ENTRY_BYTES
    hot_bins = []
    for bin_id, size_bytes in sorted(bin_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - size_bytes) >= 0:
            hot_bins.append(bin_id)
    if not hot_bins:
        return join_lookup(term_counts, doc_freqs, "term", "left", weight="df")
    frequent = snapshot(doc_freqs.frame.where(freq_bin.isin(hot_bins)))
    rare = doc_freqs.where(~freq_bin.isin(hot_bins))
    remaining_df = join_lookup(
        join_lookup(term_counts, frequent, "term", "anti"),
        rare,
        "term",
        "left",
        weight="df",
    )
    return join_lookup(term_counts, frequent, "term").union(remaining_df)


def tf_idf_hashed(
    documents: DataFrame, key: str, terms: Column, slots: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Compute hashed TF-IDF vectors, returning ``n_terms``, ``slots``, ``slot_counts`` and ``weights`` per document.

    The ``slots`` column lists the non-empty hash buckets in ascending order. Feature hashing keeps the model
    size independent of the vocabulary and avoids shuffling the documents.
    """
    if documents.isEmpty():
        fields_ddl = "n_terms bigint, slots array<int>, slot_counts array<bigint>, weights array<double>"
        return create_local_df(
            documents.sparkSession,
            [],
            f"{documents.select(key).schema.toDDL()}, {fields_ddl}",
        )
    hashing_tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=slots)
    tf_df = hashing_tf.transform(documents.select(key, terms.alias("terms")))
    tf_idf_df = IDF(inputCol="tf", outputCol="tf_idf").fit(tf_df).transform(tf_df)
    tf_vector = F.unwrap_udt("tf")
    return tf_idf_df.select(
        key,
        F.array_size("terms").cast("bigint").alias("n_terms"),
        tf_vector["indices"].alias("slots"),
        tf_vector["values"].cast("array<bigint>").alias("slot_counts"),
        F.unwrap_udt("tf_idf")["values"].alias("weights"),
    )


def build_vocabulary(documents: DataFrame, terms: Column) -> DictionaryEncoder:
    """Build a vocabulary of the distinct terms, indexed in code point order."""
    return DictionaryEncoder(documents.select(F.explode(terms).alias("term")), "term")


def binary_term_vectors(
    documents: DataFrame, key: str, terms: Column, vocabulary: DictionaryEncoder
) -> DataFrame:
    """Encode each document as a sparse binary vector: ``vector_size`` and sorted in-vocabulary ``term_indices``."""
    occurrences = documents.select(
        key, F.explode_outer(F.array_distinct(terms)).alias("term")
    )
    return (
        vocabulary.encode(occurrences)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("term_index")).alias("term_indices"))
        .select(
            key,
            F.lit(vocabulary.size).cast("bigint").alias("vector_size"),
            "term_indices",
        )
    )
