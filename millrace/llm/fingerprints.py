"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010), using only built-in Spark functions.

Each document is a bag of words. For each word and sample, hashing deterministically draws r and c from Gamma(2, 1) and
a uniform b. A word of weight w is quantized to step t = floor(ln w / r + b) and scores a = c / exp(r * (t - b + 1)).
The sample is the (word, step) pair with the minimum score. The probability that two documents match on a sample equals
their weighted Jaccard similarity: the sum of the per-word minimum weights divided by the sum of the maximum weights.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once
from millrace.llm.rows import content_hash, text_or_empty
from millrace.llm.words import split_words

SAMPLE_DIGITS = 8

# Number of most frequent words per document used to compute an upper bound on each sample's minimum score. Words
# guaranteed to exceed the bound cannot be sampled and are pruned before scoring. This only affects performance.
CEILING_WORDS = 8


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 32, seed: int = 0
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` of the text, with eight hex digits per sample.

    Words are weighted by term frequency, so word order and whitespace are ignored. All texts without words, including
    nulls, share one fingerprint. Null keys are preserved, and rows are deduplicated by keys and text. Each text is
    reduced to its samples map-side before a single shuffle, which is skipped if the input is partitioned by any key.
    """
    if samples < 1:
        raise ValueError("A fingerprint has at least one sample")
    key_cols = [f"key_{i}" for i in range(len(keys))]
    terms = F.sort_array(
        F.transform(
            split_words(text_or_empty()), lambda word: F.xxhash64(F.lit(seed), word)
        )
    )
    hashed_docs = docs.select(*keys, content_hash(), terms).toDF(
        *key_cols, "text_hash", "terms"
    )
    run_ends_sql = (
        "filter(sequence(0, size(terms)), i -> NOT get(terms, i) <=> get(terms, i + 1))"
    )
    term_weights = (
        hashed_docs.withColumn("lasts", F.expr(run_ends_sql))
        .withColumn(
            "ceilings", _min_score_upper_bounds(F.col("terms"), F.col("lasts"), samples)
        )
        .select("*", F.posexplode_outer("lasts").alias("run", "last"))
        .selectExpr(
            *key_cols,
            "text_hash",
            "coalesce(get(terms, last), 0) AS term",
            "double(coalesce(last, 0) - coalesce(get(lasts, run - 1), -1)) AS weight",
            "ceilings",
        )
    )
    lower_bound, score = _score(F.col("term"), F.col("sample"), F.col("weight"))
    min_scores = (
        term_weights.select(
            "*", F.posexplode_outer("ceilings").alias("sample", "ceiling")
        )
        .where(lower_bound <= F.col("ceiling"))
        .groupBy(*key_cols, "text_hash", "sample")
        .agg(F.min(score).alias("score"))
    )
    # The score is determined by the (word, step) pair, so its hash can identify that pair.
    entry = F.struct(
        "sample", F.lpad(F.hex(F.xxhash64("score")), SAMPLE_DIGITS, "0").alias("digits")
    )
    signatures = min_scores.groupBy(*key_cols, "text_hash").agg(
        F.sort_array(F.collect_list(entry))["digits"].alias("digits")
    )
    return signatures.select(*key_cols, F.lower(F.array_join("digits", ""))).toDF(
        *keys, "fingerprint"
    )


def _min_score_upper_bounds(terms: Column, run_ends: Column, samples: int) -> Column:
    """Return an upper bound on each sample's minimum score, given that a word of weight w scores at most c / w.

    ``run_ends`` holds the last index of each run of equal ``terms``.
    """

    def pack_weight_and_index(run_end: Column, run_index: Column) -> Column:
        return (
            run_end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
        ) * 2**32 + run_end

    def unpack_word(packed: Column) -> Column:
        term = F.get(terms, (packed % 2**32).cast("int"))
        return F.struct(
            term.alias("term"), F.shiftright(packed, 32).cast("double").alias("weight")
        )

    def min_upper_bound(words: Column, sample: Column) -> Column:
        def upper_bound(word: Column) -> Column:
            _, _, u3, u4 = _hash_to_uniforms(word["term"], sample)
            return -F.ln(u3 * u4) / word["weight"]

        return F.coalesce(F.array_min(F.transform(words, upper_bound)), F.lit(math.inf))

    top_words = F.slice(
        F.sort_array(F.transform(run_ends, pack_weight_and_index), asc=False),
        1,
        CEILING_WORDS,
    )
    sample_ids = F.sequence(F.lit(0), F.lit(samples - 1))
    return evaluate_once(
        F.transform(top_words, unpack_word),
        lambda words: F.transform(sample_ids, lambda i: min_upper_bound(words, i)),
    )


def _hash_to_uniforms(term: Column, sample: Column) -> list[Column]:
    """Derive four independent uniform values in (0, 1) from a single hash of the term and sample index."""
    hash_value = F.xxhash64(term.bitwiseXOR(sample))
    return [
        (F.shiftright(hash_value, shift).bitwiseAND(2**bits - 1) + 0.5) * 2.0**-bits
        for shift, bits in ((0, 24), (24, 14), (38, 13), (51, 13))
    ]


def _score(term: Column, sample: Column, weight: Column) -> tuple[Column, Column]:
    """Return a cheap lower bound on a word's score, along with the exact score.

    Given uniform u1 to u4: r = -ln(u1 * u2), c = -ln(u3 * u4) and b = -ln(u2) / r, which is uniform and independent
    of r. The score is then c * u1 * (u1 * u2)**t, where t is the smallest step for which
    w * u1 * (u1 * u2)**t <= 1.
    """
    u1, u2, u3, u4 = _hash_to_uniforms(term, sample)
    r, c = -F.ln(u1 * u2), -F.ln(u3 * u4)
    fast_path_factor = F.when(weight * u1 <= 1, 1.0).when(
        weight * u1 * u1 * u2 <= 1, u1 * u2
    )
    lower_bound = (1 - u3 * u4) * u1 * fast_path_factor.otherwise(u2 / weight)
    return lower_bound, c * u1 * fast_path_factor.otherwise(
        F.pow(u1 * u2, F.ceil(F.ln(weight * u1) / r))
    )


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching samples in two fingerprints."""

    def match_fraction(pair: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(pair[0]), F.lit(SAMPLE_DIGITS))
        n_digits = F.lit(SAMPLE_DIGITS)
        matches = F.filter(
            positions,
            lambda pos: pair[0].substr(pos, n_digits) == pair[1].substr(pos, n_digits),
        )
        return F.size(matches) / F.size(positions)

    binary_pair = F.array(fingerprint.cast("binary"), other.cast("binary"))
    return F.when(
        fingerprint.isNotNull() & other.isNotNull(),
        evaluate_once(binary_pair, match_fraction),
    )
