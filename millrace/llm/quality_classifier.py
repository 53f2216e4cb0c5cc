"""Text quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Training uses FTRL-Proximal updates (McMahan et al., 2013). Shards are trained in parallel, and their optimizer
states are averaged after each epoch. A document is scored from the sparse dot product of its features with a
fixed-size weight vector, so scoring needs no shuffle.

Low-quality documents rarely share vocabulary, but they do share surface patterns, so n-grams are extracted from
word shapes as well as from the words themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    binary_column,
    get_string_buffers,
    counts_to_parent_indices,
    run_starts_and_lengths,
    run_start_mask,
)
from millrace.llm.rows import checkpoint_and_release_shuffle, text_or_empty
from millrace.llm.words import BASE, Words, block_slices, blocks, span_hashes

# Smaller than the default block size because each word produces several features.
SCORING_BLOCK_BYTES = 2**20

_LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL = (1 << bit for bit in range(5))


def _byte_class(byte: int) -> int:
    """Return the character class of a UTF-8 byte. Non-ASCII bytes are treated as lowercase letters."""
    character = chr(byte)
    if byte > 127 or character.islower():
        return _LOWER
    if character.isalnum():
        return _DIGIT if character.isdigit() else _UPPER
    return _STOP if character in ".,;:'\"()-" else _SYMBOL


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class NgramHashingVectorizer:
    """Hashes word n-grams of length 1 to ``longest`` into sparse vectors of ``2**bits`` features."""

    bits: int = 18
    longest: int = 2

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened feature indices, their values, and the number of features per text.

        Each n-gram value is ``sqrt(count / n_words)``, which keeps vector norms similar across text lengths.
        Feature 0 is the intercept, and features 1 to 63 one-hot encode the log2 bucket of the word count.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        row_offsets = np.arange(len(texts)) << self.bits
        keys = [row_offsets, row_offsets + 1 + np.frexp(words.counts)[1]]
        for tokens in (hashes, _word_shapes(words, hashes)):
            for width in range(1, self.longest + 1):
                starts, counts = words.windows(width)
                ngram_hashes = (
                    tokens
                    if width == 1
                    else span_hashes(tokens, starts, starts + width)
                )
                features = np.maximum(
                    (ngram_hashes * np.uint64(BASE) >> (64 - self.bits)).astype(
                        np.int64
                    ),
                    64,
                )
                keys.append(np.repeat(row_offsets, counts) + features)
        keys = np.sort(np.concatenate(keys))
        run_starts, term_counts = run_starts_and_lengths(run_start_mask(keys))
        row_indices = keys[run_starts] >> self.bits
        features = keys[run_starts] & (2**self.bits - 1)
        values = np.where(
            features < 64,
            1,
            np.sqrt(term_counts / np.maximum(words.counts, 1)[row_indices]),
        )
        return (
            features.astype(np.int32),
            values.astype(np.float32),
            np.bincount(row_indices),
        )


def _word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Encode each word's shape: its character classes, how it starts and ends, and whether it is in a repeated trigram."""
    content, offsets = get_string_buffers(words.distinct)
    classes = _BYTE_CLASSES[content]
    first, last = offsets[:-1], offsets[1:] - 1
    ending = np.where(classes[last] >= _STOP, content[last], classes[last])
    shapes = (
        np.bitwise_or.reduceat(classes, first) << 24
        | classes[first] << 16
        | ending << 8
    )
    return shapes[words.codes] | words.repeated(hashes, 3)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-feature learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``.

    The state array has one column per feature and two rows: adjusted gradient sums and squared gradient sums.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
        grad_sums, squared_grad_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        grad_sums, squared_sums = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_squared_sums = squared_sums + gradient**2
        state[:, features] = (
            grad_sums
            + gradient
            - (np.sqrt(new_squared_sums) - np.sqrt(squared_sums))
            / self.alpha
            * weights,
            new_squared_sums,
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted logistic regression model with one weight per hashed feature."""

    ngrams: NgramHashingVectorizer
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability of label 1 for the ``text`` column. Null text is scored as an empty string."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = []
            for row_slice in block_slices(texts, SCORING_BLOCK_BYTES):
                features, values, counts = self.ngrams.vectors(texts[row_slice])
                margins.append(
                    np.bincount(
                        counts_to_parent_indices(counts),
                        self.weights[features] * values,
                    )
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return F.arrow_udf(predict_proba, "double")(text_or_empty())


def is_held_out(modulus: int = 5) -> Column:
    """Flag holdout documents: those whose id, as a string, has a CRC-32 divisible by ``modulus``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 4,
    n_shards: int = 4,
    ngrams: NgramHashingVectorizer = NgramHashingVectorizer(),
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train on the full text of the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Samples at most ``max_examples`` labels, taking the smallest ``doc_id`` hashes. The same hash determines shard
    and training order, so the model does not depend on the input's physical layout. Null ids and other label values
    are ignored. Duplicate ids are merged into one example, using the maximum label and the maximum text.
    With no training examples, every text scores 0.5.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("label")
    )
    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    sampled_labels = F.broadcast(
        deduplicated_labels.orderBy(id_hash).limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sharded = (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .repartitionById(n_shards, F.pmod(id_hash, n_shards).cast("int"))
        .sortWithinPartitions(id_hash)
    )
    examples = checkpoint_and_release_shuffle(
        sharded.mapInArrow(
            partial(_vectorise, ngrams), "label int, features binary, values binary"
        )
    )

    state = np.zeros((2, 2**ngrams.bits), np.float32)
    for _ in range(epochs):
        shard_results = examples.mapInArrow(
            partial(_train_shard, learner, state), "n_examples bigint, state binary"
        ).collect()
        if shard_results:
            states = [
                np.frombuffer(shard.state, np.float32).reshape(state.shape)
                for shard in shard_results
            ]
            state = np.average(
                states, axis=0, weights=[shard.n_examples for shard in shard_results]
            ).astype(np.float32)
    return QualityModel(ngrams, learner.weights(state))


def _vectorise(
    ngrams: NgramHashingVectorizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, SCORING_BLOCK_BYTES):
        features, values, counts = ngrams.vectors(block["text"])
        columns = [
            block["label"],
            binary_column(features, counts),
            binary_column(values, counts),
        ]
        yield pa.record_batch(columns, ["label", "features", "values"])


def _train_shard(
    learner: FtrlOptimizer, state: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one shard for one epoch and yield its example count and updated optimizer state."""
    state, n_examples = state.copy(), 0
    for batch in batches:
        for label, features, values in zip(*batch.columns):
            vector = np.frombuffer(features.as_buffer(), np.int32), np.frombuffer(
                values.as_buffer(), np.float32
            )
            learner.update(state, *vector, label.as_py())
        n_examples += len(batch)
    if n_examples:
        yield pa.record_batch({"n_examples": [n_examples], "state": [state.tobytes()]})


def with_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    Scores depend only on the text, so null ids have no effect and duplicate rows get the same score.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
