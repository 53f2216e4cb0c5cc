"""Word splitting and rolling hashes, for Spark columns and for blocks of texts within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    interval_mask,
    counts_to_offsets,
    counts_to_parent_indices,
    run_starts_and_lengths,
    spans,
    run_start_mask,
    segment_sums,
)

# Target amount of text a task processes at a time; longer texts are not split. Each row adds a fixed overhead.
BLOCK_BYTES = 4 * 2**20
ROW_BYTES = 64

# The base of the polynomial hash. It is odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def split_words(text: Column) -> Column:
    """Split text into an array of words. Splitting on a literal character is several times faster than on a regex."""
    for whitespace_char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices that split a column of non-null texts into consecutive blocks of about ``block_bytes``."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)[
        :-1
    ]
    block_starts = np.flatnonzero(run_start_mask(byte_offsets // block_bytes)).tolist()
    return [slice(start, end) for start, end in pairwise([*block_starts, len(texts)])]


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into blocks based on the size of the ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the Rabin-Karp hash of each span of 64-bit values: the sum of ``value * BASE**position``, modulo 2**64.

    Each hash is computed from the difference of two prefix sums, so its cost does not depend on the span's length.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        pow(BASE, -1, 2**64), len(values)
    )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a block of texts: ``codes`` lists them in order, as indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        counts = segment_sums(
            is_word.to_numpy(zero_copy_only=False), tokens.value_lengths().to_numpy()
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def totals(self, per_distinct_word: pa.Array) -> np.ndarray:
        """Sum a count or a flag over the words of each text."""
        return segment_sums(
            per_distinct_word.to_numpy(zero_copy_only=False)[self.codes], self.counts
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window that fits within one text, and the window count per text."""
        counts = np.maximum(self.counts - (width - 1), 0)
        return spans(counts_to_offsets(self.counts)[:-1], counts), counts

    def repeated(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by a window that occurs more than once in the same text."""
        starts, counts = self.windows(width)
        keys = span_hashes(hashes, starts, starts + width) + counts_to_parent_indices(
            counts
        ).astype(np.uint64)
        order = np.argsort(keys)
        _, lengths = run_starts_and_lengths(run_start_mask(keys[order]))
        duplicate_starts = starts[order[np.repeat(lengths > 1, lengths)]]
        return interval_mask(duplicate_starts, duplicate_starts + width, len(hashes))
