"""Tokenize each distinct text chunk once and reuse its token IDs for every occurrence.

Tokens never cross chunk boundaries, so a chunk's token IDs are independent of its context.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import segment_sums
from millrace.llm.rows import checkpoint_and_release_shuffle
from millrace.llm.words import Words, blocks

# Longer chunks are tokenized without caching, so limiting the entry count also bounds the cache size in bytes.
MAX_CHUNK_BYTES = 48

SplitFn = Callable[[pa.Array], Words]
SegmentFn = Callable[[list[str]], pa.ListArray]

_CHUNK_SCHEMA = pa.schema({"chunk": pa.string(), "ids": pa.list_(pa.int32())})
_SEGMENT_BATCH_SIZE = 2000


class ChunkCache:
    """Cache of token IDs by chunk. Cache misses are added until it holds ``capacity`` entries."""

    def __init__(
        self,
        segment_fn: SegmentFn,
        capacity: int,
        initial_entries: pa.Table | None = None,
    ):
        self._segment = segment_fn
        self._capacity = capacity
        self._known = (
            _CHUNK_SCHEMA.empty_table() if initial_entries is None else initial_entries
        )

    def encode(self, chunks: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs for a block of texts and the token count per text."""
        distinct = chunks.distinct.cast(pa.string())
        match_indices = pc.index_in(self._known["chunk"], distinct)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(distinct)) == 0
        )
        new_entries = _segment_chunks(self._segment, distinct.take(miss_indices))
        ids = pa.concat_tables(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()

        if (remaining_capacity := self._capacity - len(self._known)) > 0:
            cacheable = new_entries.filter(
                pc.less_equal(pc.binary_length(new_entries["chunk"]), MAX_CHUNK_BYTES)
            )
            self._known = pa.concat_tables(
                [self._known, cacheable[:remaining_capacity]]
            ).combine_chunks()

        row_indices = np.empty(len(distinct), np.int32)
        row_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct)
        )
        encoded = ids.take(row_indices[chunks.codes])
        return encoded.flatten().to_numpy(), segment_sums(
            encoded.value_lengths().to_numpy(), chunks.counts
        )


def _segment_chunks(segment_fn: SegmentFn, chunks: pa.Array) -> pa.Table:
    batches = [
        chunks.slice(start, _SEGMENT_BATCH_SIZE)
        for start in range(0, len(chunks), _SEGMENT_BATCH_SIZE)
    ]
    ids = pa.chunked_array(
        [segment_fn(batch.to_pylist()) for batch in batches],
        _CHUNK_SCHEMA.field("ids").type,
    )
    return pa.table([chunks.cast(pa.string()), ids], schema=_CHUNK_SCHEMA)


def precompute_shared_chunks(
    texts: DataFrame, split_fn: SplitFn, segment_fn: SegmentFn, capacity: int
) -> pa.Table:
    """Build a lookup table of the chunks that occur in multiple corpus blocks, tokenizing each once in Spark.

    If there are more than ``capacity``, keep only those found in the most blocks, so the table is safe to broadcast.
    """

    def extract_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.record_batch({"chunk": split_fn(block["text"]).distinct})

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _segment_chunks(segment_fn, batch["chunk"]).to_batches()

    chunks = texts.select("text").mapInArrow(extract_distinct_chunks, "chunk string")
    counts = (
        chunks.where(F.octet_length("chunk") <= MAX_CHUNK_BYTES)
        .groupBy("chunk")
        .count()
        .where("count > 1")
    )
    binned = checkpoint_and_release_shuffle(
        counts.select("chunk", F.floor(4 * F.log2("count")).alias("grade"))
    )
    remaining_capacity, selected_bins = capacity, []
    for frequency_bin, n_chunks in sorted(
        binned.groupBy("grade").count().collect(), reverse=True
    ):
        if (remaining_capacity := remaining_capacity - n_chunks) >= 0:
            selected_bins.append(frequency_bin)
    table = binned.where(F.col("grade").isin(selected_bins)).mapInArrow(
        segment_batches, "chunk string, ids array<int>"
    )
    return table.toArrow().cast(_CHUNK_SCHEMA).combine_chunks()
