"""Remove substrings of each document that also occur in a document with a smaller id.

Each fixed-width sliding window of words gets a Rabin-Karp hash, and Spark finds the smallest document id per hash.
Windows that occur in an earlier document are merged into maximal intervals, which are then removed from the text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    interval_mask,
    list_column,
    counts_to_offsets,
    counts_to_parent_indices,
    run_starts_and_lengths,
    run_start_mask,
    segment_sums,
)
from millrace.llm.rows import (
    join_results,
    select_keyed_texts,
    checkpoint_and_release_shuffle,
    temp_column_name,
    text_or_empty,
)
from millrace.llm.shared_keys import CountedBlock, count_keys
from millrace.llm.words import Words, block_slices, span_hashes

_INTERVALS_TYPE = "array<struct<start: int, end: int>>"


def deduplicate_substrings(docs: DataFrame, width: int = 50) -> DataFrame:
    """Add ``removed``, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces).

    ``removed`` lists the maximal intervals of word positions (zero-based, end-exclusive) covered by windows of
    ``width`` words that also occur in a document with a smaller id. Windows are matched against the original input,
    so the first occurrence of a passage is kept. They are compared by 64-bit hash: with n windows, the false
    positive probability per window is about n / 2**64.

    Nothing is removed from texts with fewer than ``width`` words, including null or empty ones. Repeats within a
    text are kept, and rows that share an id are not deduplicated against each other. Null ids rank last.
    """
    if width < 1:
        raise ValueError("A window has at least one word")
    schema = f"doc_id bigint, content_hash bigint, removed {_INTERVALS_TYPE}"
    intervals_df = count_keys(
        select_keyed_texts(docs),
        partial(_window_hashes, width),
        partial(_find_duplicate_intervals, width),
        schema,
    )
    annotated_df = join_results(
        docs,
        checkpoint_and_release_shuffle(intervals_df).dropDuplicates(
            ["doc_id", "content_hash"]
        ),
    )
    annotated_df = annotated_df.withColumn(
        "removed", F.coalesce("removed", F.array().cast(_INTERVALS_TYPE))
    )
    remove_intervals_udf = F.arrow_udf(
        _remove_intervals, "n_words bigint, n_removed bigint, kept_text string"
    )
    result_col = temp_column_name()
    deduplicated_df = annotated_df.withColumn(
        result_col, remove_intervals_udf(text_or_empty(), "removed")
    )
    return deduplicated_df.withColumns(
        {
            name: F.col(result_col)[name]
            for name in ("n_words", "n_removed", "kept_text")
        }
    ).drop(result_col)


def _window_hashes(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    starts, counts = words.windows(width)
    return span_hashes(words.hashes(), starts, starts + width), counts


def _find_duplicate_intervals(width: int, block: CountedBlock) -> pa.Table:
    """Return the rows that have duplicate windows, merging overlapping or adjacent windows into intervals."""
    row_indices = counts_to_parent_indices(block.counts)
    duplicate_indices = np.flatnonzero(block.first_ids < block.doc_ids[row_indices])
    row_indices = row_indices[duplicate_indices]
    starts = (duplicate_indices - counts_to_offsets(block.counts)[row_indices]).astype(
        np.int32
    )
    is_interval_start = run_start_mask(row_indices)
    is_interval_start[1:] |= np.diff(starts) > width
    run_starts, run_lengths = run_starts_and_lengths(is_interval_start)
    intervals = pa.StructArray.from_arrays(
        [starts[run_starts], starts[run_starts + run_lengths - 1] + width],
        ["start", "end"],
    )
    counts = np.bincount(row_indices[run_starts], minlength=len(block.counts))
    columns = {
        "doc_id": block.doc_ids,
        "content_hash": block.content_hashes,
        "removed": list_column(intervals, counts),
    }
    return pa.table(columns).filter(counts > 0)


def _remove_intervals(texts: pa.Array, removed: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_block_intervals(texts[row_slice], removed[row_slice])
            for row_slice in block_slices(texts)
        ]
    )


def _remove_block_intervals(texts: pa.Array, removed: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    text_offsets = np.repeat(
        counts_to_offsets(words.counts)[:-1], removed.value_lengths().to_numpy()
    )
    starts, ends = (
        text_offsets + bounds.to_numpy() for bounds in removed.flatten().flatten()
    )
    keep_mask = ~interval_mask(starts, ends, len(words.codes))
    n_kept = segment_sums(keep_mask, words.counts)
    kept_words = list_column(
        words.distinct.cast(pa.string()).take(words.codes[keep_mask]), n_kept
    )
    columns = [
        pa.array(words.counts),
        pa.array(words.counts - n_kept),
        pc.binary_join(kept_words, " "),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])
