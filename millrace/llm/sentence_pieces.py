"""SentencePiece encoding, using a lookup table of distinct chunks, and decoding.

The model replaces spaces with a marker and prepends one to the text. If no piece has a marker after a non-marker
character, no piece can cross a word boundary. A text can therefore be split into chunks, each a run of markers
plus the following word, whose token ids do not depend on context.

Spark finds the distinct chunks that recur across the corpus and tokenizes each once. The resulting table is bounded
in size and broadcast, so ids are joined back by position without shuffling a row per word. Chunks missing from the
table are tokenized once per block that contains them, with the same result.
"""

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millrace.llm.arrays import (
    binary_column,
    get_string_buffers,
    list_column,
    run_starts_and_lengths,
)
from millrace.llm.chunk_table import ChunkCache, precompute_shared_chunks
from millrace.llm.rows import text_or_empty
from millrace.llm.words import Words, blocks

MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    add_start: bool = False,
    add_end: bool = True,
    decode: bool = False,
    table_chunks: int = 500_000,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` matching the sentencepiece library, plus ``decoded`` if ``decode`` is set.

    The model defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR`` and only needs to exist on the driver.
    Models that normalize text or have cross-word pieces are rejected. ``table_chunks`` caps the broadcast table size
    and does not affect the result. Each input row produces one output row, including duplicates and rows with null ids.
    Null or empty text produces only the requested BOS and EOS ids.
    """
    model = _read_model(model_path)
    processor = _load_processor(model)
    _validate_word_boundaries(processor)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    tokenize = partial(_segment, model)
    broadcast_chunks = docs.sparkSession.sparkContext.broadcast(
        precompute_shared_chunks(texts, marked_words, tokenize, table_chunks)
    )
    bos_id = processor.bos_id()
    eos_id = processor.eos_id()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(tokenize, 0, broadcast_chunks.value)
        for block in blocks(batches):
            ids, counts = cache.encode(marked_words(block["text"]))
            if add_start:
                ids = np.insert(ids, np.cumsum(counts) - counts, bos_id)
                counts = counts + 1
            if add_end:
                ids = np.insert(ids, np.cumsum(counts), eos_id)
                counts = counts + 1
            encoded = pa.record_batch(
                {"doc_id": block["doc_id"], "ids": list_column(ids, counts)}
            )
            yield (
                encoded.append_column("decoded", _decode(model, encoded["ids"]))
                if decode
                else encoded
            )

    return texts.mapInArrow(
        encode, "doc_id bigint, ids array<int>" + (", decoded string" if decode else "")
    )


def decode_ids(ids: Column, model_path: str | None = None) -> Column:
    """Decode arrays of token ids to text with the sentencepiece library.

    A null array decodes to an empty string, and null elements are skipped.
    """
    model = _read_model(model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(model, id_lists)

    return F.arrow_udf(decode, "string")(F.array_compact(ids))


def marked_words(texts: pa.Array) -> Words:
    """Split texts into space-prefixed chunks, with spaces representing markers. Empty text produces no chunks."""
    prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
    prefixed = pc.binary_join_element_wise(
        prefixes, pc.replace_substring(texts.cast(pa.string()), MARKER, " "), ""
    )
    content, offsets = get_string_buffers(prefixed)
    is_chunk_start = content == ord(" ")
    is_chunk_start[1:] &= content[:-1] != ord(" ")
    is_chunk_start[offsets[offsets < len(content)]] = True
    starts, lengths = run_starts_and_lengths(is_chunk_start)
    encoded = binary_column(content, lengths).view(pa.string()).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(starts, offsets)),
    )


def _read_model(path: str | None) -> bytes:
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


@lru_cache(maxsize=1)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    probe = " A  ﬁ\t é\n "
    if processor.normalize(probe) != f" {probe}".replace(" ", MARKER):
        raise ValueError(
            "The model must leave texts as they are, but for marking spaces and their start"
        )
    if any(
        MARKER in piece.lstrip(MARKER)
        for piece in processor.id_to_piece(list(range(len(processor))))
    ):
        raise ValueError("The model has pieces that cross from one word to the next")


def _segment(model: bytes, chunks: list[str]) -> pa.ListArray:
    """Tokenize chunks without their first space. The model adds that marker itself, except for empty input."""
    processor = _load_processor(model)
    encoded = processor.encode([chunk[1:] for chunk in chunks], num_threads=1)
    return pa.array(
        [ids or [processor.piece_to_id(MARKER)] for ids in encoded],
        pa.list_(pa.int32()),
    )


def _decode(model: bytes, id_lists: pa.ListArray) -> pa.Array:
    processor = _load_processor(model)
    ids = id_lists.values.to_numpy()
    texts = [
        processor.decode(ids[start:end].tolist()) or ""
        for start, end in pairwise(id_lists.offsets.to_pylist())
    ]
    return pa.array(texts, pa.string())
