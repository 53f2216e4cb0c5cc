"""Write a corpus as token ids in binary files, in ascending order of ``doc_id``, and read them back.

A file starts with the concatenated token ids of its documents, as two- or four-byte little-endian integers, so that
a trainer can memory-map it. These are followed by the document boundaries and document ids, both Elias-Fano encoded,
and a footer. The Parquet table ``manifest`` lists the files in order, with the global token offset of each.
"""

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.arrays import (
    binary_column,
    list_column,
    counts_to_offsets,
    run_start_mask,
)
from millrace.llm.chunk_table import ChunkCache
from millrace.llm.elias_fano import EliasFanoSequence, encode_elias_fano
from millrace.llm.rows import text_or_empty
from millrace.llm.storage import (
    attempt_file_name,
    create_file,
    create_folder,
    open_file,
)
from millrace.llm.words import Words, blocks
from millrace.operators.materialize import snapshot
from millrace.operators.ordering import with_running_sums
from millrace.session import get_task_slots
from millrace.sources.filesystem import FileSystem

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAGIC = b"MRTOKEN1"

# Number of words whose token ids each Python worker caches.
WORD_CACHE_SIZE = 1_000_000

# Read batch sizes: the maximum number of documents and the approximate number of tokens per batch.
READ_BATCH_DOCUMENTS = 4096
READ_BATCH_TOKENS = 2**20

# Bytes per token id, boundaries offset, document ids offset, null document id count, first document id, MAGIC.
_FOOTER = struct.Struct("<BQQQq8s")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    eos_token_id: int = 2,
    file_tokens: int = 2**27,
) -> None:
    """Tokenize each text without special tokens, append ``eos_token_id``, and write files of about ``file_tokens``.

    ``folder`` must be new. ``tokenizer_path`` points to a ``tokenizers`` file and defaults to ``DEFAULT_TOKENIZER``
    in ``$TOKENIZER_DIR``. A null or empty text produces only the EOS token. Every row is written: null ids sort
    first, and rows that share an id are ordered by text. Other columns are ignored.
    """
    definition = Path(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_bytes()
    folder = create_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_iter = blocks(batches)
        for file_index, first_block in enumerate(block_iter):
            file_name = attempt_file_name(file_index, ".tokens")
            with create_file(folder, file_name) as file:
                n_tokens = _write_file(
                    file,
                    chain([first_block], block_iter),
                    _get_encoder(definition),
                    eos_token_id,
                    file_tokens,
                )
            yield pa.record_batch({"file": [file_name], "n_tokens": [n_tokens]})

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files_df = snapshot(
        sorted_df.mapInArrow(write_partition, "file string, n_tokens bigint")
    )
    manifest_df = with_running_sums(
        files_df, ["file"], {"end": "n_tokens", "file_no": F.lit(1)}
    )
    manifest_df.selectExpr(
        "file_no", "file", "end - n_tokens AS start", "n_tokens"
    ).write.parquet(f"{folder}/manifest")


class _Encoder:
    """Encodes blocks of texts. If the tokenizer drops whitespace, each distinct word is tokenized only once."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        probe = " It's  A\ttest,\r\nof 12\x0b\x0cwords . "
        self._by_words = (
            self._segment([probe]).flatten() == self._segment(probe.split()).flatten()
        )
        self._table = ChunkCache(self._segment, WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_words:
            return self._table.encode(Words.of(texts))
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.array(
            list(map(len, encoded))
        )

    def _segment(self, chunks: list[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(chunks)
        )
        return list_column(np.array(encoded.ids, np.int32), counts)


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _Encoder:
    return _Encoder(definition)


def _write_file(
    file: pa.NativeFile,
    block_iter: Iterator[pa.RecordBatch],
    encoder: _Encoder,
    eos_token_id: int,
    target_tokens: int,
) -> int:
    """Write blocks until the file reaches ``target_tokens``, and return the number of tokens written."""
    id_bytes = 2 if max(encoder.largest_id, eos_token_id) < 2**16 else 4
    lengths, non_null_doc_ids = [], []
    for block in block_iter:
        token_ids, counts = encoder.encode(block["text"])
        file.write(
            np.insert(token_ids, np.cumsum(counts), eos_token_id).astype(
                f"<u{id_bytes}"
            )
        )
        lengths.append(counts + 1)
        non_null_doc_ids.append(block["doc_id"].drop_null().to_numpy().copy())
        if file.tell() >= target_tokens * id_bytes:
            break
    boundaries = counts_to_offsets(np.concatenate(lengths))
    doc_ids = np.concatenate(non_null_doc_ids)
    first_id = doc_ids[0] if len(doc_ids) else 0
    boundaries_offset = file.tell()
    file.write(encode_elias_fano(boundaries.astype(np.uint64)))
    doc_ids_offset = file.tell()
    file.write(encode_elias_fano(np.append(0, doc_ids - first_id).view(np.uint64)))
    file.write(
        _FOOTER.pack(
            id_bytes,
            boundaries_offset,
            doc_ids_offset,
            len(boundaries) - 1 - len(doc_ids),
            first_id,
            MAGIC,
        )
    )
    return int(boundaries[-1])


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    With ``as_bytes``, ``ids`` is a binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    folder = FileSystem(spark).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(folder, entry["file"]) as file:
                yield from TokenFile(file).documents(entry["start"], as_bytes)

    manifest_df = spark.read.parquet(f"{folder}/manifest").repartitionById(
        get_task_slots(spark), F.col("file_no").cast("int")
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return manifest_df.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


class TokenFile:
    """Reader for a single token file, with random access to documents by index."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset)
        if not footer.endswith(MAGIC):
            raise ValueError("The file is not a finished token file")
        (
            self._id_bytes,
            boundaries_offset,
            doc_ids_offset,
            self._without_id,
            self._first_id,
            _,
        ) = _FOOTER.unpack(footer)
        self._boundaries = EliasFanoSequence(
            file.read_at(doc_ids_offset - boundaries_offset, boundaries_offset)
        )
        self._doc_ids = EliasFanoSequence(
            file.read_at(footer_offset - doc_ids_offset, doc_ids_offset)
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self._ids(
            *self._boundaries.select(np.array([index, index + 1])).tolist()
        )

    def documents(self, token_offset: int, as_bytes: bool) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches. ``token_offset`` is the number of tokens in all preceding files."""
        build_column = binary_column if as_bytes else list_column
        for batch_start in range(0, len(self), READ_BATCH_DOCUMENTS):
            indices = np.arange(
                batch_start, min(batch_start + READ_BATCH_DOCUMENTS, len(self)) + 1
            )
            bounds = self._boundaries.select(indices).astype(np.int64)
            ranks = np.maximum(indices[:-1] - self._without_id + 1, 0)
            doc_ids = pa.array(
                self._doc_ids.select(ranks).view(np.int64) + self._first_id,
                mask=ranks == 0,
            )
            batch = pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": token_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
            )
            for i, j in pairwise(
                [
                    *np.flatnonzero(run_start_mask(bounds[:-1] // READ_BATCH_TOKENS)),
                    len(batch),
                ]
            ):
                token_ids = self._ids(bounds[i], bounds[j]).astype("<i4")
                yield batch[i:j].append_column(
                    "ids", build_column(token_ids, np.diff(bounds[i : j + 1]))
                )

    def _ids(self, start: int, end: int) -> np.ndarray:
        content = self._file.read_at(
            (end - start) * self._id_bytes, start * self._id_bytes
        )
        return np.frombuffer(content, f"<u{self._id_bytes}")
