"""Compute the document frequency and minimum document id for every window hash in every document.

A corpus has about as many windows as words, too many to shuffle as individual rows. Instead, each task sorts the keys
of a block of documents and sends one compressed payload to each reduce group. Counts are returned only for keys that
occur in multiple documents, and are then regrouped by source block.

Keys are pre-aggregated within each block, so a passage that occurs in every document costs one record per block.
The number of groups scales with the corpus, and each group holds about one block's worth of records.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    counts_to_parent_indices,
    run_starts_and_lengths,
    run_start_mask,
)
from millrace.llm.words import BASE, BLOCK_BYTES, ROW_BYTES, blocks
from millrace.session import get_task_slots

# Records are split into at most 2**MAX_FAN_OUT_BITS payloads at a time. More groups require a multi-stage shuffle,
# where each stage resolves some bits of the destination address, so that payloads never shrink to single records.
MAX_FAN_OUT_BITS = 14
GROUPS_PER_TASK = 64

# Record types. KEY is a key's first position (slot) in its block. REPEAT is a later occurrence, whose ``key`` field
# holds the first slot. DOCUMENT holds a row's id, content hash (``key``) and number of slots (``count``).
_KEY, _REPEAT, _DOCUMENT = range(3)
_RECORD = np.dtype(
    [
        ("to", "u4"),
        ("kind", "u1"),
        ("block", "u8"),
        ("count", "u4"),
        ("slot", "u4"),
        ("doc_id", "i8"),
        ("key", "u8"),
    ]
)
_PARCELS = "address bigint, records binary"


@dataclass(frozen=True)
class CountedBlock:
    """A block of rows with ``counts`` keys each, plus each key's corpus-wide document frequency and minimum document id."""

    doc_ids: np.ndarray
    content_hashes: np.ndarray
    counts: np.ndarray
    holders: np.ndarray
    first_ids: np.ndarray


def count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    summarise: Callable[[CountedBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Count keys across the output of ``rows.select_keyed_texts`` and apply ``summarise`` to each block.

    ``extract_keys`` returns the flattened 64-bit keys of an array of texts and the number of keys per text.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    task_slots = get_task_slots(texts.sparkSession)
    block_bytes = BLOCK_BYTES
    n_groups = max(task_slots, math.ceil(total_bytes / block_bytes))
    route = _Route.between(n_groups, tasks=max(task_slots, n_groups // GROUPS_PER_TASK))

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(blocks(batches, block_bytes)):
            block_id = np.array(
                [TaskContext.get().partitionId() << 32 | block_index], np.uint64
            )
            for records in _emit_block_records(
                block, block_id, *extract_keys(block["text"]), route
            ):
                yield from route.send(
                    records, int(route.home(block_id)[0])
                ).to_batches()

    def reduce_keys(payloads: pa.Table) -> pa.Table:
        return route.send(
            _aggregate_key_counts(_deserialize_records(payloads), route),
            payloads["address"][0].as_py(),
        )

    def summarise_blocks(payloads: pa.Table) -> pa.Table:
        records = _deserialize_records(payloads)
        records_by_block = (
            records.compress(records["block"] == block_id)
            for block_id in np.unique(records["block"])
        )
        return pa.concat_tables(
            summarise(_build_counted_block(block_records))
            for block_records in records_by_block
        )

    # Sorting also keeps the blocks deterministic across task retries.
    map_output = texts.sortWithinPartitions("doc_id", "content_hash").mapInArrow(
        map_blocks, _PARCELS
    )
    return route.deliver(
        route.deliver(map_output, reduce_keys, _PARCELS), summarise_blocks, schema
    )


@dataclass(frozen=True)
class _Route:
    """Routes records to the group in their ``to`` field. Each shuffle resolves the address bits above its shift."""

    groups: int
    tasks: int
    shifts: tuple[int, ...]

    @classmethod
    def between(cls, groups: int, tasks: int) -> "_Route":
        bits = max((groups - 1).bit_length(), 1)
        n_shuffles = math.ceil(bits / MAX_FAN_OUT_BITS)
        return cls(
            groups,
            tasks,
            tuple(
                bits * remaining // n_shuffles
                for remaining in reversed(range(n_shuffles))
            ),
        )

    def group_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * self.groups >> 32

    def home(self, block_ids: np.ndarray) -> np.ndarray:
        return self.group_of(block_ids * np.uint64(BASE))

    def send(self, records: np.ndarray, source_address: int) -> pa.Table:
        return _serialize_records(records, source_address, self.shifts[0])

    def deliver(
        self,
        payloads: DataFrame,
        reduce_fn: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        for stage_fn, stage_schema in [
            *[(_make_forwarder(shift), _PARCELS) for shift in self.shifts[1:]],
            (reduce_fn, schema),
        ]:
            assigned = payloads.withColumn(
                "task", (F.col("address") % self.tasks).cast("int")
            )
            payloads = (
                assigned.repartitionById(self.tasks, "task")
                .groupBy("task", "address")
                .applyInArrow(stage_fn, stage_schema)
            )
        return payloads


def _make_forwarder(shift: int) -> Callable[[pa.Table], pa.Table]:
    def forward(payloads: pa.Table) -> pa.Table:
        return _serialize_records(
            _deserialize_records(payloads), payloads["address"][0].as_py(), shift
        )

    return forward


def _serialize_records(
    records: np.ndarray, source_address: int, shift: int
) -> pa.Table:
    """Serialize records into one compressed payload per address, transposing their bytes to improve compression."""
    addresses = (records["to"].astype(np.int64) >> shift << shift) | (
        source_address % 2**shift
    )
    order = np.argsort(addresses, kind="stable")
    starts, lengths = run_starts_and_lengths(run_start_mask(addresses[order]))
    matrix = records.view(np.uint8).reshape(-1, _RECORD.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(matrix.take(order[start : start + n], axis=0).T.copy())
        for start, n in zip(starts, lengths)
    ]
    return pa.table(
        {
            "address": addresses[order[starts]],
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_records(payloads: pa.Table) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [
        np.frombuffer(decompress(payload), np.uint8)
        for payload in payloads["records"].to_pylist()
    ]
    return np.concatenate(
        [buffer.reshape(_RECORD.itemsize, -1).T.ravel() for buffer in buffers]
    ).view(_RECORD)


def _make_records(slot: np.ndarray, **fields: np.ndarray | int) -> np.ndarray:
    records = np.zeros(len(slot), _RECORD)
    for name, values in {"slot": slot, **fields}.items():
        records[name] = values
    return records


def _emit_block_records(
    block: pa.RecordBatch,
    block_id: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    route: _Route,
) -> Iterator[np.ndarray]:
    """Yield a block's distinct keys for the reduce groups, then its layout for the group that reassembles the block."""
    doc_ids = block["doc_id"].to_numpy()
    slots = np.argsort(keys, kind="stable")
    keys = keys[slots]
    row_indices = counts_to_parent_indices(counts)[slots]
    is_first = run_start_mask(keys)
    starts, lengths = run_starts_and_lengths(is_first)
    doc_freqs = np.add.reduceat(
        run_start_mask(keys, row_indices), starts, dtype=np.uint32
    )
    key_fields = {
        "key": keys[starts],
        "count": doc_freqs,
        "doc_id": doc_ids[row_indices[starts]],
    }
    yield _make_records(
        slots[starts],
        kind=_KEY,
        block=block_id,
        to=route.group_of(key_fields["key"]),
        **key_fields
    )

    routing = {"block": block_id, "to": route.home(block_id)}
    yield _make_records(
        slots[~is_first],
        kind=_REPEAT,
        key=np.repeat(slots[starts], lengths - 1),
        **routing
    )
    hashes = block["content_hash"].to_numpy().view(np.uint64)
    yield _make_records(
        np.arange(len(counts)),
        kind=_DOCUMENT,
        key=hashes,
        count=counts,
        doc_id=doc_ids,
        **routing
    )


def _aggregate_key_counts(records: np.ndarray, route: _Route) -> np.ndarray:
    """Return one reduce group's shared-key totals and pass-through layout records, addressed by source block."""
    is_key = records["kind"] == _KEY
    order = np.flatnonzero(is_key)[np.argsort(records["key"][is_key])]
    starts, lengths = run_starts_and_lengths(run_start_mask(records["key"][order]))
    doc_freqs = np.add.reduceat(records["count"][order], starts, dtype=np.int64)
    shared_indices = order[np.repeat(doc_freqs > 1, lengths)]
    lengths = lengths[doc_freqs > 1]
    min_doc_ids = np.minimum.reduceat(
        records["doc_id"][shared_indices], np.cumsum(lengths) - lengths
    )
    records["count"][shared_indices] = np.repeat(
        np.minimum(doc_freqs[doc_freqs > 1], 2**32 - 1), lengths
    )
    records["doc_id"][shared_indices] = np.repeat(min_doc_ids, lengths)
    records["key"][shared_indices] = 0
    output_mask = ~is_key
    output_mask[shared_indices] = True
    results = records.compress(output_mask)
    results["to"] = route.home(results["block"])
    # Adjacent slots usually have identical results, so sorting by slot improves compression.
    return results.take(np.argsort(results["slot"]))


def _build_counted_block(records: np.ndarray) -> CountedBlock:
    key_stats, repeats, documents = (
        records.compress(records["kind"] == kind) for kind in (_KEY, _REPEAT, _DOCUMENT)
    )
    documents = documents.take(np.argsort(documents["slot"]))
    doc_ids = documents["doc_id"].copy()
    counts = documents["count"].astype(np.int64)
    doc_freqs = np.ones(counts.sum(), np.uint32)
    min_doc_ids = np.repeat(doc_ids, counts)
    for column, field in ((doc_freqs, "count"), (min_doc_ids, "doc_id")):
        column[key_stats["slot"]] = key_stats[field]
        column[repeats["slot"]] = column[repeats["key"]]
    return CountedBlock(
        doc_ids, documents["key"].astype(np.int64), counts, doc_freqs, min_doc_ids
    )
