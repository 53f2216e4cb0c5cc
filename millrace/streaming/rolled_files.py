"""Write a stream of lines to text files that roll over at a target size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.streaming.spool import start

ROLL_BYTES = 524_288


def pack_lines(lines_df: DataFrame, roll_bytes: int) -> DataFrame:
    """Concatenate each partition's consecutive lines into ``text`` values, rolling over on reaching ``roll_bytes``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def concat_lines(chunks: list[pa.Array]) -> pa.RecordBatch:
            values = pa.concat_arrays(chunks)
            text = pc.binary_join(
                pa.ListArray.from_arrays([0, len(values)], values),
                pa.scalar(b"\n", values.type),
            )
            return pa.record_batch({"text": text})

        buffer, remaining_bytes = [], roll_bytes
        for batch in batches:
            values = batch.column(0)
            offsets = np.concatenate(
                [[0], np.cumsum(pc.binary_length(values).to_numpy() + 1)]
            )
            start_idx = 0
            while (
                end_idx := int(
                    np.searchsorted(offsets, offsets[start_idx] + remaining_bytes)
                )
            ) <= len(values):
                yield concat_lines([*buffer, values[start_idx:end_idx]])
                buffer = []
                remaining_bytes = roll_bytes
                start_idx = end_idx
            buffer.append(values[start_idx:])
            remaining_bytes -= offsets[-1] - offsets[start_idx]
        if remaining_bytes < roll_bytes:
            yield concat_lines(buffer)

    if roll_bytes < 1:
        raise ValueError(f"Files cannot be rolled at {roll_bytes} bytes")
    # Pass lines as binary so that invalid UTF-8 is preserved byte for byte.
    packed_df = lines_df.select(F.col("line").cast("binary")).mapInArrow(
        pack_partition, "text binary"
    )
    return packed_df.select(F.col("text").cast("string"))


def write_rolled_files(
    lines_df: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    roll_bytes: int = ROLL_BYTES,
    follow: bool = False,
) -> StreamingQuery:
    """Write each ``line`` of a stream exactly once to files of about ``roll_bytes``, without a shuffle.

    Spark's file sink rolls by record count rather than size, so each file's lines are packed into one record.
    """
    writer = (
        pack_lines(lines_df, roll_bytes)
        .writeStream.format("text")
        .options(path=output_dir, maxRecordsPerFile=1)
    )
    return start(writer, checkpoint_dir, follow)
