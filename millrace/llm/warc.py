"""Write web pages as WARC 1.1 records in seekable Zstandard bundles, and read them back with random access.

An archive is a folder of ``.warc.zst`` bundles and a Parquet table ``index``, which maps each record id to its
bundle, its frame and its offset within the frame. Fetching a record reads one seek table and one frame.
"""

import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.seekable import FrameReader, FrameWriter
from millrace.llm.storage import (
    attempt_file_name,
    create_file,
    create_folder,
    open_file,
)
from millrace.operators.joins import join_lookup
from millrace.session import get_task_slots
from millrace.sources.filesystem import FileSystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Number of consecutive frames assigned together to a read task.
FRAMES_PER_RUN = 16
_INDEX_BATCH_ROWS = 10_000

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int32(),
        "length": pa.int32(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 * 2**10,
    bundle_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a
    response, and the others as revisits of it. Null ids rank last, null html is an empty payload, and a null URL
    becomes ``about:blank``. Spaces, control characters and non-ASCII characters in URLs are percent-encoded. Record
    ids are derived from page id, URL and payload, so duplicate rows give identical records. Other columns are ignored.
    """
    folder = create_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_bundles(records: Iterator[dict]) -> Iterator[dict]:
        for bundle_index, first_record in enumerate(records):
            bundle = attempt_file_name(bundle_index, ".warc.zst")
            with create_file(folder, bundle) as file:
                writer = FrameWriter(file, frame_bytes)
                for record in chain([first_record], records):
                    content = format_record(record, date)
                    index_entry = (
                        record["record_id"],
                        record["page_id"],
                        bundle,
                        *writer.append(content),
                        len(content),
                    )
                    yield dict(zip(_INDEX_SCHEMA.names, index_entry))
                    if file.tell() >= bundle_bytes:
                        break
                writer.finish()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_entries = write_bundles(_rows(batches))
        while batch := list(islice(index_entries, _INDEX_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch, _INDEX_SCHEMA)

    index_df = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index_df.write.parquet(f"{folder}/index")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's record id, payload digest and, for a revisit, the id of the response it refers to."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "payload_digest")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records_df = (
        pages.select(
            F.col("page_id").cast("bigint"),
            F.col("url").cast("string"),
            payload.alias("payload"),
        )
        .withColumn("payload_digest", F.sha2("payload", 256))
        .withColumn("record_id", record_id)
    )
    first_record_id = F.min(
        F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    )["record_id"]
    duplicate_payloads_df = (
        records_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(first_record_id.alias("response_id"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    joined_df = join_lookup(
        records_df, duplicate_payloads_df, "payload_digest", "left", weight="n_pages"
    )
    return joined_df.withColumn(
        "refers_to_record", F.nullif("response_id", "record_id")
    ).drop("response_id", "n_pages")


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def format_record(record: dict, date: str) -> bytes:
    """Serialize a WARC record. A response contains the full HTTP message, and a revisit only its headers."""
    payload = record["payload"]
    is_revisit = record["refers_to_record"] is not None
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            record["url"] or "about:blank", safe=string.punctuation
        ),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to_record"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(content: bytes) -> dict:
    """Parse a WARC record into its fields and payload."""
    header, _, body = content.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    page_id = fields.get("WARC-Page-ID")
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2],
    }


def read_archive(
    spark: SparkSession, folder: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read all records of an archive, or only those whose ``record_id`` or ``page_id`` is in ``keys_df``.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, ``refers_to_record``
    and ``payload``, which is empty for a revisit.
    """
    folder = FileSystem(spark).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
            with open_file(folder, bundle) as file:
                reader = FrameReader(file)
                for frame_index, entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    records = [
                        parse_record(
                            frame[entry["offset"] : entry["offset"] + entry["length"]]
                        )
                        for entry in entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    index_df = spark.read.parquet(f"{folder}/index")
    if keys_df is not None:
        index_df = index_df.join(
            keys_df,
            "record_id" if "record_id" in keys_df.columns else "page_id",
            "semi",
        )
    locations_df = index_df.select("bundle", "frame", "offset", "length")
    partitioned_df = locations_df.repartition(
        get_task_slots(spark), "bundle", F.floor(F.col("frame") / FRAMES_PER_RUN)
    )
    return partitioned_df.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
