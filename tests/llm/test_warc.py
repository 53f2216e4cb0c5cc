"""Tests for WARC archives: exact round trips, compatibility with other readers, and random access."""

import hashlib
import io
import random
import re
import struct

import pyarrow as pa
import pytest
import zstandard

from millrace.llm import sql
from millrace.llm.queries import archived_pages
from millrace.llm.seekable import FrameReader
from millrace.llm.warc import read_archive, write_archive
from tests.llm.corpora import prose
from tests.support import assert_matches_sql, assert_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def edge_case_pages():
    rng = random.Random(0)
    # The second payload is crafted to mimic a WARC record boundary.
    payloads = [
        None,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "",
        "x" * 99,
        "é" * 50,
        prose(rng, 50_000),
        "😀\x00",
    ]
    return [
        *[(i, f"https://example.com/{i}", prose(rng, 40)) for i in range(100, 160)],
        *[
            (page_id, "https://example.com/", html)
            for page_id, html in enumerate(payloads * 3)
        ],
        (4, "https://example.com/", "é" * 50),
        (None, None, "é" * 50),
        (-1, "https://example.com/a b\r\nX: é", "odd url"),
    ]


@pytest.fixture(scope="module")
def archive(corpus, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    write_archive(
        corpus(edge_case_pages(), PAGE_SCHEMA),
        str(archive_dir),
        frame_bytes=2000,
        bundle_bytes=3000,
    )
    return archive_dir


def test_all_payloads_round_trip(spark, archive):
    records = read_archive(spark, str(archive)).collect()
    payloads_by_id = {record.record_id: bytes(record.payload) for record in records}
    payloads = [
        payloads_by_id[record.refers_to_record or record.record_id]
        for record in records
    ]
    expected = [
        (page_id, (html or "").encode()) for page_id, _, html in edge_case_pages()
    ]
    assert sorted(
        zip((record.page_id for record in records), payloads), key=repr
    ) == sorted(expected, key=repr)
    assert [record.payload_digest for record in records] == [
        hashlib.sha256(payload).hexdigest() for payload in payloads
    ]
    assert {
        record.page_id for record in records if record.record_type == "revisit"
    } == {11, 12, 18, 19, None}


def test_fetches_records_by_page_id_or_record_id(spark, table, archive):
    fetched_df = read_archive(
        spark, str(archive), table([(-1,), (130,), (9999,)], "page_id bigint")
    )
    expected = [
        (-1, "https://example.com/a%20b%0D%0AX:%20%C3%A9"),
        (130, "https://example.com/130"),
    ]
    assert_rows(fetched_df.select("page_id", "url"), expected)
    assert_rows(
        read_archive(spark, str(archive), fetched_df.select("record_id")).select(
            "page_id", "url"
        ),
        expected,
    )


def test_bundles_are_valid_zstandard_with_seek_table(archive):
    bundles = [path.read_bytes() for path in archive.glob("*.warc.zst")]
    n_records = 0
    for bundle in bundles:
        n_frames, _, magic = struct.unpack("<IBI", bundle[-9:])
        frame_sizes = list(struct.iter_unpack("<II", bundle[-9 - 8 * n_frames : -9]))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(bundle), read_across_frames=True)
            .read()
        )
        assert magic == 0x8F92EAB1
        assert tuple(map(sum, zip(*frame_sizes))) == (
            len(bundle) - 17 - 8 * n_frames,
            len(decompressed),
        )
        while decompressed:
            header = re.match(
                rb"WARC/1\.1\r\n(?:[\w-]+: [ -~]+\r\n)+Content-Length: (\d+)\r\n\r\n",
                decompressed,
            )
            decompressed = decompressed[header.end() + int(header[1]) + 4 :]
            n_records = n_records + 1
    assert len(bundles) > 3 and n_records == len(edge_case_pages())


def test_rejects_truncated_bundle_and_existing_archive(corpus, archive):
    with pytest.raises(ValueError):
        FrameReader(pa.BufferReader(next(archive.glob("*.zst")).read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_archive(corpus([], PAGE_SCHEMA), str(archive))


@pytest.mark.parametrize("rows", [edge_case_pages(), []], ids=["odd", "empty"])
def test_query_matches_reference_sql(spark, corpus, tmp_path, no_broadcasts, rows):
    corpus(rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), sql.ARCHIVED_PAGES, str(tmp_path)
    )
