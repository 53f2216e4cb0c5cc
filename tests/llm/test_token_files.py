"""Exact round-trip tests for token files and their Elias-Fano encoding."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm.elias_fano import EliasFanoSequence, encode_elias_fano
from millrace.llm.queries import token_file_digests
from millrace.llm.token_files import (
    DEFAULT_TOKENIZER,
    TokenFile,
    read_token_files,
    write_token_files,
)
from millrace.session import changed_setting
from millrace.sources.tables import load_table
from tests.llm.corpora import edge_case_documents
from tests.support import assert_rows


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_in_file_order(rows, name=DEFAULT_TOKENIZER, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), min_size=1, max_size=700)
)
def test_elias_fano_round_trips_sorted_integers(values):
    values = np.array(sorted(values), np.uint64)
    indices = np.arange(len(values))[::-1]
    assert np.array_equal(
        EliasFanoSequence(encode_elias_fano(values)).select(indices), values[indices]
    )


def test_encoded_boundary_size_is_near_entropy_bound():
    boundaries = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 20_000)).astype(
        np.uint64
    )
    encoded = encode_elias_fano(boundaries)
    assert np.array_equal(
        EliasFanoSequence(encoded).select(np.arange(len(boundaries))), boundaries
    )
    assert 8 * len(encoded) / len(boundaries) < 2.3 + np.log2(1000)


@pytest.mark.parametrize(
    ("name", "end_id"), [(DEFAULT_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_cases_round_trip_across_multiple_files(
    spark, corpus, tmp_path, name, end_id
):
    rng = random.Random(0)
    fragments = [
        " ",
        "\n",
        " ",
        "́",
        "e",
        "The",
        "'s",
        "'",
        "12",
        "Σ",
        "漢",
        "😀",
        "!",
        "<|endoftext|>",
    ]
    rows = [
        *edge_case_documents(),
        *[(i, "".join(rng.choices(fragments, k=i % 30))) for i in range(-300, 300)],
    ]
    with (
        changed_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 20),
        changed_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        write_token_files(
            corpus(rows),
            f"{tmp_path}/out",
            tokenizer_path(name),
            end_id,
            file_tokens=500,
        )
    assert len(list(tmp_path.glob("out/*.tokens"))) > 10
    assert_rows(
        read_token_files(spark, f"{tmp_path}/out"),
        tokenize_in_file_order(rows, name, end_id),
    )


def test_reads_documents_by_index_and_ignores_orphan_files(spark, corpus, tmp_path):
    write_token_files(corpus(edge_case_documents()), f"{tmp_path}/out")
    (path,) = tmp_path.glob("out/*.tokens")
    expected = list(tokenize_in_file_order(edge_case_documents()))
    assert [ids.tolist() for ids in TokenFile(pa.BufferReader(path.read_bytes()))] == [
        row[3] for row in expected
    ]

    # Simulate a truncated file left behind by a failed executor.
    path.with_stem("lost").write_bytes(path.read_bytes()[:100])
    assert_rows(read_token_files(spark, f"{tmp_path}/out"), expected)
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(path.with_stem("lost").read_bytes()))


@pytest.mark.parametrize("tables", ["data_dir", "empty_dir"])
def test_query_matches_reference_tokenizer(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = load_table(spark, input_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in tokenize_in_file_order(rows)
    ]
    assert_rows(token_file_digests(spark, input_dir), expected)
