"""Tests that chunked encoding matches the sentencepiece library's encoding of whole texts."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millrace.llm.queries import sentence_piece_digests
from millrace.llm.sentence_pieces import DEFAULT_MODEL, decode_ids, encode_texts
from millrace.sources.tables import load_table
from tests.llm.corpora import edge_case_documents
from tests.support import assert_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.mark.parametrize("table_chunks", [0, 30, 100_000])
def test_ids_and_decoded_texts_match_sentencepiece(corpus, library, table_chunks):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 19,
        "▁",
        "\n",
        "\t",
        "a",
        "the",
        "ing",
        "12",
        "é",
        "漢",
        "😀",
        ".",
        "<unk>",
        "<0x0A>",
    ]
    rows = [
        *edge_case_documents(),
        *[(i, "".join(rng.choices(fragments, k=i % 30))) for i in range(600)],
    ]
    expected = [
        (doc_id, ids := library.encode(text or "", add_eos=True), library.decode(ids))
        for doc_id, text in rows
    ]
    assert_rows(
        encode_texts(corpus(rows), decode=True, table_chunks=table_chunks), expected
    )


def test_bos_token_and_standalone_decoding(corpus, table, library):
    encoded_df = encode_texts(
        corpus([(1, " two  words"), (2, None)]), add_start=True, add_end=False
    )
    expected = [
        (library.encode(text, add_bos=True), text) for text in (" two  words", "")
    ]
    assert_rows(encoded_df.select("ids", decode_ids(F.col("ids"))), expected)
    assert_rows(
        table([(None,), ([],)], "ids array<int>").select(decode_ids(F.col("ids"))),
        [("",), ("",)],
    )


def test_rejects_model_that_normalizes_text(corpus, library, tmp_path):
    # Append handcrafted protobuf bytes that enable the model's remove_extra_whitespaces option.
    (tmp_path / "tidy.model").write_bytes(
        library.serialized_model_proto() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError):
        encode_texts(corpus([]), str(tmp_path / "tidy.model"))


def test_empty_corpus(corpus):
    assert encode_texts(corpus([])).collect() == []


def test_query_matches_sentencepiece(spark, data_dir, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    rows = load_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_rows(
        sentence_piece_digests(spark, data_dir), [compute_digests(*row) for row in rows]
    )
