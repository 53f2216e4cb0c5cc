"""End-to-end tests that check the output of each corpus pipeline stage. All PII here is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.sources.tables import load_table
from tests.llm.corpora import replace_random_words, junk, edge_case_documents, prose
from tests.support import data_folder


@pytest.fixture(autouse=True)
def fitted_once(monkeypatch, span_model):
    monkeypatch.setattr(corpus_pipeline, "fit_span_model", lambda examples: span_model)


def test_each_stage_transforms_previous_stage_output(spark, corpus, table, tmp_path):
    rng = random.Random(0)
    good_rows = [(i, prose(rng, 150)) for i in range(100)]
    bad_rows = [(i, junk(rng, 150)) for i in range(100, 180)]
    injected_rows = [
        (200, good_rows[0][1]),
        (201, replace_random_words(rng, good_rows[1][1], 1)),
        (202, f"{prose(rng, 150)} alex@example.com"),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in good_rows + bad_rows]
    table(labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    source = F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3))
    docs_df = corpus([*good_rows, *bad_rows, *injected_rows, *edge_case_documents()])
    docs_df = docs_df.withColumns(
        {"source": source, "n_chars": F.length("text").cast("bigint")}
    )

    input_dtypes, outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        outputs.append(docs_df.collect())

    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )
    assert {doc_id for doc_id in filtered if doc_id in range(1000)} == {
        *range(100),
        200,
        201,
        202,
    }
    assert {doc_id for doc_id in deduplicated if doc_id in range(1000)} == {
        *range(100),
        202,
    }
    assert redacted == deduplicated and deduplicated[1009] == 1
    (redacted_row,) = [row for row in outputs[2] if row.doc_id == 202]
    assert redacted_row.text.endswith(" <EMAIL>") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert (
        set(mixed) < set(redacted)
        and 1 < max(mixed[doc_id] for doc_id in range(100)) <= 3
    )
    assert encoded == mixed


@pytest.mark.parametrize("has_rows", [True, False])
def test_pipeline_runs_from_data_directory(spark, tmp_path, has_rows):
    for name in ("documents", "labels"):
        source_df = load_table(spark, data_folder("sf0.001"), name)
        source_df.where(F.lit(has_rows)).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(rows) == has_rows and all(
        row.n_tokens == len(row.ids) and row.ids[-1] == 2 for row in rows
    )
