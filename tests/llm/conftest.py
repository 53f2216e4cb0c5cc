"""Fixtures for the LLM training data tests."""

import pytest
from pyspark.sql import functions as F

from millrace.llm import shared_keys
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.pii_model import fit_span_model
from tests.llm.corpora import CLASHING_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def corpus(table):
    """Build a DataFrame with three partitions and extra columns that expose name collisions."""

    def build_corpus(rows, schema=DOCUMENT_SCHEMA):
        return (
            table(rows, schema)
            .withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))
            .repartition(3)
        )

    return build_corpus


@pytest.fixture
def many_shuffles(monkeypatch):
    """Force the large-corpus path for key counting: many blocks, with records routed through multiple shuffles."""
    monkeypatch.setattr(shared_keys, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(shared_keys, "MAX_FAN_OUT_BITS", 2)


@pytest.fixture(scope="session")
def span_model(spark):
    return fit_span_model(generate_synthetic_examples(spark))
