"""Test that edge-case arguments produce a well-defined result or a clear error."""

import pytest
from pyspark.sql import functions as F

from millrace.llm.fingerprints import compute_fingerprints
from millrace.llm.mixing import cycling_weights, with_copy_counts
from millrace.llm.sentence_pieces import decode_ids


def test_compute_fingerprints_rejects_zero_samples(corpus):
    with pytest.raises(ValueError, match="at least one sample"):
        compute_fingerprints(corpus([(1, "a")]), samples=0)


def test_with_copy_counts_rejects_fan_in_below_two(corpus):
    with pytest.raises(ValueError, match="at least two branches"):
        with_copy_counts(
            corpus([(1, "a")]).withColumn("source", F.lit("s")),
            cycling_weights(1),
            fan_in=1,
        )


def test_decode_ids_skips_nulls(table):
    ids_df = table(
        [(0, [500, 600]), (1, [500, None, 600]), (2, None)], "row int, ids array<int>"
    )
    texts = dict(ids_df.select("row", decode_ids(F.col("ids"))).collect())
    assert texts[0] == texts[1] != "" and texts[2] == ""
