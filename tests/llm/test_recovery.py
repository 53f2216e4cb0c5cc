"""Results stay the same when part of every shuffle is lost and computed again, as after the loss of an executor."""

import pytest
from pyspark.sql import DataFrame

from millrace.llm import queries
from millrace.llm.fingerprints import compute_fingerprints
from millrace.sources.tables import load_table
from tests.support import assert_rows, data_folder


def document_fingerprints(spark, data_dir):
    return compute_fingerprints(load_table(spark, data_dir, "documents"))


SHUFFLING_QUERIES = [
    queries.quality_verdicts,
    queries.similar_document_groups,
    queries.quality_scores,
    queries.archived_pages,
    queries.source_mix,
    queries.sentence_piece_digests,
    queries.token_file_digests,
    queries.repeated_passages,
    document_fingerprints,
]


def drop_half_of_shuffle_outputs(df: DataFrame) -> int:
    """Run the shuffles of a table's plan, forget the output of every other task, and count the outputs lost."""
    context = df.sparkSession.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    executor = context.env().blockManager().shuffleServerId()
    first = context.newShuffleId()
    df._jdf.queryExecution().executedPlan().execute()
    lost = 0
    for shuffle in range(first, context.newShuffleId()):
        outputs = tracker.getNumAvailableOutputs(shuffle)
        for task in range(0, outputs, 2):
            tracker.unregisterMapOutput(shuffle, task, executor)
        lost += outputs - tracker.getNumAvailableOutputs(shuffle)
    return lost


@pytest.mark.parametrize("query", SHUFFLING_QUERIES, ids=lambda query: query.__name__)
def test_lost_shuffle_outputs_change_no_row(spark, monkeypatch, query):
    undisturbed = query(spark, data_folder("sf0.01"))
    expected, losses = undisturbed.collect(), []

    def after_a_loss(action):
        def run(df):
            losses.append(drop_half_of_shuffle_outputs(df))
            return action(df)

        return run

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            type(undisturbed), name, after_a_loss(getattr(type(undisturbed), name))
        )
    assert_rows(query(spark, data_folder("sf0.01")), expected)
    assert expected and sum(losses) > 0
