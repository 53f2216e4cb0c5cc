"""Maintain the running totals of a stream in a table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.session import changed_setting, get_shuffle_partitions
from millrace.sources.batches import KeyedTable
from millrace.streaming.spool import start


def upsert_totals(
    totals_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    follow: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation after each micro-batch.

    Totals are kept in Spark's state store, and rows are partially aggregated before reaching it, so a hot
    key is not a bottleneck. There is no watermark, so late data is always counted. Upserts are idempotent:
    a batch replayed after a restart writes the same totals again.

    Every batch commits each of the ``state_partitions``, so about one per core is best. The partition count is
    fixed by the first run and defaults to the session's shuffle partitions.
    """
    spark = totals_df.sparkSession
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    # A streaming query copies the session config when it starts.
    with changed_setting(
        spark,
        "spark.sql.shuffle.partitions",
        state_partitions or get_shuffle_partitions(spark),
    ):
        return start(writer, checkpoint_dir, follow)
