"""Positional operators that use the storage order of rows, for tables without a key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup
from millrace.operators.materialize import Snapshot, snapshot
from millrace.operators.ordering import with_running_sums


def with_position(
    df: DataFrame, name: str = "row_index", run: Column | None = None
) -> DataFrame:
    """Add a 0-based row index in storage order, without sorting.

    ``run`` identifies and orders the contiguous runs of rows that tasks read, and defaults to the
    partition ID. The rows are checkpointed first, so task retries cannot change their order.
    """
    return _assign_positions(_snapshot_with_ids(df, run), name)


def zip_by_position(
    left: DataFrame, right: DataFrame, name: str = "row_index"
) -> DataFrame:
    """Join two DataFrames by row position in storage order. Raises ``ValueError`` if their row counts differ."""
    left_snapshot = _snapshot_with_ids(left)
    right_snapshot = _snapshot_with_ids(right)
    if left_snapshot.rows != right_snapshot.rows:
        raise ValueError(
            f"Cannot pair a list of {left_snapshot.rows} rows with one of {right_snapshot.rows}"
        )
    return _assign_positions(left_snapshot, name).join(
        _assign_positions(right_snapshot, name), name
    )


def _snapshot_with_ids(df: DataFrame, run: Column | None = None) -> Snapshot:
    run = F.spark_partition_id() if run is None else run
    return snapshot(
        df.withColumns({"_run": run, "_serial": F.monotonically_increasing_id()})
    )


def _assign_positions(table: Snapshot, name: str) -> DataFrame:
    """Convert row IDs to global positions. IDs are consecutive within a run, so one offset per run is enough."""
    run_stats = table.frame.groupBy("_run").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    run_ends = with_running_sums(snapshot(run_stats), ["_run"], {"_end": "_size"})
    offsets = run_ends.select(
        "_run", (F.col("_end") - 1 - F.col("_last")).alias("_shift")
    )
    position = (F.col("_serial") + F.col("_shift")).alias(name)
    return (
        join_lookup(table.frame, offsets, "_run")
        .select(position, "*")
        .drop("_run", "_serial", "_shift")
    )
