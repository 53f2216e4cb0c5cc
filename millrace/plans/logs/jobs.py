"""Jobs for web log files. A log path is a text file, a directory or a glob pattern."""

from pyspark.sql import SparkSession

from millrace.operators.sets import subtract_rows
from millrace.plans.logs import lines
from millrace.plans.reports import Report
from millrace.sources.batches import KeyedTable
from millrace.sources.filesystem import get_input_files
from millrace.sources.text_files import read_lines, write_even_files, write_lines
from millrace.streaming.event_log import log_events, read_socket_lines
from millrace.streaming.rolled_files import ROLL_BYTES, write_rolled_files
from millrace.streaming.spool import read_spool_lines
from millrace.streaming.totals import upsert_totals


def merge_logs(spark: SparkSession, logs: list[str], output: str) -> None:
    """Merge multiple logs into a new directory, dropping header lines."""
    write_lines(lines.drop_headers(read_lines(spark, logs)), "line", output)


def compact_logs(
    spark: SparkSession, logs: list[str], output: str, *, files: int = 8
) -> Report:
    """Compact logs into evenly sized files, and report the file counts before and after."""
    logs_df = read_lines(spark, logs)
    write_even_files(logs_df, output, files)
    return {
        "files_before": len(get_input_files(logs_df)),
        "files_after": len(get_input_files(read_lines(spark, output))),
    }


def sample_logs(
    spark: SparkSession,
    logs: list[str],
    output: str,
    *,
    fraction: float = 0.1,
    seed: int = 123,
) -> None:
    """Sample the merged logs with replacement and write the result to a new directory."""
    # Text lines have no key to sample on, so the seed only reproduces a sample for the same input splits.
    merged = lines.drop_headers(read_lines(spark, logs))
    write_lines(
        merged.sample(withReplacement=True, fraction=fraction, seed=seed),
        "line",
        output,
    )


def intersect_logs(
    spark: SparkSession, first: str, second: str, output: str, *, hosts: bool = False
) -> None:
    """Write the lines, or only the hosts, that appear in both logs to a new directory."""
    intersect_fn = lines.common_hosts if hosts else lines.common_lines
    common = intersect_fn(read_lines(spark, first), read_lines(spark, second))
    write_lines(common, common.columns[0], output)


def subtract_logs(spark: SparkSession, log: str, earlier: str, output: str) -> None:
    """Write a log to a new directory, excluding lines that appear in an earlier log."""
    write_lines(
        subtract_rows(read_lines(spark, log), read_lines(spark, earlier)),
        "line",
        output,
    )


def parse_logs(
    spark: SparkSession,
    logs: list[str],
    output: str,
    *,
    separator: str = lines.SEPARATOR,
    schema: str = lines.SCHEMA,
) -> None:
    """Parse log requests into typed columns and write them as a Parquet table."""
    lines.parse_requests(read_lines(spark, logs), separator, schema).write.parquet(
        output
    )


def spool_logs(
    spark: SparkSession,
    spool: str,
    output: str,
    progress: str,
    *,
    roll_bytes: int = ROLL_BYTES,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> None:
    """Stream lines from a spool directory into rolling text files with exactly-once delivery."""
    stream_df = read_spool_lines(spark, spool, files_per_batch)
    write_rolled_files(
        stream_df, output, progress, roll_bytes, follow
    ).awaitTermination()


def get_host_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the per-host totals table maintained by ``track_hosts``."""
    return KeyedTable(spark, path, ["host"])


def track_hosts(
    spark: SparkSession,
    spool: str,
    table: str,
    progress: str,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    follow: bool = False,
) -> None:
    """Upsert running request and byte totals per host as log files arrive in a spool directory."""
    totals = lines.aggregate_by_host(read_spool_lines(spark, spool, files_per_batch))
    upsert_totals(
        totals, get_host_table(spark, table), progress, follow, state_partitions
    ).awaitTermination()


def log_socket_lines(
    spark: SparkSession, host: str, port: int, log: str, progress: str
) -> None:
    """Read from a TCP socket and log each line as an event until stopped."""
    log_events(
        read_socket_lines(spark, host, port), log, progress, follow=True
    ).awaitTermination()
