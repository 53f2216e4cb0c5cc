"""Log every line of a stream as an event, for inspecting incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.streaming.spool import start

EVENT_SCHEMA = "received_at timestamp, n_bytes int, body string"


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream each ``line`` received from a TCP socket. Spark opens the connection when the query starts.

    A connection has a single reader and cannot be replayed after a restart. Use a spool directory in production.
    """
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port)
        .load()
        .withColumnRenamed("value", "line")
    )


def as_events(lines_df: DataFrame) -> DataFrame:
    """Convert each line to an event with its micro-batch timestamp, size in bytes and full body."""
    return lines_df.select(
        F.current_timestamp().alias("received_at"),
        F.octet_length("line").alias("n_bytes"),
        F.col("line").alias("body"),
    )


def log_events(
    lines_df: DataFrame, log_dir: str, checkpoint_dir: str, follow: bool = False
) -> StreamingQuery:
    """Append one JSON line per event to ``log_dir``."""
    return start(
        as_events(lines_df).writeStream.format("json").option("path", log_dir),
        checkpoint_dir,
        follow,
    )


def read_event_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the events logged so far."""
    return spark.read.schema(EVENT_SCHEMA).json(log_dir)
