"""Read a spool directory as a stream, and start streaming queries that can resume from a checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from millrace.sources.delimited import CSV_DIALECT, EXPORT_FORMAT, unescape_text_columns

# By default, a micro-batch reads about one input split per core.
BATCH_BYTES_PER_CORE = 128 * 2**20


def _spool_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default Spark ignores files that are a week older than the newest, but every spooled file must be ingested.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_spool_lines(
    spark: SparkSession, spool_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each ``line`` of every file that arrives in a directory. Each file is processed once."""
    return (
        _spool_reader(spark, files_per_batch)
        .text(spool_dir)
        .withColumnRenamed("value", "line")
    )


def read_spool_records(
    spark: SparkSession,
    spool_dir: str,
    schema: StructType | str,
    header: bool,
    files_per_batch: int | None = None,
    escaped: bool = False,
) -> DataFrame:
    """Stream records, one per line, from every CSV file that arrives in a directory.

    Fields that contain line breaks require ``escaped`` files, as written by ``sources.delimited.write_export``.
    """
    reader = (
        _spool_reader(spark, files_per_batch).option("header", header).schema(schema)
    )
    return (
        unescape_text_columns(reader.options(**EXPORT_FORMAT).csv(spool_dir))
        if escaped
        else reader.options(**CSV_DIALECT).csv(spool_dir)
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, follow: bool
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_dir`` and resumes from it.

    The query stops after processing all available data, unless ``follow`` is set to keep it running.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer if follow else writer.trigger(availableNow=True)).start()
