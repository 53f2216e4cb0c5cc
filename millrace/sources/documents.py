"""Compact a directory of small documents into a single table to reduce storage and scan costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import count_lf_lines, tail_lines
from millrace.sources.text_files import read_contents

_SCHEMA = "file_name string, n_bytes bigint, content binary"
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#file_name": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class DocumentStore:
    """A Parquet table of documents. A Bloom filter on ``file_name`` lets lookups skip most of the data."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = spark.read.schema(_SCHEMA).parquet(path)

    @classmethod
    def ingest(cls, spark: SparkSession, input_dir: str, path: str) -> "DocumentStore":
        """Ingest each file in ``input_dir`` as one row of a new table at ``path``, without shuffling file contents.

        Following Spark's convention, files whose names start with a dot or an underscore are ignored.
        """
        df = read_contents(spark, input_dir).selectExpr(
            "file_name", "bigint(length(content)) AS n_bytes", "content"
        )
        df.write.options(**_BLOOM_FILTER_OPTIONS).parquet(path)
        return cls(spark, path)

    def listing(self) -> DataFrame:
        """Return each document's ``file_name`` and ``n_bytes`` without reading its content."""
        return self._table.select("file_name", "n_bytes")

    def tails(self, num_lines: int) -> DataFrame:
        """Return each UTF-8 document's name, size, line count and last ``num_lines`` lines."""
        text = F.col("content").cast("string")
        return self._table.select(
            "file_name",
            "n_bytes",
            count_lf_lines(text).alias("n_lines"),
            tail_lines(text, num_lines).alias("last_lines"),
        )

    def fetch(self, file_name: str) -> bytes:
        """Return a document's raw bytes. Raises ``KeyError`` if ``file_name`` is not found."""
        document = self._table.where(F.col("file_name") == file_name).first()
        if document is None:
            raise KeyError(file_name)
        return bytes(document["content"])
