"""Export predictions as flat files for tools that cannot read multi-file tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.materialize import checkpoint
from millrace.operators.sets import union_by_name
from millrace.sources.delimited import write_delimited
from millrace.sources.layout import partition_into_sorted_files
from millrace.sources.text_files import read_numbered_lines, write_lines

EXPORT_NAMES = ("predictions", "labels", "pairs")


def write_predictions(scored: DataFrame, export_dir: str, num_files: int = 1) -> None:
    """Write the ``predictions``, ``labels`` and ``pairs`` (with header) directories, one line per page in ID order.

    By default, each is a single file written by one task, regardless of size. Increase ``num_files`` to parallelize.
    """
    values = scored.selectExpr(
        "urlid", "double(prediction) AS prediction", "double(label) AS label"
    )
    sorted_df = checkpoint(
        partition_into_sorted_files(values, ["urlid"], num_files)
    ).drop("urlid")
    write_lines(sorted_df, "prediction", f"{export_dir}/predictions")
    write_lines(sorted_df, "label", f"{export_dir}/labels")
    write_delimited(sorted_df, f"{export_dir}/pairs", header=True)


def read_predictions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read each exported ``line`` with its ``export_name`` and 1-based ``line_no``."""

    def read_export(name: str) -> DataFrame:
        lines = read_numbered_lines(spark, f"{export_dir}/{name}")
        return lines.select(
            F.lit(name).alias("export_name"),
            (F.col("line_id") + 1).alias("line_no"),
            "line",
        )

    return union_by_name(*map(read_export, EXPORT_NAMES))
