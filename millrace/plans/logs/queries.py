"""Queries over the ``web_logs`` table, which contains July and August logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.sampling import sample_with_replacement
from millrace.operators.sets import subtract_rows
from millrace.plans.logs import lines
from millrace.session import new_scratch_path
from millrace.sources.tables import load_table, row_position_hash
from millrace.sources.text_files import read_lines, write_even_files

EARLIER, LATER = "july", "august"


def _load_monthly_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    logs = load_table(spark, data_dir, "web_logs")
    earlier_df, later_df = (
        logs.where(F.col("log_name") == name).select("line")
        for name in (EARLIER, LATER)
    )
    return earlier_df, later_df


def _load_merged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = load_table(spark, data_dir, "web_logs")
    return lines.drop_headers(logs.where(F.col("log_name").isin(EARLIER, LATER)))


def log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines from both months, excluding headers."""
    return _load_merged_logs(spark, data_dir).select("line")


def log_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 123
) -> DataFrame:
    """Return a deterministic sample of the merged logs, drawn with replacement."""
    return sample_with_replacement(
        _load_merged_logs(spark, data_dir),
        [row_position_hash("web_logs")],
        fraction,
        seed,
    ).select("line")


def log_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that appear in both July and August."""
    return lines.common_lines(*_load_monthly_logs(spark, data_dir))


def log_common_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts that appear in both July and August."""
    return lines.common_hosts(*_load_monthly_logs(spark, data_dir))


def log_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the August lines that do not appear in the July log."""
    earlier_df, later_df = _load_monthly_logs(spark, data_dir)
    return subtract_rows(later_df, earlier_df)


def log_parse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into typed columns, including the field count of the raw line."""
    logs = load_table(spark, data_dir, "web_logs")
    return lines.parse_requests(logs.select("log_name", "line")).drop("logname")


def log_file_compaction(
    spark: SparkSession, data_dir: str, num_files: int = 8
) -> DataFrame:
    """Compact the logs into evenly sized text files and return each line with its output file number."""
    output_dir = new_scratch_path(spark, "compacted-logs")
    write_even_files(load_table(spark, data_dir, "web_logs"), output_dir, num_files)
    file_no = F.split_part("_metadata.file_name", F.lit("-"), F.lit(2)).cast("int")
    return read_lines(spark, output_dir).select(file_no.alias("file_no"), "line")
