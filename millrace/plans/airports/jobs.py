"""Jobs that process airport list files."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import count_quoted_fields, join_fields
from millrace.plans.airports import geography
from millrace.plans.airports.files import read_code_list, read_world_list
from millrace.plans.reports import Report, collect_single_row
from millrace.sources.delimited import write_delimited
from millrace.sources.text_files import read_lines, write_lines


def list_northern_airports(
    spark: SparkSession, airports: str, output: str, *, latitude: float = 40.0
) -> Report:
    """Write 'name, latitude' for the airports north of a latitude, and report input line and field counts."""
    northern_df = geography.filter_north_of(read_world_list(spark, airports), latitude)
    write_lines(northern_df, join_fields(northern_df.columns, ", "), output)
    n_fields = F.coalesce(F.sum(count_quoted_fields("line")), F.lit(0))
    return collect_single_row(
        read_lines(spark, airports).agg(
            F.count("*").alias("n_lines"), n_fields.alias("n_fields")
        )
    )


def list_country_airports(
    spark: SparkSession, airports: str, output: str, country: str
) -> None:
    """Write 'name, city, country' for each airport in the given country."""
    write_lines(
        geography.format_country_airports(read_world_list(spark, airports), country),
        "line",
        output,
    )


def list_state_airports(
    spark: SparkSession, airports: str, output: str, states: list[str]
) -> None:
    """Filter an airport code list to the given states and write the result as TSV."""
    write_delimited(
        geography.filter_by_states(read_code_list(spark, airports), states),
        output,
        "\t",
        header=True,
    )
