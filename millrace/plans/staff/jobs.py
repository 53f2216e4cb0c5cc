"""Jobs that process the staff database's SQL dumps and tables.

To process another database's dump, set ``declarations`` to the path of a JSON file readable by ``tables_from_json``.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.operators.constraints import Table, find_violations, tables_from_json
from millrace.operators.joins import join_lookup
from millrace.plans.reports import Report
from millrace.plans.staff.assignments import create_views
from millrace.plans.staff.pay import build_pay_report
from millrace.plans.staff.schema import TABLES
from millrace.sources.delimited import write_delimited
from millrace.sources.filesystem import FileSystem
from millrace.sources.sql_dump import (
    REJECTED,
    parse_dump_tuples,
    read_dump_table,
    write_dump_tables,
)
from millrace.sources.text_files import read_numbered_lines


def _load_table_definitions(
    spark: SparkSession, declarations: str | None
) -> Sequence[Table]:
    return (
        tables_from_json(FileSystem(spark).read_note(declarations))
        if declarations
        else TABLES
    )


def load_dump(
    spark: SparkSession, dumps: str, output: str, *, declarations: str | None = None
) -> Report:
    """Load dump files into typed tables and quarantine invalid tuples. A rerun overwrites the tables."""
    tables = _load_table_definitions(spark, declarations)
    write_dump_tables(read_numbered_lines(spark, dumps), tables, output)
    return {
        name: read_dump_table(spark, output, name).count()
        for name in [*(table.name for table in tables), REJECTED]
    }


def check_dump(
    spark: SparkSession, dumps: str, output: str, *, declarations: str | None = None
) -> Report:
    """Write dump tuples that violate a constraint to a Parquet table, and report violation counts per rule."""
    FileSystem(spark).require_absent(output)
    lines = read_numbered_lines(spark, dumps)
    violations = find_violations(
        parse_dump_tuples(lines), _load_table_definitions(spark, declarations)
    )
    join_lookup(lines, violations, "line_id").write.parquet(output)
    return dict(spark.read.parquet(output).groupBy("rule_name").count().collect())


def report_pay(spark: SparkSession, dumps: str, output: str) -> None:
    """Read dump files and write a CSV report of current salaries by title and gender."""
    FileSystem(spark).require_absent(output)
    report = build_pay_report(parse_dump_tuples(read_numbered_lines(spark, dumps)))
    write_delimited(report.orderBy("title", "gender"), output, header=True)


def find_current_departments(spark: SparkSession, periods: str, output: str) -> None:
    """Read assignment periods from Parquet, register temporary views, and write each employee's current department."""
    FileSystem(spark).require_absent(output)
    create_views(spark.read.parquet(periods))
    spark.table("current_assignments").write.parquet(output)
