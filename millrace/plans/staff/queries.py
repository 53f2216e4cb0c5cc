"""Queries on the ``sql_dump_lines`` and ``dept_emp`` tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.constraints import find_violations
from millrace.plans.staff import assignments
from millrace.plans.staff.pay import build_pay_report
from millrace.plans.staff.schema import TABLES
from millrace.sources.sql_dump import parse_dump_tuples, validate_tuples
from millrace.sources.tables import load_table


def sql_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each complete tuple in the dump into its table name and values."""
    return parse_dump_tuples(load_table(spark, data_dir, "sql_dump_lines"))


def dump_rejected_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuples that a load sets aside, and why: cut, of an unknown table, or of the wrong length or type."""
    validated = validate_tuples(load_table(spark, data_dir, "sql_dump_lines"), TABLES)
    return validated.dropna(subset="reason").select(
        "line_id", "file_name", "table_name", "reason", "line"
    )


def staff_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all key, not-null and value constraint violations in the dump."""
    return find_violations(sql_dump_load(spark, data_dir), TABLES)


def staff_pay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current salaries in the dump by title and gender."""
    return build_pay_report(sql_dump_load(spark, data_dir))


def latest_assignment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest assignment start date and latest end date per employee."""
    return assignments.get_latest_dates(load_table(spark, data_dir, "dept_emp"))


def current_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's current or most recent department."""
    return assignments.current(load_table(spark, data_dir, "dept_emp"))
