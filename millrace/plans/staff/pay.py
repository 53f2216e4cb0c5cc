"""Compute current salary statistics directly from SQL dump tuples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import is_full_match
from millrace.plans.staff.schema import TABLES

OPEN_END_DATE = "9999-01-01"


def build_pay_report(tuples: DataFrame) -> DataFrame:
    """Return the employee count and the total and mean salary per ``title`` and ``gender``.

    Only employees with a current title and salary are included. Values are compared as strings, and a salary must be
    one to nine digits. If an employee has several matching tuples in a table, the first in the dump is used.
    The three tables are combined in a single aggregation, with partial aggregation before the shuffle.
    """
    tables_by_name = {table.name: table for table in TABLES}
    employees = tables_by_name["employees"]
    titles = tables_by_name["titles"]
    salaries = tables_by_name["salaries"]
    is_valid_current_salary = (
        salaries.field("to_date") == OPEN_END_DATE
    ) & is_full_match(salaries.field("salary"), "[0-9]{1,9}")
    field_sources = {
        "gender": (employees.holds_tuple(), employees),
        "title": (
            titles.holds_tuple() & (titles.field("to_date") == OPEN_END_DATE),
            titles,
        ),
        "salary": (salaries.holds_tuple() & is_valid_current_salary, salaries),
    }

    def get_first_match(name: str) -> Column:
        condition, table = field_sources[name]
        return F.min(
            F.when(condition, F.struct("line_id", table.field(name).alias(name)))
        ).alias(name)

    emp_no = employees.field("emp_no")
    salary = F.col("salary.salary").cast("bigint")
    return (
        tuples.where(
            F.col("table_name").isin(employees.name, titles.name, salaries.name)
        )
        .groupBy(emp_no.alias("emp_no"))
        .agg(*map(get_first_match, field_sources))
        .dropna()
        .groupBy("title.title", "gender.gender")
        .agg(F.count("*"), F.sum(salary), F.avg(salary))
        .toDF("title", "gender", "n_employees", "total_salary", "mean_salary")
    )
