"""Employee department assignment periods."""

from pyspark.sql import DataFrame

from millrace.operators.grouping import max_per_key, filter_max_rows

_PERIOD_COLUMNS = ("from_date", "to_date")


def get_latest_dates(assignments: DataFrame) -> DataFrame:
    """Return the latest ``from_date`` and latest ``to_date`` per employee, computed independently."""
    return max_per_key(assignments, "emp_no", _PERIOD_COLUMNS)


def current(assignments: DataFrame) -> DataFrame:
    """Return assignments matching both of the employee's latest dates. An employee may have zero or more matches."""
    return filter_max_rows(assignments, "emp_no", _PERIOD_COLUMNS)


def create_views(assignments: DataFrame) -> None:
    """Offer ``latest_assignment_dates`` and ``current_assignments`` to SQL queries."""
    get_latest_dates(assignments).createOrReplaceTempView("latest_assignment_dates")
    current(assignments).createOrReplaceTempView("current_assignments")
