"""Table schemas and integrity constraints for the staff database."""

from millrace.operators.constraints import ForeignKey, NotNull, OneOf, Table, Unique

_EMPLOYEE_FK = ForeignKey("employee_exists", ("emp_no",), "employees")
_DEPARTMENT_FK = ForeignKey("department_exists", ("dept_no",), "departments")


def _primary_key(*columns: str) -> Unique:
    return Unique("primary_key", columns)


TABLES = (
    Table(
        "departments",
        {"dept_no": "string", "dept_name": "string"},
        (NotNull(), _primary_key("dept_no"), Unique("unique_name", ("dept_name",))),
    ),
    Table(
        "employees",
        {
            "emp_no": "bigint",
            "birth_date": "date",
            "first_name": "string",
            "last_name": "string",
            "gender": "string",
            "hire_date": "date",
        },
        (NotNull(), _primary_key("emp_no"), OneOf("gender", "gender", ("M", "F"))),
    ),
    Table(
        "dept_manager",
        {
            "emp_no": "bigint",
            "dept_no": "string",
            "from_date": "date",
            "to_date": "date",
        },
        (NotNull(), _primary_key("emp_no", "dept_no"), _EMPLOYEE_FK, _DEPARTMENT_FK),
    ),
    Table(
        "titles",
        {"emp_no": "bigint", "title": "string", "from_date": "date", "to_date": "date"},
        (
            NotNull(optional=("to_date",)),
            _primary_key("emp_no", "title", "from_date"),
            _EMPLOYEE_FK,
        ),
    ),
    Table(
        "salaries",
        {"emp_no": "bigint", "salary": "int", "from_date": "date", "to_date": "date"},
        (NotNull(), _primary_key("emp_no", "from_date"), _EMPLOYEE_FK),
    ),
)
