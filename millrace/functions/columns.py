"""Small helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), func)[0]


def null_safe_isin(column: ColumnOrName, values: Sequence) -> Column:
    """Test membership like ``isin``, but never return null. ``None`` in ``values`` matches null."""
    column = as_column(column)
    is_member = column.isin([value for value in values if value is not None])
    return F.when(column.isNull(), None in values).otherwise(is_member)


def sort_key(columns: Iterable[ColumnOrName]) -> Column:
    """Build a composite sort key that compares the columns in order: ascending, nulls first."""
    return F.struct(
        *[as_column(column).alias(f"k{i}") for i, column in enumerate(columns)]
    )


def nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Return sort expressions that order nulls last for each column."""
    return [
        sort_expr
        for column in map(as_column, columns)
        for sort_expr in (column.isNull(), column)
    ]


def array_literal(values: Sequence, element_type: DataType | str) -> Column:
    """Build an array literal, passing it to Spark in a single call regardless of its length."""
    schema = (
        f"array<{element_type}>"
        if isinstance(element_type, str)
        else ArrayType(element_type)
    )
    return F.from_json(F.lit(json.dumps(list(values), default=str)), schema)
