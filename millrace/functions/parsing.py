"""Parse typed values from dirty strings. Malformed input returns null instead of failing the job.

Each cast is guarded by a regex. This keeps the accepted syntax independent of the session's ANSI mode and
avoids the cost of Spark throwing and catching an exception for every invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

from millrace.functions.columns import ColumnOrName, as_column

INTEGER = r"[+-]?+[0-9]++"
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
NUMBER = rf"{DECIMAL}(?:[eE]{INTEGER})?+"

_PADDED_NUMBER = rf"\s*+{NUMBER}\s*+"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(
    text: ColumnOrName, pattern: str, data_type: DataType | str
) -> Column:
    """Cast a string to ``data_type``, returning null if it does not match the pattern or the cast fails."""
    return F.when(is_full_match(text, pattern), as_column(text).try_cast(data_type))


def to_integer(text: ColumnOrName, data_type: DataType | str = "int") -> Column:
    """Parse an integer from ASCII digits with an optional sign, ignoring surrounding whitespace."""
    return cast_if_matches(text, rf"\s*+{INTEGER}\s*+", data_type)


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign and exponent, ignoring surrounding whitespace."""
    return finite_or_null(cast_if_matches(text, _PADDED_NUMBER, "double"))


def to_numbers(texts: ColumnOrName, default: float) -> Column:
    """Parse each array element like ``to_number``, replacing null results with ``default``."""
    numbers = F.transform(
        texts, lambda text: cast_if_matches(text, _PADDED_NUMBER, "double")
    )
    return F.transform(
        numbers, lambda number: F.coalesce(finite_or_null(number), F.lit(default))
    )


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    # Infinity minus itself is NaN. Unlike a conditional, this lets Spark evaluate ``number`` only once.
    return F.nanvl(number + (number - number), F.lit(None))


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, using the parsers above where applicable. Dates must be ``yyyy-MM-dd``."""
    if isinstance(data_type, StringType):
        return as_column(text)
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return to_number(text)
    if isinstance(data_type, DateType):
        return cast_if_matches(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", data_type)
    return as_column(text).try_cast(data_type)
