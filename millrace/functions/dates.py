"""Date and time expressions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.parsing import INTEGER, cast_if_matches

# Fallback for a missing or unparseable year.
DEFAULT_YEAR = 1900

# Inclusive hour range for each part of the day. All other hours count as night.
DAY_PARTS = {
    "morning": (7, 11),
    "lunch": (12, 13),
    "afternoon": (14, 17),
    "evening": (18, 22),
}
NIGHT = "night"


def parse_compact_timestamp(text: ColumnOrName, year: int) -> Column:
    """Parse ``MMddHHmm`` as a local timestamp in ``year``. The leading zero is optional."""
    digits = cast_if_matches(text, "[0-9]{7,8}", "int")
    month, day, hour, minute = [
        (digits / 100**exponent).cast("int") % 100 for exponent in (3, 2, 1, 0)
    ]
    return F.try_make_timestamp_ntz(F.lit(year), month, day, hour, minute, F.lit(0))


def trailing_year(text: ColumnOrName, default: int = DEFAULT_YEAR) -> Column:
    """Parse the year from the last four characters of a date like ``01-Jan-1995``, falling back to ``default``."""
    return F.coalesce(
        cast_if_matches(F.right(text, F.lit(4)), INTEGER, "int"), F.lit(default)
    )


def hour_of_epoch(seconds: ColumnOrName) -> Column:
    """Return the UTC hour for Unix epoch seconds of any magnitude or sign, or 0 for null."""
    return F.coalesce((F.pmod(seconds, F.lit(24 * 3600)) / 3600).cast("int"), F.lit(0))


def time_of_day(hour: ColumnOrName) -> Column:
    """Map an hour to its time-of-day label."""
    hour = as_column(hour)
    cases = [
        F.when(hour.between(start, end), name)
        for name, (start, end) in DAY_PARTS.items()
    ]
    return F.coalesce(*cases, F.lit(NIGHT))


def add_days(start: ColumnOrName, days: int) -> Column:
    """Add ``days`` to a date or a timestamp without time zone, and return a date."""
    return F.date_add(as_column(start).cast("date"), days)
