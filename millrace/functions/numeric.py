"""Arithmetic features, tiered pricing and unit conversions."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column

ColumnTransform = Callable[[Column], Column]


def polynomial(value: ColumnOrName, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``value``. Coefficients are ordered from highest degree to the constant term."""
    value = as_column(value)
    leading, *rest = coefficients
    return reduce(
        lambda acc, coefficient: acc * value + coefficient, rest, F.lit(leading)
    )


def clamp(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = clamped = as_column(value)
    if low is not None:
        clamped = F.when(value < low, low).otherwise(clamped)
    if high is not None:
        clamped = F.when(value > high, high).otherwise(clamped)
    return clamped


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def safe_sqrt(value: ColumnOrName) -> Column:
    """Return the square root, or null for a negative number."""
    return F.when(as_column(value) >= 0, F.sqrt(value))


def tiered_charge(
    amount: ColumnOrName, base_rate: float, tier_rates: Mapping[float, float]
) -> Column:
    """Multiply the full amount by the rate of the highest threshold it exceeds, falling back to ``base_rate``."""
    amount = as_column(amount)
    tiers = [
        F.when(amount > threshold, rate)
        for threshold, rate in sorted(tier_rates.items(), reverse=True)
    ]
    return amount * F.coalesce(*tiers, F.lit(base_rate))


def product_agg(value: ColumnOrName) -> Column:
    """Return the product of a group's non-null values. Any zero makes the result 0, even after an overflow."""
    return F.when(F.bool_or(as_column(value) == 0), 0.0).otherwise(F.product(value))


def chain_transforms(*transforms: ColumnTransform) -> ColumnTransform:
    """Compose column transforms, applying them from left to right."""
    return lambda value: reduce(
        lambda acc, transform: transform(acc), transforms, as_column(value)
    )


def kilometres_to_metres(kilometres: Column) -> Column:
    """Convert kilometres to metres."""
    return kilometres * 1000.0


def metres_to_centimetres(metres: Column) -> Column:
    """Convert metres to centimetres."""
    return metres * 100.0


def centimetres_to_feet(centimetres: Column) -> Column:
    """Convert centimetres to international feet."""
    return centimetres / 30.48


kilometres_to_feet = chain_transforms(
    kilometres_to_metres, metres_to_centimetres, centimetres_to_feet
)
