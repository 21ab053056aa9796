"""Numeric helpers that handle nulls, NaNs, infinities and zeros in raw sensor data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Floating-point sums vary with summation order. Differences below this tolerance are ignored.
TOLERANCE_DECIMALS = 6
FLOAT_TOLERANCE = 1e-6


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    return F.col(quoted(name))


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    return F.when(~F.isnan(value), as_column(value))


def is_out_of_range(value: ColumnOrName, low: float, high: float) -> Column:
    """Flag values outside ``[low, high]``. NaN is not flagged, although Spark sorts it highest."""
    value = as_column(value)
    return (value < low) | ((value > high) & ~F.isnan(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is zero."""
    return F.try_divide(100.0 * as_column(part), as_column(total))


def round_to_tolerance(value: ColumnOrName) -> Column:
    """Round a value so that ties and threshold checks do not depend on summation order."""
    return F.round(value, TOLERANCE_DECIMALS)


def null_to_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def varies(value: ColumnOrName) -> Column:
    """Aggregate: whether a group has at least two distinct values.

    A variance check would be unreliable because merging partial aggregates adds rounding error.
    """
    return F.min(value) < F.max(value)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )
