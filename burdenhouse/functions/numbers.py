"""Rounding, sums and ratios of death counts. All rounding is half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenhouse.model import MEASURE_TYPE, MEASURES, SUM_TYPE


def to_measure(value: Column) -> Column:
    """Cast a double to the fact measure type (two decimal places), or null on overflow."""
    return value.try_cast(MEASURE_TYPE)


def whole(value: Column | str) -> Column:
    """Round to the nearest integer."""
    return F.round(value).cast("bigint")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_deaths(deaths: Column | str) -> Column:
    """Return the exact sum of stored death counts or subtotals, or null if all are null."""
    return F.sum(deaths).cast(SUM_TYPE)


def sum_measures() -> list[Column]:
    """Sum both measures, preserving their column names."""
    return [sum_deaths(name).alias(name) for name in MEASURES]


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over rows matching `condition`, or return null if none has a value."""
    return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding. Return null for a null operand or zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_and_round(numerator: Column, denominator: Column, scale: int) -> Column:
    """Round `scale * numerator / denominator` to an integer, or null if the denominator is 0.

    Both operands are decimals with two places. Decimal division rounds its result, so double
    rounding could round up a value just below one half. Subtracting the remainder first keeps
    the division exact.
    """
    dividend = F.abs(numerator).cast("decimal(27,2)") * (2 * scale) + F.abs(denominator)
    divisor = F.nullif(F.abs(denominator) * 2, F.lit(0))
    magnitude = ((dividend - dividend % divisor) / divisor).cast("decimal(30,0)")
    return F.when((numerator < 0) != (denominator < 0), -magnitude).otherwise(magnitude)


def bit_mask(position: Column) -> Column:
    """Return a bigint with one bit set.

    Combining these with `bit_or` builds a bitset that supports map-side aggregation.
    """
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def has_bit(bitset: Column | str, position: Column) -> Column:
    """Check whether a bit is set in a bitset built with `bit_mask`, treating null as empty."""
    return F.getbit(zero_if_null(bitset), position) == 1
