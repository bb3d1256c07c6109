"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences between doubles within this tolerance are treated as floating-point noise.
TOLERANCE = 1e-9

# Summation order affects the last digits of a double, but sums are stable to this many decimals.
STABLE_DECIMALS = 10


def sorted_array_median(column: str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(column)
    return (
        F.get(column, F.shiftright(size - 1, 1)) + F.get(column, F.shiftright(size, 1))
    ) / 2


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("int"))


def has_moved(old: Column, new: Column) -> Column:
    """Check whether a value changed by more than ``TOLERANCE``, or changed to or from null."""
    return F.coalesce(F.abs(new - old) > TOLERANCE, old.isNull() != new.isNull())


def format_rate(count: str, total: str) -> Column:
    """Format ``count / total`` as a string with three decimals, rounding half to even.

    Uses integer arithmetic because doubles cannot represent ties such as 1/80 exactly.
    """
    scaled = F.col(count).cast("long") * 1000
    divisor = F.nullif(F.col(total), F.lit(0))
    quotient = F.call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    thousandths = (quotient + round_up.cast("long")).cast("decimal(19, 0)")
    return (thousandths / 1000).cast("decimal(19, 3)").cast("string")
