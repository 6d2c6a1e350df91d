"""Rounding, ratios and monetary sums that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sub-cent remainders are summed as fixed-point values in units of 1e-9.
_FIXED_POINT_SCALE = 10**9

# From this magnitude up, doubles have no fractional part and cannot represent every integer.
_FLOAT_PRECISION_LIMIT = 2.0**53


def round_to(value: Column, digits: int = 0) -> Column:
    """Round half away from zero, using the binary value rather than its decimal representation.

    The double nearest to 1.005 is slightly below it, so it rounds to 1.0; ``F.round`` gives 1.01.
    """
    scale = 10**digits
    return F.when(F.abs(value) >= _FLOAT_PRECISION_LIMIT, value).otherwise(
        F.round(value * scale) / scale
    )


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Like :func:`round_to`, but round half to even (banker's rounding)."""
    scale = 10**digits
    return F.rint(value * scale) / scale


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``. The value must not be null."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null unless the denominator (e.g. capacity or population) is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def amount_sum(amount: Column) -> Column:
    """Sum monetary amounts of up to nine decimal places exactly, returning a double.

    Whole cents and sub-cent remainders are summed separately as integer values. This is exact and
    order-independent up to 2**53 cents, and needs slow decimal arithmetic only once per group.
    Larger totals fall back to a plain sum, which stays finite where the sum in cents overflows.
    """
    cents = F.rint(amount * 100)
    rounded_sum = F.sum(cents) / 100
    remainder_sum = (
        F.sum(F.rint((amount - cents / 100) * _FIXED_POINT_SCALE)) / _FIXED_POINT_SCALE
    )
    decimal_sum = F.try_add(
        rounded_sum.try_cast("decimal(22,2)"), remainder_sum.try_cast("decimal(22,9)")
    )
    exact_sum = F.coalesce(
        F.when(remainder_sum != 0, decimal_sum.cast("double")), rounded_sum
    )
    return F.when(F.abs(F.sum(cents)) < _FLOAT_PRECISION_LIMIT, exact_sum).otherwise(
        F.sum(amount)
    )


def exact_mean(amount: Column) -> Column:
    """Compute the mean of the non-null amounts from their exact sum."""
    return F.try_divide(amount_sum(amount), F.count(amount))


def has_multiple_values(value: Column) -> Column:
    """Check whether a group's values differ, avoiding the floating-point error of a variance."""
    return F.min(value) < F.max(value)
