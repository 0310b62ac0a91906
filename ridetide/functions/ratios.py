"""Ratios of counts. Rounding uses integer arithmetic so that ties are detected exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INTEGER = "decimal(30,0)"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is null or not positive."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def rounded_ratio(
    numerator: Column, denominator: Column, decimals: int, half_even: bool = False
) -> Column:
    """Divide two integers and round to ``decimals`` places, returning null on division by zero.

    Ties round away from zero, or to the nearest even digit if ``half_even`` is set.
    """
    scale = 10**decimals
    dividend = F.abs(numerator.cast(_WIDE_INTEGER)) * scale
    divisor = F.nullif(F.abs(denominator.cast(_WIDE_INTEGER)), F.lit(0))
    quotient = F.call_function("div", dividend, divisor)
    excess = dividend % divisor * 2 - divisor
    round_up = (
        (excess > 0) | ((excess == 0) & (quotient % 2 == 1))
        if half_even
        else excess >= 0
    )
    sign = F.when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return sign * (quotient + round_up.cast("bigint")) / float(scale)
