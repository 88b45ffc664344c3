"""Exact decimal arithmetic. Reported values are rounded once, half away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, try_mod

REPORT_DECIMAL_TYPE = "decimal(38,2)"
_UNROUNDED_DECIMAL_TYPE = "decimal(38,6)"


def round_amount(amount: Column | str) -> Column:
    """Round an amount to two decimal places and cast it to the reporting type."""
    return F.round(amount, 2).cast(REPORT_DECIMAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with zero, for metrics where an empty aggregate means nothing was billed."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate to the rounded sum of the non-null amounts, or zero if there are none."""
    return round_amount(coalesce_zero(F.sum(amount)))


def percent_to_fraction(percentage: Column) -> Column:
    """Convert a percentage to a fraction. Multiplying widens the decimal less than dividing."""
    return percentage * lit(Decimal("0.01"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the truncated quotient. Unlike ``/`` on integers, this is exact."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` rounded once to two decimals, or null if the divisor is zero.

    Spark rounds the quotient of high-precision decimals to six places, so rounding it again can
    be off by a cent. Subtracting the remainder first truncates the quotient to three decimal
    places, which is all that rounding to two places needs.
    """
    scaled_dividend = dividend.cast(_UNROUNDED_DECIMAL_TYPE) * 1000
    scaled_quotient = try_divide(
        scaled_dividend - try_mod(scaled_dividend, divisor), divisor
    )
    return round_amount(scaled_quotient * lit(Decimal("0.001")))


def safe_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, rounded once, or null if the denominator is zero."""
    return safe_divide(numerator.cast(_UNROUNDED_DECIMAL_TYPE) * 100, denominator)
