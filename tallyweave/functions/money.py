"""Exact decimal arithmetic for monetary amounts. Results are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)
RATE_TYPE = DecimalType(18, 10)

REPORTING_CURRENCY = "USD"


def to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places, returning null on non-numeric input or overflow."""
    return amount.try_cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two decimals and round to ``scale`` places, returning null on division by zero or overflow.

    Spark's decimal division first rounds to a fixed scale, and double rounding can change
    the last digit. Integer division avoids the intermediate rounding.
    """
    result_type = DecimalType(18, scale)
    dividend = F.abs(numerator)
    divisor = F.abs(denominator)
    fits_precision = dividend < divisor * F.lit(
        Decimal(10 ** (result_type.precision - scale))
    )
    unscaled_value = F.call_function(
        "div", dividend * (2 * 10**scale) + divisor, divisor * 2
    )
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return F.when(
        fits_precision, (unscaled_value * sign) * F.lit(Decimal(1).scaleb(-scale))
    ).try_cast(result_type)


def percentage(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return rounded_quotient(numerator * 100, denominator, scale)


def from_usd(amount_usd: Column, rate: Column) -> Column:
    """Convert a USD amount to local currency. ``rate`` is in USD per unit of local currency."""
    return rounded_quotient(amount_usd, rate.try_cast(RATE_TYPE), MONEY_TYPE.scale)


def to_usd(amount_local: Column, rate: Column) -> Column:
    """Convert a line amount to USD. ``rate`` is in USD per unit of local currency."""
    return to_cents(amount_local * rate.try_cast(RATE_TYPE))


def total_to_usd(total_local: Column, rate: Column) -> Column:
    """Convert a total to USD. ``rate`` is in USD per unit of local currency.

    The full product exceeds Spark's 38-digit precision limit, so the integer and fractional parts
    of the rate are multiplied separately. Only the fractional part produces sub-cent digits.
    """
    amount = total_local.cast(DecimalType(27, 2))
    decimal_rate = rate.try_cast(RATE_TYPE)
    rate_fraction = (decimal_rate % 1).cast(DecimalType(10, 10))
    return (
        amount * F.floor(decimal_rate) + (amount * rate_fraction).cast(TOTAL_TYPE)
    ).cast(TOTAL_TYPE)
