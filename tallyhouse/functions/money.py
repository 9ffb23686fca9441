"""Money expressions that use 64-bit integer cents, so sums are exact and order-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, rint, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def round_money(amount: Column) -> Column:
    """Round to two decimal places, half away from zero. NaN and infinities become null."""
    return amount.cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, with the same rounding as `round_money`.

    Casting a float to a decimal is slow, so the cast is only used for amounts close enough to
    half a cent that float and decimal rounding could differ.
    """
    scaled = amount.cast("double") * 100
    rounded = rint(scaled)
    exact_cents = (round_money(amount) * 100).cast("long")
    return when(F.abs(scaled - rounded) < 0.49, rounded.cast("long")).otherwise(
        exact_cents
    )


def cents_to_double(cents: Column) -> Column:
    """Convert cents to the nearest double-precision amount."""
    return cents / 100.0


def cents_to_decimal(cents: Column) -> Column:
    """Convert cents to an amount with two decimal places."""
    return (cents.cast("decimal(20, 0)") / 100).cast(MONEY)


def mean_cents(total: Column, count: Column) -> Column:
    """Compute `total / count` in cents using integer arithmetic, rounding half away from zero."""
    abs_mean = call_function("div", 2 * F.abs(total) + count, 2 * count)
    return when(total < 0, -abs_mean).otherwise(abs_mean)
