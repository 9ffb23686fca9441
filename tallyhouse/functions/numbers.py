"""Strict numeric parsing for text exports. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

from tallyhouse.functions.money import MONEY

# Spark's casts alone would also accept tabs, control characters, "NaN" and "1d".
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
PRICE_LIMIT = 1e9


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_price(text: Column) -> Column:
    """Parse a decimal with an absolute value below one billion, rounded exactly to cents."""
    magnitude = F.abs(text.try_cast("double"))
    # A value such as 999999999.999... is in range even if it rounds up to the limit as a double.
    in_range = (magnitude < PRICE_LIMIT) | (
        (magnitude == PRICE_LIMIT) & text.rlike(r"\A[^1-9]*9")
    )
    # Rescaling a decimal such as 1e-999999999 would never finish, so tiny values skip that cast.
    price = when(magnitude < 0.001, lit(0).cast(MONEY)).when(
        in_range, text.try_cast(MONEY)
    )
    return when(text.rlike(DECIMAL_PATTERN), price)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )
