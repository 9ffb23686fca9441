"""Date and reporting period expressions, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    substring_index,
    timestamp_add,
    year,
)

GRAINS = ("day", "month", "year")
MS_PER_DAY = 86_400_000


def epoch_ms_to_date(millis: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a calendar date in `zone`."""
    if zone == "UTC":
        return date_from_unix_date(floor(millis / MS_PER_DAY).cast("int"))
    utc_timestamp = timestamp_add(
        "MILLISECOND", millis, lit("1970-01-01").cast("timestamp_ntz")
    )
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp).cast("date")


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round a `timestamp_ntz` down to a multiple of `interval`, which must be in whole seconds."""
    origin = lit("0001-01-01").cast("timestamp_ntz")
    seconds = (timestamp - origin).cast("long")
    return origin + (seconds - seconds % int(interval.total_seconds())).cast(
        "interval second"
    )


def period_key(date: Column, grain: str) -> Column:
    """The period of a date, or of date text such as `2014-07-03 00:00:00.0`.

    Text is cut, never validated. The day is the whole value. The month and the year are what
    stands before the first space and before the second or the first dash.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    date_str = date.cast("string")
    if grain == "day":
        return date_str
    return substring_index(
        substring_index(date_str, " ", 1), "-", 2 if grain == "month" else 1
    )


def month_number(date: Column) -> Column:
    """Return a month index that increases by one each month, including across years."""
    return year(date).cast("long") * 12 + month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a `month_number` as `yyyy-MM`."""
    return period_key(
        make_date(floor(month_index / 12), month_index % 12 + 1, lit(1)), "month"
    )
