"""Expressions that extract fields from an application log line, such as

2014-07-09 12:32:25.120 INFO [cart] req=00aa retry_of=0015 order=3942 basket saved took=9ms
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract,
    substr,
    substring,
    substring_index,
    when,
)

from tallyhouse.functions.text import first_match

HEAD_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3} [A-Z]+ \[[a-z]+\] "
TIME_LENGTH = len("2014-07-09 12:32:25.120")
RETRY_PATTERN = r"req=([0-9a-f]+) retry_of=([0-9a-f]+)"
EXCEPTION_PATTERN = r"(?<![A-Za-z])([A-Za-z]*Exception)(?![A-Za-z])"
FRAME_START = "\tat "


def entry_head(line: Column) -> Column:
    """Extract the leading `time LEVEL [component] ` header, or null if absent."""
    return first_match(line, HEAD_PATTERN, 0)


def head_time(header: Column) -> Column:
    """Parse the timestamp in an `entry_head`. An invalid date or time becomes null."""
    return substring(header, 1, TIME_LENGTH).try_cast("timestamp_ntz")


def head_level(header: Column) -> Column:
    """Extract the log level from an `entry_head`."""
    return substring_index(substring_index(header, " ", 3), " ", -1)


def head_component(header: Column) -> Column:
    """Extract the component from an `entry_head`."""
    return substring_index(substring_index(header, "]", 1), "[", -1)


def request_id(line: Column) -> Column:
    """Extract the first hexadecimal id that follows ` req=`, or null if absent."""
    return first_match(line, r" req=([0-9a-f]+)")


def named_order(line: Column) -> Column:
    """Extract the order id after the first ` order=`, or null unless it has 1 to 18 digits."""
    digits = regexp_extract(line, r" order=([0-9]*)", 1)
    return when(length(digits).between(1, 18), digits.cast("long"))


def duration_ms(line: Column) -> Column:
    """Extract the duration from the first ` took=Nms` field, or null if absent."""
    return first_match(line, r" took=([0-9]{1,18})ms").cast("long")


def exception_name(line: Column) -> Column:
    """Extract the first alphabetic token that ends in `Exception`, or null if absent."""
    return first_match(line, EXCEPTION_PATTERN)


def frame_name(line: Column) -> Column:
    """Extract a stack frame's function name without its source location; null for other lines."""
    function_name = substring_index(substr(line, lit(len(FRAME_START) + 1)), "(", 1)
    return when(line.startswith(FRAME_START), function_name)
