"""Literal text operations for search results and printed reports."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    repeat,
    replace,
    rtrim,
    when,
)

# Space, tab, carriage return, vertical tab and form feed.
LINE_END_SPACE = " \t\r\v\f"


def highlight(line: Column, text: str, before: str = "[", after: str = "]") -> Column:
    """Strip trailing whitespace and wrap every occurrence of `text` in markers."""
    # Trimming a set of characters scans the whole line, so only trim the lines that need it.
    has_trailing_space = reduce(or_, map(line.endswith, LINE_END_SPACE))
    trimmed = when(has_trailing_space, rtrim(line, lit(LINE_END_SPACE))).otherwise(line)
    return replace(trimmed, lit(text), lit(before + text + after))


def count_occurrences(line: Column, substring: Column) -> Column:
    """Count non-overlapping occurrences of a non-empty `substring`, from left to right."""
    removed_bytes = octet_length(line) - octet_length(replace(line, substring))
    return call_function("div", removed_bytes, octet_length(substring))


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to `width` code points. Longer text is not truncated."""
    return concat(text, repeat(lit(" "), width - length(text)))


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of `pattern`; null if unmatched or empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))
