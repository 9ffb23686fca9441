"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# In Spark regexes, whitespace is only the space and the ASCII controls from tab to carriage return.
WORD = r"\S+"


def text_or_empty(name: str = "text") -> Column:
    """Cast the column `name` to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def document_key(text_hash: Column | None = None) -> Column:
    """Build a document join key that is never null, even if `doc_id` is.

    The key includes the text hash to distinguish different texts with the same id.
    """
    text_hash = xxhash64("text") if text_hash is None else text_hash
    return concat_ws(":", col("doc_id").cast("string"), text_hash)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name based on `name` that does not collide with any in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark otherwise inlines a column into the lambda that uses it and re-evaluates it per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def numbers(count: Column) -> Column:
    """Return the integers from 1 to `count`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(1), count)).otherwise(array())


def as_spans(places: Column) -> Column:
    """Merge consecutive positions in sorted `places` into `(start, end)` spans, end exclusive."""
    next_positions = transform(places, lambda pos: pos + 1)
    return zip_with(
        array_except(places, next_positions),
        array_except(next_positions, places),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def word_ngrams(words: Column, n: Column | int) -> Column:
    """Return all n-grams of `words` as space-separated strings."""
    return transform(
        numbers(size(words) - n + 1),
        lambda start: concat_ws(" ", F.slice(words, start, n)),
    )
