"""Skew-tolerant joins and size-checked broadcast hints."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table with few rows per key.

    The join is null-safe, which also affects the plan: adaptive query execution (AQE) splits a
    skewed partition only if both sides come directly from a shuffle, which is not the case when
    `lookup` was just aggregated on the same keys. Null-safe join keys always get their own
    shuffles. Spark still broadcasts `lookup` if it turns out to be small.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-`key` aggregates to each row, avoiding a window that sends a group to one task."""
    aggregated = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_lookup(df, aggregated, [key])


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to `df` if `size_bytes` is within the session's broadcast threshold.

    Spark does not know the output size of a selective filter until it has shuffled both sides of
    a join. If `size_bytes` is omitted, `df` is scanned to measure it, so it should have a flat
    schema and be cheap to compute.
    """
    if size_bytes is None:
        length_terms = [
            f" + zeroifnull(octet_length(`{n}`))" for n, t in df.dtypes if t == "string"
        ]
        size_bytes = (
            df.selectExpr(f"sum({8 * len(df.columns)}{''.join(length_terms)})").first()[
                0
            ]
            or 0
        )
    return broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the session's broadcast join threshold."""
    threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size_bytes <= int(number) * _BYTE_UNITS[unit]
