"""Exact percentiles computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.functions.numbers import floor_div
from tallyhouse.plans.ordering import (
    slice_by_number,
    sum_after,
    sum_before,
    with_running,
)


def percentile_of_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return each group's nearest-rank percentile, at ascending rank `ceil(percent * total / 100)`.

    `counts` has one row per group and non-null integer in `value_col`, with its frequency in `n`.
    The result contains the nullable `keys`, the percentile in `value_col` and the group's sum of
    `n` in `total`.
    """
    n, count_below = col("n"), col("below")
    keyed_counts = counts.select(struct(*keys).alias("group"), value_col, n)
    cumulative = with_running(
        slice_by_number(keyed_counts, value_col),
        ["group"],
        below=sum_before(n),
        above=sum_after(n),
    ).withColumn("total", count_below + n + col("above"))
    rank = floor_div(col("total") * percent + 99, 100)
    return cumulative.filter(rank.between(count_below + 1, count_below + n)).select(
        "group.*", value_col, "total"
    )
