"""Range partitioning of stored tables on an integer key, with bounded partition sizes."""

import math
from collections.abc import Collection, Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    try_subtract,
)

from tallyhouse.plans import parallel
from tallyhouse.plans.lineage import checkpoint

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
# Target number of partitions per table, subject to the per-partition row limits below.
PARTS_PER_TABLE = 256
MIN_PART_ROWS = 1 << 12
MAX_PART_ROWS = 1 << 22


def compute_partition_size(before: int, num_partitions: int, num_rows: int) -> int:
    """Return the target rows per partition for a write, given the previous target `before`."""
    rows_per_partition = (
        max(num_rows, num_partitions * MIN_PART_ROWS) // PARTS_PER_TABLE
    )
    return min(max(before, rows_per_partition, MIN_PART_ROWS), MAX_PART_ROWS)


class KeyRanges:
    """Range partitions, each identified by its lower bound.

    A partition starts at each of `lower_bounds` and at each multiple of `span`.
    """

    def __init__(self, key: str | None, span: int | None, lower_bounds: Iterable[int]):
        self.key_sql = key
        self.key = expr(f"coalesce(CAST({key or 'NULL'} AS BIGINT), {LOWEST}L)")
        self.span = span
        self.lows = sorted({LOWEST, *lower_bounds})

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the partition column `part`, using a range join on the key."""
        span_start = lit(LOWEST)
        if self.span:
            span_start = coalesce(
                try_subtract(self.key, pmod(self.key, lit(self.span))), span_start
            )
        bounds = self._bounds()
        if not bounds:
            return df.withColumn("part", span_start)

        # Bin by average range width to get an equi-join key, so each row is only compared with
        # nearby ranges.
        avg_width = sum(high - low for low, high in bounds) // len(bounds)
        shift = min(avg_width.bit_length(), 63)
        bins = [
            {"_bin": bin_id, "_low": low, "_high": high}
            for low, high in bounds
            for bin_id in range(low >> shift, (high >> shift) + 1)
        ]
        ranges = broadcast(df.sparkSession.createDataFrame(pa.Table.from_pylist(bins)))
        key = self.key if self.span else least(self.key, lit(self.lows[-1]))
        in_bin = shiftright(key, shift) == col("_bin")
        joined = df.join(
            ranges, in_bin & key.between(col("_low"), col("_high")), "left"
        )
        return joined.select(*df.columns, coalesce("_low", span_start).alias("part"))

    def counts(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of `df` for each non-empty partition."""
        return dict(self.with_part(df).groupBy("part").count().collect())

    def _bounds(self) -> list[tuple[int, int]]:
        """Return the inclusive key bounds of each partition created by a split.

        Without a span, the last partition is unbounded and is represented by its lower bound.
        """
        if not self.span:
            return [
                (low, end - 1)
                for low, end in pairwise([*self.lows[1:], self.lows[-1] + 1])
            ]
        return [
            (low, min(end, low - low % self.span + self.span) - 1)
            for low, end in pairwise([*self.lows[1:], HIGHEST + 1])
            if low % self.span
        ]


def write_partitions(
    df: DataFrame,
    url: str,
    ranges: KeyRanges,
    size: int,
    target_partitions: Collection[int] | None,
    row_weight: int = 1,
) -> tuple[list[int], int]:
    """Write `df` to one folder per partition. Rows must fall in `target_partitions`, if given.

    Partitions that would exceed twice the target `size` are split first. A hot key that fills a
    partition gets a dedicated one, with multiple writers if it is very large. Each row counts as
    `row_weight` rows. Returns the updated lower bounds and target size.
    """
    if ranges.key_sql is None and target_partitions is None:
        partitioned = ranges.with_part(df.hint("rebalance"))
    else:
        df = checkpoint(df)
        counts = {
            partition: n * row_weight for partition, n in ranges.counts(df).items()
        }
        if target_partitions is not None and not set(target_partitions).issuperset(
            counts
        ):
            raise ValueError(f"rows for {url} lie outside the parts being replaced")
        num_rows = sum(counts.values())
        size = compute_partition_size(size, len(ranges.lows), num_rows)
        splits = _split_large_partitions(df, ranges, counts, size, row_weight)
        split_points = [
            split.low
            for previous, split in pairwise(splits)
            if previous.part == split.part
        ]
        for split in splits:
            if split.low == split.high:
                split_points += [split.low, min(split.low + 1, HIGHEST)]
        ranges = KeyRanges(ranges.key_sql, ranges.span, ranges.lows + split_points)
        partitioned = _repartition_for_write(ranges.with_part(df), num_rows)
    partitioned.write.option("maxRecordsPerFile", MAX_PART_ROWS).partitionBy(
        "part"
    ).parquet(url)
    return ranges.lows, size


def _split_large_partitions(
    df: DataFrame, ranges: KeyRanges, counts: dict[int, int], size: int, row_weight: int
) -> list[Row]:
    """Split partitions over twice `size` and return each split's `low` and `high` key, in order.

    Splits under half of `size` are omitted, so their rows stay in an adjacent partition.
    """
    oversized = {partition: n for partition, n in counts.items() if n > 2 * size}
    if not oversized:
        return []
    splits = (
        ranges.with_part(df)
        .filter(col("part").isin(list(oversized)))
        .select(
            "part", ranges.key.alias("key"), monotonically_increasing_id().alias("row")
        )
        .repartitionByRange(math.ceil(sum(oversized.values()) / size), "key", "row")
        .withColumn("piece", spark_partition_id())
        .groupBy("part", "piece")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            count("*").alias("rows"),
        )
    )
    return sorted(splits.filter(2 * row_weight * col("rows") >= size).collect())


def _repartition_for_write(df: DataFrame, num_rows: int) -> DataFrame:
    """Repartition to bound the rows per task, since each writer sorts its entire input.

    Large inputs are range-partitioned evenly, so a table partition may have multiple writers.
    """
    num_tasks = parallel.compute_num_partitions(df.sparkSession, num_rows)
    if num_rows <= parallel.TASK_ROWS:
        return df.repartition(num_tasks, "part")
    with_row_ids = df.withColumn("_row", monotonically_increasing_id())
    return with_row_ids.repartitionByRange(num_tasks, "part", "_row").drop("_row")
