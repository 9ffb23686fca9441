"""Balance shards by byte size using Karmarkar-Karp differencing. Identical texts share a shard.

Groups of identical texts are hash-partitioned into blocks of bounded size, and each block is balanced
in its own task. Groups too large to balance within one block are assigned first, by the same method.
Each block then starts from its proportional share of the resulting shard loads and evens them out.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tallyhouse.llm.columns import unique_column_name, text_or_empty
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import with_position

SHARDS = 8
# Approximate number of groups per shard in each block.
GROUPS_PER_SHARD = 256
# A group is heavy if its size times this value exceeds one shard's share of a block.
HEAVY_DIVISOR = 4


def shard_manifest(
    docs: DataFrame, num_shards: int = SHARDS, groups_per_shard: int = GROUPS_PER_SHARD
) -> DataFrame:
    """Assign each row of `docs` a `shard` and a `slot` within it, both zero-based and contiguous.

    Also returns `doc_id`, `size` (UTF-8 bytes plus one for a separator), `text_crc32` and
    `row_digest`. Slots are ordered by text hash, then id, so assignments are deterministic.

    Null text is treated as empty. A group of identical texts is never split, regardless of size;
    if it exceeds the target shard size, the remaining data is balanced across the other shards.
    Duplicate rows and rows with null ids each get a slot, empty input gives empty output, and
    other columns only break ties.
    """
    if num_shards < 1 or groups_per_shard < 2 * HEAVY_DIVISOR:
        raise ValueError(
            f"need a shard or more, and {2 * HEAVY_DIVISOR} or more groups per shard"
        )
    text = text_or_empty()
    metadata_df = checkpoint(
        docs.select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text.cast("binary")).alias("text_crc32"),
            _row_digest(docs).alias("row_digest"),
            xxhash64(text).alias("group"),
        )
    )
    groups_df = checkpoint(
        metadata_df.groupBy("group").agg(F.sum("size").alias("bytes"))
    )
    assigned_df = join_lookup(
        metadata_df,
        _place(groups_df, num_shards, groups_per_shard).drop("bytes"),
        ["group"],
    )
    assigned_df = with_position(assigned_df, "shard", "group", "doc_id", "row_digest")
    shard_starts = accumulate(
        _aggregate_per_shard(assigned_df, count("*"), num_shards), initial=1
    )
    slot = expr(f"position - array({', '.join(map(str, shard_starts))})[shard]")
    return assigned_df.withColumn("slot", slot).drop("group", "position")


def shard_documents(docs: DataFrame, num_shards: int = SHARDS) -> DataFrame:
    """Add `shard` and `slot` from `shard_manifest` to `docs`, replacing columns with those names.

    Texts are shuffled once, with a single copy for each set of duplicate rows.
    """
    docs = docs.drop("shard", "slot")
    join_key = unique_column_name(docs, "row_digest")
    manifest_df = shard_manifest(docs, num_shards).select(
        col("row_digest").alias(join_key), "shard", "slot"
    )
    deduplicated_df = docs.withColumn(join_key, _row_digest(docs)).dropDuplicates(
        [join_key]
    )
    return (
        manifest_df.join(deduplicated_df, join_key)
        .drop(join_key)
        .select(*map(_quoted_column, docs.columns), "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shard_documents` as Parquet to new partition directories `path/shard=N`.

    Each shard is written by multiple tasks. Reading its files in name order gives rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def difference(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Assign each of `sizes` to a shard by Karmarkar-Karp differencing, given initial `loads`.

    Each size starts as its own partial partition, and the loads form one more. The two with the
    largest spread are merged, pairing the largest subset of one with the smallest of the other,
    until one remains. A partial partition lists its non-empty subsets as `(bytes, member)`, largest
    first.
    """
    num_items, num_shards = len(sizes), len(loads)

    def make_heap_entry(subsets: list[tuple]) -> tuple:
        subsets.sort(reverse=True)
        min_load = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_load - subsets[0][0], subsets

    heap = [make_heap_entry([(size, member)]) for member, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, num_items + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    # Union-find: each member points to a higher index in its subset; the roots represent the shards.
    parents = list(range(num_items + num_shards))
    while len(heap) > 1:
        first = heapq.heappop(heap)[1]
        second = heapq.heappop(heap)[1]
        unpaired_first = num_shards - len(second)
        unpaired_second = num_shards - len(first)
        subsets = first[:unpaired_first] + second[:unpaired_second]
        for (size_a, a), (size_b, b) in zip(
            first[unpaired_first:], reversed(second[unpaired_second:])
        ):
            parents[min(a, b)] = max(a, b)
            subsets.append((size_a + size_b, max(a, b)))
        heapq.heappush(heap, make_heap_entry(subsets))
    for member in reversed(range(num_items)):
        parents[member] = parents[parents[member]]
    return [root - num_items for root in parents[:num_items]]


def _place(groups_df: DataFrame, num_shards: int, groups_per_shard: int) -> DataFrame:
    """Assign a `shard` to each `(group, bytes)` row, collecting only shard loads to the driver."""
    num_groups, total_bytes, max_bytes = groups_df.agg(
        count("*"), F.sum("bytes"), F.max("bytes")
    ).first()
    num_blocks = max(num_groups // (num_shards * groups_per_shard), 1)
    heavy_df, loads = None, [0] * num_shards
    if num_blocks > 1 and max_bytes > (
        threshold := math.ceil(total_bytes / (num_blocks * num_shards * HEAVY_DIVISOR))
    ):
        heavy_df = _place(
            groups_df.filter(col("bytes") > threshold), num_shards, groups_per_shard
        )
        loads = _aggregate_per_shard(heavy_df, F.sum("bytes"), num_shards)
        groups_df, total_bytes = groups_df.filter(
            col("bytes") <= threshold
        ), total_bytes - sum(loads)

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["group", "bytes"]).sort_by("group")
        sizes = block["bytes"].to_pylist()
        block_fraction = sum(sizes) / total_bytes
        shard_ids = difference(sizes, [load * block_fraction for load in loads])
        return block.append_column("shard", pa.array(shard_ids, pa.int32()))

    grouped_by_block = groups_df.withColumn(
        "block", pmod("group", lit(num_blocks))
    ).groupBy("block")
    assigned_df = checkpoint(
        grouped_by_block.applyInArrow(assign_block, "group long, bytes long, shard int")
    )
    return assigned_df if heavy_df is None else assigned_df.unionByName(heavy_df)


def _aggregate_per_shard(df: DataFrame, agg_expr: Column, num_shards: int) -> list[int]:
    value_by_shard = dict(df.groupBy("shard").agg(agg_expr).collect())
    return [value_by_shard.get(shard, 0) for shard in range(num_shards)]


def _row_digest(docs: DataFrame) -> Column:
    """Return a digest of all columns that is equal for identical rows, regardless of column types."""
    other_cols = [_quoted_column(name) for name in docs.columns if name != "text"]
    fields = [
        column.alias(str(i)) for i, column in enumerate([xxhash64("text"), *other_cols])
    ]
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": f"{timestamp_format}XXX",
        "timestampNTZFormat": timestamp_format,
    }
    return unhex(sha2(to_json(struct(*fields), json_options), 256))


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
