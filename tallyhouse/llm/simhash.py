"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most d bits differ in at most d // m bits of one of their m
segments (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing",
2012). Each fingerprint therefore probes a Hamming ball of that radius around each of its segments,
and the resulting candidates are verified using the full Hamming distance.
"""

import json
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    struct,
)

from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.columns import document_key, unique_column_name, text_or_empty
from tallyhouse.operators.graphs import connected_components
from tallyhouse.plans.joins import (
    broadcast_if_small,
    join_lookup,
    with_group_aggregates,
)
from tallyhouse.plans.lineage import checkpoint

BITS = 64
HASH_SEED = 42
# Number of hashes unpacked into bits per batch.
_VOTE_BATCH_SIZE = 1 << 15
_BUCKET_KEYS = ["mask", "bucket"]


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Documents match if their fingerprints, computed over shingles of `shingle_words` words, differ
    in at most `max_distance` bits. `segments` and `bucket_size` (the maximum number of fingerprints
    compared per probe) affect performance but never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    bucket_size: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingles need a word or more, and distances cannot be negative"
            )
        if self.segments < 2 or self.bucket_size < 1 << self.segments:
            raise ValueError(
                "need two or more segments, and buckets of 2 ** segments or more"
            )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a non-null text column.

    A bit is set if it is set in more than half of the word shingle hashes. Only ASCII letters are
    lowercased. Text shorter than `shingle_words` forms one shingle; text with no words hashes to 0.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(digests, ">u8")
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
        )

    return apply_text_udf(
        text.cast("binary"),
        lambda texts: list(map(compute_simhash, texts.to_pylist())),
        pa.int64(),
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the `fingerprint` and near-duplicate cluster for each row of `docs`.

    `component_id` is the smallest `doc_id` in the row's connected component. One document `key` per
    component is marked as `representative`: the one with the smallest ID, with ties broken by text
    hash.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Long texts are not
    truncated, and duplicate rows are preserved. Null IDs sort last, so `component_id` is null only
    if every ID in the component is null. Empty input returns no rows. Other columns are ignored.
    """
    simhash = fingerprint(text_or_empty(), config.shingle_words).alias("fingerprint")
    hashed_docs = checkpoint(
        docs.select("doc_id", document_key().alias("key"), simhash)
    )
    # Deduplicate by fingerprint so exact duplicates never generate candidate pairs.
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    deduped = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(find_hamming_edges(deduped, config))
    components = components.select(col("node").alias("fingerprint"), "component")
    clustered = deduped.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    leaders = with_group_aggregates(
        checkpoint(clustered), "component", leader=F.min("first")
    )
    return join_lookup(
        hashed_docs, leaders.select("fingerprint", "leader"), ["fingerprint"]
    ).select(
        *hashed_docs.columns,
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader.key")).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per cluster from `find_near_duplicates`, preserving all columns."""
    key = unique_column_name(docs, "key")
    keys_to_keep = (
        find_near_duplicates(docs, config)
        .filter("representative")
        .select(col("key").alias(key))
    )
    deduped = docs.withColumn(key, document_key()).dropDuplicates([key])
    return deduped.join(keys_to_keep.distinct(), key, "left_semi").drop(key)


def find_hamming_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges `a < b` between fingerprints within the maximum Hamming distance.

    Values in the `fingerprint` column must be unique.

    Index entries are bucketed by the bits selected by `mask`. Each probe looks up a `target`, which
    is its fingerprint with some bits flipped. Oversized buckets are re-indexed on segments of their
    unmasked bits instead of being compared. Fewer unmasked bits allow fewer distinct fingerprints,
    so this terminates after a few levels and the work per fingerprint is bounded by a constant.
    """
    entries = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    probes = entries.withColumn("target", col("fingerprint"))
    masks, edge_dfs = [0], []
    while masks:
        balls = _hamming_balls(masks, config)
        entries, probes = _build_index(entries, balls), _expand_probes(
            probes, balls, config
        )
        bucket_sizes = entries.groupBy(*_BUCKET_KEYS).count()
        oversized = checkpoint(
            bucket_sizes.filter(col("count") > config.bucket_size).drop("count")
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            edge_dfs.append(_verify_candidates(probes, entries, config))
            break
        oversized = broadcast_if_small(oversized)
        small_bucket_dfs = [
            df.join(oversized, _BUCKET_KEYS, "left_anti") for df in (probes, entries)
        ]
        edge_dfs.append(_verify_candidates(*small_bucket_dfs, config))
        probes, entries = (
            checkpoint(df.join(oversized, _BUCKET_KEYS, "left_semi").hint("rebalance"))
            for df in (probes, entries)
        )
    return reduce(DataFrame.union, edge_dfs).distinct()


def _hamming_balls(masks: list[int], config: SimHashConfig) -> Column:
    """Generate a row per `segment` of the bits outside `mask`, with its Hamming ball's `flips`."""
    bits = [1 << bit for bit in range(BITS - 1)] + [-1 << BITS - 1]
    radii = range(config.max_distance // config.segments + 1)

    def build_ball(segment: list[int]) -> dict:
        flips = [
            sum(flip) for radius in radii for flip in combinations(segment, radius)
        ]
        return {"segment": sum(segment), "flips": flips}

    balls = {}
    for mask in masks:
        unmasked = [bit for bit in bits if not bit & mask]
        balls[mask] = [
            build_ball(unmasked[i :: config.segments]) for i in range(config.segments)
        ]
    schema = "map<string, array<struct<segment: bigint, flips: array<bigint>>>>"
    return inline(from_json(lit(json.dumps(balls)), schema)[col("mask").cast("string")])


def _build_index(entries: DataFrame, balls: Column) -> DataFrame:
    return entries.select("*", balls).selectExpr(
        "fingerprint",
        "mask | segment AS mask",
        "fingerprint & (mask | segment) AS bucket",
    )


def _expand_probes(
    probes: DataFrame, balls: Column, config: SimHashConfig
) -> DataFrame:
    remaining_distance = f"{config.max_distance} - bit_count(fingerprint ^ target)"
    return (
        probes.select("*", balls)
        .withColumn("flip", explode("flips"))
        .filter(f"bit_count(flip) <= ({remaining_distance}) div {config.segments}")
        # Matches are symmetric, so each pair only needs to be found in one direction.
        .filter("target != fingerprint OR target ^ flip <= target")
        .selectExpr(
            "fingerprint",
            "target ^ flip AS target",
            "mask | segment AS mask",
            "(target ^ flip) & (mask | segment) AS bucket",
        )
    )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, config: SimHashConfig
) -> DataFrame:
    return (
        probes.join(entries.withColumnRenamed("fingerprint", "other"), _BUCKET_KEYS)
        .filter(f"bit_count(fingerprint ^ other) BETWEEN 1 AND {config.max_distance}")
        .selectExpr(
            "least(fingerprint, other) AS a", "greatest(fingerprint, other) AS b"
        )
    )
