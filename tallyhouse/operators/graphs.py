"""Connected components and PageRank over undirected edges `(a, b)`."""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.plans.joins import join_lookup, with_group_aggregates
from tallyhouse.plans.lineage import cached, checkpoint

# Number of Arrow batches (10,000 rows each by default) that a task merges at a time.
BATCHES_IN_MEMORY = 100
LIST_SIZE = 100_000
STEPS_PER_CHECKPOINT = 5

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    endpoints = stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    return edges.select(endpoints, *edges.drop("a", "b").columns)


def degrees(edges: DataFrame) -> DataFrame:
    """Return each `node` with its degree as `links`."""
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(count("*").alias("links"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component` (smallest node ID) and component `size`.

    Self-loops are ignored. The graph is contracted until no edges remain: each node is merged into
    a nearby representative, chosen by a hash that is reseeded every iteration (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). This takes a logarithmic number of
    iterations even for a long chain, and a node's neighbours never have to fit in one task.
    """
    edges = checkpoint(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    contractions = []
    while not contractions or not edges.isEmpty():
        representatives = checkpoint(
            _pick_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            edges = _map_to_representatives(edges, endpoint, representatives)
        endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
        edges = checkpoint(
            edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
        )

    members = contractions.pop()
    for representatives in reversed(contractions):
        members = checkpoint(
            _map_to_representatives(representatives, "leader", members)
        )
    components = with_group_aggregates(
        members, "leader", component=F.min("node"), size=count("*")
    )
    return components.drop("leader")


def page_rank(
    edges: DataFrame, steps: int = 20, damping: float = 0.85, list_size: int = LIST_SIZE
) -> DataFrame:
    """Return each `node` with its degree (`links`) and PageRank `score` after `steps` iterations.

    `edges` must contain each edge once, with a positive `weight`. Scores start uniform and sum
    to 1. Edges are partitioned once, as adjacency lists, so each iteration shuffles only scores.
    Nodes with more than `list_size` neighbours are split across several lists and tasks.
    """
    directed_edges = checkpoint(symmetrize_edges(edges.select("a", "b", "weight")))
    # Edges are symmetric, so these aggregates are the same over incoming and outgoing edges.
    totals = [F.sum("weight").alias("total"), count("*").alias("links")]
    nodes = checkpoint(directed_edges.groupBy("a").agg(*totals))
    node_count, max_degree = nodes.agg(count("*"), zeroifnull(F.max("links"))).first()

    list_count = ceil(F.col("links") / list_size)
    needs_salting = max_degree > list_size
    join_keys = ["a", "list"] if needs_salting else ["a"]
    if needs_salting:
        directed_edges = join_lookup(directed_edges, nodes, ["a"]).withColumn(
            "list", pmod(xxhash64("b"), list_count)
        )
    salts = explode(sequence(lit(0), list_count - 1))
    inflow = F.sum(F.col("score") * F.col("weight") / F.col("total"))
    score = ((1 - damping) / max(node_count, 1) + damping * inflow).alias("score")

    scores = nodes.withColumn("score", lit(1 / max(node_count, 1)))
    targets = collect_list(struct("b", "weight")).alias("targets")
    with cached(directed_edges.groupBy(*join_keys).agg(targets)) as adjacency:
        for step in range(1, steps + 1):
            source_scores = (
                scores.withColumn("list", salts) if needs_salting else scores
            )
            contributions = adjacency.join(
                source_scores.hint("shuffle_hash"), join_keys
            ).selectExpr("inline(targets) AS (a, weight)", "score", "total")
            scores = contributions.groupBy("a").agg(score, *totals)
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = checkpoint(scores)
    return scores.select(F.col("a").alias("node"), "links", "score")


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    joined = join_lookup(df, representatives.toDF(column, "next"), [column], "left")
    return joined.withColumn(column, coalesce("next", column)).select(*df.columns)


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `leader`, the lowest-hash node in any of its task-local components."""
    node_type = edges.schema["a"].dataType.simpleString()
    hashes = {
        f"hash_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    return (
        symmetrize_edges(edges)
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
        .withColumns(hashes)
        .mapInArrow(_contract_partition, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(min_by("leader", xxhash64(lit(seed), "leader")).alias("leader"))
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, BATCHES_IN_MEMORY):
        endpoints = pa.concat_arrays(
            [batch[col] for col in ("a", "b") for batch in group]
        )
        hashes = np.concatenate(
            [batch[col] for col in ("hash_a", "hash_b") for batch in group]
        )
        # Dictionary-encode in hash order so that the lowest-hash node gets the smallest index.
        hash_order = np.argsort(hashes)
        encoded = endpoints.take(hash_order).dictionary_encode()
        node_indices = np.empty_like(hash_order)
        node_indices[hash_order] = encoded.indices
        nodes = encoded.dictionary
        roots = _label_local_components(*np.split(node_indices, 2), len(nodes))
        yield pa.record_batch({"node": nodes, "leader": nodes.take(roots)})


def _label_local_components(
    a: np.ndarray, b: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node index below `node_count` with the smallest index in its component."""
    roots = np.arange(node_count)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
