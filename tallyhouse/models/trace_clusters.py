"""Clustering of error blocks by root cause.

Stack traces with different exceptions never match. Otherwise, similarity is the weighted Jaccard
index over message words and stack frames, with both groups carrying about the same total weight.
Frame weights decay with depth, so a truncated or padded trace is still similar to the full one. An
identical message or identical top frames alone are enough to meet the default threshold. A block
that starts at a `Caused by` line has neither, so it is linked to the most common trace of the
exception it names.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    max_by,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.log_fields import (
    EXCEPTION_PATTERN,
    HEAD_PATTERN,
    exception_name,
    frame_name,
)
from tallyhouse.operators.blocks import BlockRule, block_lines, in_body
from tallyhouse.operators.graphs import connected_components
from tallyhouse.plans.joins import join_lookup, with_group_aggregates
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import with_position
from tallyhouse.plans.projection import with_computed_columns

# Text that varies between occurrences of one error: the log header, key=value fields and numbers.
NOISE_PATTERN = rf"{HEAD_PATTERN}|\b\w++=\S*|{EXCEPTION_PATTERN}:?|[0-9]+"
FRAGMENT_PATTERN = r"\A\s*Caused by\b"
FEATURE_COLUMNS = ("exception_name", "message", "frames")


def cluster_blocks(
    lines: DataFrame, rule: BlockRule = BlockRule(), min_similarity: float = 0.25
) -> DataFrame:
    """Return one row per error block with its `exception_name`, `top_frame` and cluster.

    `cluster_id` starts at 1, largest cluster first. `cluster_blocks` is the cluster's size and
    `cluster_label` is the exception and message of its most common trace. If `rule.text` is set,
    only blocks whose header contains it are clustered; a match mid-trace does not start a block.

    Identical traces are deduplicated first. For each of its words and frames, a trace is then
    linked to the most common trace with that feature, if the pair meets `min_similarity`. The cost
    is linear in the number of distinct traces, even when most share one root cause.
    """
    blocks = checkpoint(
        _extract_traces(lines, rule).withColumn("trace", xxhash64(*FEATURE_COLUMNS))
    )
    traces = checkpoint(
        blocks.groupBy("trace", *FEATURE_COLUMNS).agg(count("*").alias("blocks"))
    )
    is_complete = ~col("message").rlike(FRAGMENT_PATTERN)
    most_common_trace = max_by("trace", struct(is_complete, "blocks", "trace"))
    fragments = with_group_aggregates(
        traces, "exception_name", b=most_common_trace
    ).filter(~is_complete)
    edges = _link_similar_traces(traces.filter(is_complete), min_similarity).select(
        "a", "b"
    )
    components = connected_components(edges.union(fragments.select("trace", "b")))
    members = traces.join(components, col("trace") == col("node"), "left").withColumn(
        "cluster", coalesce("component", "trace")
    )
    label = trim(concat_ws(" ", "exception_name", "message"))
    clusters = with_position(
        members.groupBy("cluster").agg(
            F.sum("blocks").alias("cluster_blocks"),
            max_by(label, struct(is_complete, "blocks", "trace")).alias(
                "cluster_label"
            ),
        ),
        desc("cluster_blocks"),
        "cluster",
        name="cluster_id",
    )
    assignments = join_lookup(members.select("trace", "cluster"), clusters, ["cluster"])
    return join_lookup(blocks, assignments, ["trace"]).select(
        "path",
        "start_line",
        "exception_name",
        get("frames", 0).alias("top_frame"),
        "cluster_id",
        "cluster_blocks",
        "cluster_label",
    )


def _extract_traces(lines: DataFrame, rule: BlockRule) -> DataFrame:
    header = F.max(when(~in_body(), col("line")))
    message = regexp_replace(regexp_replace(header, NOISE_PATTERN, ""), r"\s+", " ")
    frame = struct("line_no", frame_name(col("line")).alias("frame"))
    frames = array_compact(sort_array(collect_list(when(in_body(), frame))).frame)
    return (
        block_lines(lines, replace(rule, text=None))
        .groupBy("path", "start_line")
        .agg(
            exception_name(header).alias("exception_name"),
            trim(message).alias("message"),
            array_distinct(frames).alias("frames"),
            header.contains(rule.text or "").alias("is_wanted"),
        )
        .filter("is_wanted")
    )


def _link_similar_traces(traces: DataFrame, min_similarity: float) -> DataFrame:
    """Link each trace to the most common trace per feature if the pair meets `min_similarity`."""
    word_features = transform(
        "words", lambda word: _make_feature("word", word, 1 / size("words"))
    )
    frame_features = transform(
        "frames", lambda name, depth: _make_feature("frame", name, 0.5 ** (depth + 1))
    )
    weights = map_from_entries(concat(word_features, frame_features))
    trace_weights = with_computed_columns(
        traces, words=array_distinct(split("message", " "))
    ).select("trace", "blocks", weights.alias("weights"))
    features = trace_weights.withColumn("feature", explode(map_keys("weights")))
    most_common = features.groupBy("feature").agg(
        max_by("trace", struct("blocks", "trace")).alias("b")
    )
    pairs = (
        join_lookup(features, most_common, ["feature"])
        .selectExpr("trace AS a", "b")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, trace_weights.drop("blocks").toDF(side, f"weights_{side}"), [side]
        )

    def sum_weights(combine) -> Column:
        combined = map_zip_with(
            "weights_a",
            "weights_b",
            lambda _, a, b: combine(zeroifnull(a), zeroifnull(b)),
        )
        return aggregate(map_values(combined), lit(0.0), lambda acc, x: acc + x)

    return pairs.filter(sum_weights(least) >= min_similarity * sum_weights(greatest))


def _make_feature(feature_type: str, value: Column, weight: Column) -> Column:
    key = xxhash64("exception_name", lit(feature_type), value)
    return struct(key.alias("key"), weight.alias("weight"))
