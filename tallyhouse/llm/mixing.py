"""Weighted mixing of data sources using capped water-filling.

A word budget is allocated to sources by weight, with each source capped at a maximum number of
epochs. Any excess from capped sources is redistributed to the others. Each document is included
once per full epoch of its source, and a seeded sample of whole documents fills the partial epoch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.columns import (
    numbers,
    unique_column_name,
    text_or_empty,
    split_words,
)
from tallyhouse.plans.joins import broadcast_if_small, join_lookup
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import with_position

_MAX_SAMPLE_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class MixConfig:
    """A word budget of `epochs` times the corpus size, with each source capped at `max_epochs`."""

    epochs: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.epochs < 0 or self.max_epochs < 0:
            raise ValueError("epochs cannot be negative")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """Return `(source, weight)`, assigning `cycle` round-robin in code point order, nulls last."""
    ranked = with_position(docs.select("source").distinct(), asc_nulls_last("source"))
    weight = array(*map(lit, cycle))[(col("position") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each row of `docs` appears in the mix, given `(source, weight)` rows.

    Returns `doc_id`, `source`, the document's `size` in words, `source_size`, the source's `target`
    and the row's `copies`. Each source's word count is within half a document of its target. If all
    weighted sources reach their cap, the mix stays below its budget.

    Null is treated as a regular source. Sources without a positive weight get no copies, and
    multiple weights for one source are summed. Null and empty texts have size 0, and long texts are
    never split. Rows with the same id and text share a sample hash, so they are sampled as one
    larger document. Null ids are allowed, empty input gives empty output, and other columns are
    ignored.
    """
    doc_sizes = _measure_documents(docs, config)
    doc_plan = join_lookup(
        doc_sizes, _plan_sources(doc_sizes, weights, config), ["source"]
    )
    copies = _copy_count(col("draw"), struct("whole", "cutoff")).alias("copies")
    return doc_plan.select("doc_id", "source", "size", "source_size", "target", copies)


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of `docs` by its copy count from `plan_mix`, preserving all columns.

    The plan has one row per source, so texts are not shuffled unless it is too large to broadcast.
    """
    plan_col = unique_column_name(docs, "plan")
    sources = _plan_sources(_measure_documents(docs, config), weights, config)
    plan = sources.select(struct("source", "whole", "cutoff").alias(plan_col))
    return (
        docs.join(plan, col("source").eqNullSafe(col(plan_col).source))
        .withColumn(
            plan_col, explode(numbers(_copy_count(_sample_hash(config), col(plan_col))))
        )
        .drop(plan_col)
    )


def allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to each `(source_size, weight)` row.

    Every source gets the same number of words per unit of weight, up to its cap. The excess from
    capped sources is redistributed until no more sources reach their cap. Only aggregates are
    collected to the driver.
    """
    cap = config.max_epochs * col("source_size")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            config.epochs * F.sum("source_size")
            - config.max_epochs
            * F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(cap, words_per_weight * col("weight")).cast("double")
            return sources.withColumn("target", target)
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _sample_hash(config: MixConfig) -> Column:
    return shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 1)


def _copy_count(sample_hash: Column, plan: Column) -> Column:
    return plan.whole + (sample_hash <= plan.cutoff).cast("long")


def _measure_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = size(split_words(text_or_empty())).cast("long").alias("size")
    return checkpoint(
        docs.select("doc_id", "source", word_count, _sample_hash(config).alias("draw"))
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target`, full epochs (`whole`) and hash `cutoff` for an extra copy."""
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = checkpoint(
        join_lookup(totals, source_weights, ["source"], "left").fillna({"weight": 0.0})
    )
    sources = (
        allocate_targets(sources, config)
        .withColumn("whole", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn("wanted", col("target") - col("whole") * col("source_size"))
    )
    plan = join_lookup(
        sources, _compute_cutoffs(doc_sizes, sources), ["source"], "left"
    ).fillna({"cutoff": -1})
    plan = plan.select("source", "source_size", "target", "whole", "cutoff")
    return broadcast_if_small(checkpoint(plan))


def _compute_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the inclusive hash cutoff that brings each source's sample closest to `wanted` words.

    The hash range of a source with n documents is split into about sqrt(n) buckets. Their running
    totals identify the bucket containing the cutoff, so only that bucket's documents are sorted.
    """
    bucket_width = expr(f"{_MAX_SAMPLE_HASH} div ceil(sqrt(documents))").alias(
        "band_width"
    )
    sources_to_sample = sources.filter(col("wanted") > 0).select(
        "source", "wanted", bucket_width
    )
    bucket = expr("draw div band_width")

    def compute_remaining_words(order_col: str) -> Column:
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        )
        return col("wanted") - (running_total - col("size"))

    cutoff_buckets = checkpoint(
        join_lookup(doc_sizes, broadcast_if_small(sources_to_sample), ["source"])
        .groupBy("source", "wanted", "band_width", bucket.alias("band"))
        .agg(F.sum("size").alias("size"))
        .withColumn("wanted", compute_remaining_words("band"))
        .filter((col("wanted") > 0) & (col("wanted") <= col("size")))
        .drop("size")
    )
    max_sampled_hash = F.max(when(col("size") <= 2 * col("wanted"), col("draw")))
    prev_bucket_end = F.min(col("band") * col("band_width") - 1)
    return (
        join_lookup(doc_sizes, broadcast_if_small(cutoff_buckets), ["source"])
        .filter(bucket == col("band"))
        .groupBy("source", "wanted", "band_width", "band", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("wanted", compute_remaining_words("draw"))
        .groupBy("source")
        .agg(coalesce(max_sampled_hash, prev_bucket_end).alias("cutoff"))
    )
