"""Product recommendations based on association rules and popularity."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    zeroifnull,
)

from tallyhouse.operators.graphs import symmetrize_edges
from tallyhouse.operators.pairs import find_frequent_pairs, build_baskets
from tallyhouse.operators.records import deduplicate_orders, normalize_items
from tallyhouse.plans.joins import broadcast_if_small, join_lookup
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import with_position
from tallyhouse.plans.parallel import repartition_if_small

RANKS_PER_ROW = 4096

CUSTOMER_COLUMN = "order_customer_id"


@dataclass(frozen=True)
class RuleSettings:
    """Settings for association rule mining.

    Every product pair that meets `min_orders` (support) and `min_confidence` becomes a rule.
    `prior_orders` is added to the antecedent's order count to smooth the confidence, so a couple of
    chance co-occurrences do not produce a strong rule.
    """

    min_orders: int = 2
    min_confidence: float = 0.02
    prior_orders: int = 10


def association_rules(
    items: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Mine association rules `product_id` -> `suggested`, with their `confidence`.

    `items` must have `order_id` and `product_id` columns. Pair counts are exact regardless of order
    size, and there is no limit on the number of rules per product.
    """
    baskets = build_baskets(items)
    pairs = symmetrize_edges(
        find_frequent_pairs(baskets, settings.min_orders)
    ).withColumnsRenamed({"a": "product_id", "b": "suggested"})
    confidence = col("both_orders") / (col("orders") + settings.prior_orders)
    return (
        join_lookup(pairs, baskets.product_counts(), ["product_id"])
        .filter(confidence >= settings.min_confidence)
        .select("product_id", "suggested", confidence.alias("confidence"))
    )


def recommend(
    orders: DataFrame,
    items: DataFrame,
    cutoff_date: date,
    top_k: int = 10,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Recommend the `top_k` products that each customer had not ordered before `cutoff_date` (UTC).

    A product's `score` is the share of customers who ordered it, plus the confidence of every rule
    that suggests it from the customer's purchase history. Only products that are suggested by a
    rule or are among the most popular can reach the top k, so only those are scored.
    """
    past_orders = deduplicate_orders(orders.dropna(subset=CUSTOMER_COLUMN)).filter(
        col("order_day") < cutoff_date
    )
    purchases = checkpoint(
        join_lookup(
            normalize_items(items).dropna(subset="product_id"),
            past_orders,
            ["order_id"],
        ).select(CUSTOMER_COLUMN, "order_id", "product_id")
    )
    history = checkpoint(purchases.select(CUSTOMER_COLUMN, "product_id").distinct())
    popularity = _rank_by_popularity(history)
    shares = popularity.select(col("product_id").alias("suggested"), "share")
    rules = checkpoint(
        join_lookup(association_rules(purchases, settings), shares, ["suggested"])
    )
    rule_candidates = join_lookup(
        repartition_if_small(history), broadcast_if_small(rules), ["product_id"]
    ).select(
        CUSTOMER_COLUMN, col("suggested").alias("product_id"), "share", "confidence"
    )
    candidates = rule_candidates.unionByName(
        _get_popular_candidates(history, popularity, top_k), True
    ).unionByName(history.withColumn("is_owned", lit(True)), True)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    score = F.max("share") + zeroifnull(F.sum(col("confidence").cast("decimal(8, 7)")))
    rank_window = Window.partitionBy(CUSTOMER_COLUMN).orderBy(
        desc("score"), "product_id"
    )
    return (
        candidates.groupBy(CUSTOMER_COLUMN, "product_id")
        .agg(score.alias("score"), count("is_owned").alias("owned"))
        .filter(col("owned") == 0)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_k)
        .select(CUSTOMER_COLUMN, col("position").cast("long"), "product_id", "score")
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Return the `share` of customers who ordered each product and its popularity `rank`."""
    customer_count = history.select(CUSTOMER_COLUMN).distinct().count()
    shares = history.groupBy("product_id").agg(
        (count("*") / max(customer_count, 1)).alias("share")
    )
    return with_position(shares, desc("share"), "product_id", name="rank")


def _get_popular_candidates(
    history: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return enough popular products per customer to include `top_k` they have not ordered."""
    max_rank, start = col("depth"), col("first")
    ranks = (
        history.groupBy(CUSTOMER_COLUMN)
        .agg((count("*") + top_k).alias("depth"))
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(RANKS_PER_ROW))))
        # Repartition to avoid skew from exploding all of a customer's ranks in a single task.
        .repartition(CUSTOMER_COLUMN, "first")
        .withColumn(
            "rank", explode(sequence(start, least(start + RANKS_PER_ROW - 1, max_rank)))
        )
    )
    return join_lookup(ranks, popularity, ["rank"]).select(
        CUSTOMER_COLUMN, "product_id", "share"
    )
