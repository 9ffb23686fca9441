"""Market basket analysis: product pairs, bundles, centrality and frequent itemsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from tallyhouse.operators.graphs import connected_components, degrees, page_rank
from tallyhouse.operators.pairs import (
    Baskets,
    after,
    find_frequent_pairs,
    build_baskets,
    find_strong_pairs,
    with_product_counts,
)
from tallyhouse.plans.joins import broadcast_if_small, join_lookup
from tallyhouse.plans.lineage import checkpoint


def compute_pair_lift(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return frequent pairs with their `lift`, the ratio of observed to expected co-occurrence."""
    pairs = with_product_counts(find_frequent_pairs(baskets, min_orders), baskets)
    marginal_product = col("orders_a").cast("double") * col("orders_b")
    lift = col("both_orders") * float(baskets.count) / marginal_product
    return pairs.withColumn("lift", lift).withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )


def find_bundles(baskets: Baskets, min_orders: int = 3, one_in: int = 10) -> DataFrame:
    """Group products into bundles, the connected components of the graph of strong pairs.

    A pair is strong if it occurs in at least `min_orders` baskets and in at least 1 / `one_in` of
    each product's baskets.
    """
    edges = checkpoint(find_strong_pairs(baskets, min_orders, one_in).select("a", "b"))
    components = connected_components(edges).join(degrees(edges), "node")
    return components.toDF("product_id", "bundle_id", "bundle_size", "links")


def compute_centrality(
    baskets: Baskets, min_orders: int = 2, steps: int = 20
) -> DataFrame:
    """Compute each product's PageRank `score` in the pair graph, weighted by shared baskets."""
    edges = find_frequent_pairs(baskets, min_orders).withColumnRenamed(
        "both_orders", "weight"
    )
    return page_rank(edges, steps).withColumnRenamed("node", "product_id")


def find_frequent_itemsets(
    baskets: Baskets, min_orders: int = 3, one_in: int = 2000, max_size: int = 5
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` products.

    An itemset must occur in at least `min_orders` baskets and at least 1 / `one_in` of all baskets.
    Itemsets are extended one product at a time, in ascending ID order. The candidates in each
    basket are limited to products that formed a frequent itemset with the same prefix, which
    avoids enumerating rare combinations.
    """
    basket_count = baskets.count
    min_count = max(min_orders, -(-basket_count // one_in))
    frequent_products = baskets.product_counts().filter(col("orders") >= min_count)
    pruned = build_baskets(
        _filter_basket_members(baskets, checkpoint(frequent_products))
    )
    pairs = checkpoint(find_frequent_pairs(pruned, min_count))

    # Array sizes are bounded: at most `one_in` * mean basket size products can be frequent.
    projected_baskets = _extend_prefixes(
        _filter_basket_members(
            pruned, degrees(pairs).withColumnRenamed("node", "product_id")
        )
        .groupBy("order_id")
        .agg(sort_array(collect_list("product_id")).alias("offered"))
        .select(
            array().cast("array<long>").alias("prefix"), "offered", lit(1).alias("n")
        )
    )
    itemsets = level = pairs.selectExpr(
        "array(a) AS prefix", "b AS last", "both_orders AS n"
    )
    for _ in range(3, max_size + 1):
        level, projected_baskets = _mine_next_level(level, projected_baskets, min_count)
        if level.isEmpty():
            break
        itemsets = itemsets.unionByName(level)

    products = array_append("prefix", col("last"))
    return itemsets.select(
        array_join(products.cast("array<string>"), ",").alias("product_ids"),
        size(products).alias("set_size"),
        col("n").alias("total_orders"),
        try_divide("n", lit(basket_count)).alias("support"),
    )


def _mine_next_level(
    level: DataFrame, projected_baskets: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the next level's frequent itemsets `(prefix, last, n)` and their projected baskets.

    The itemsets have one more product than those in `level`. A projected basket represents `n`
    baskets that contain every product in `prefix` and the candidate extensions in `offered`.
    """
    extensions = level.groupBy("prefix").agg(collect_list("last").alias("frequent"))
    pruned = join_lookup(projected_baskets, extensions, ["prefix"]).withColumn(
        "offered", sort_array(array_intersect("offered", "frequent"))
    )
    extended = checkpoint(_extend_prefixes(pruned))
    counts = (
        extended.select("prefix", explode("offered").alias("last"), "n")
        .groupBy("prefix", "last")
        .agg(F.sum("n").alias("n"))
    )
    return checkpoint(counts.filter(col("n") >= min_count)), extended


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Extend each prefix by each candidate, keep the later candidates and merge duplicate rows."""
    return (
        projected_baskets.select("*", posexplode("offered").alias("place", "product"))
        .filter(col("place") < size("offered") - 1)
        .groupBy(
            array_append("prefix", col("product")).alias("prefix"),
            after("offered", col("place")).alias("offered"),
        )
        .agg(F.sum("n").alias("n"))
    )


def _filter_basket_members(baskets: Baskets, products: DataFrame) -> DataFrame:
    product_ids = broadcast_if_small(products.select("product_id"))
    return join_lookup(baskets.members(), product_ids, ["product_id"], "left_semi")
