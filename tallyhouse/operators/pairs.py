"""Exact product co-occurrence counts. An order's basket is the set of its products.

Baskets are never truncated. A small basket is stored as a short array, which yields a bounded
number of pairs per product. Enumerating the pairs of a large basket is quadratic, so large baskets
use prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in
data cleaning", 2006): a pair that occurs in k baskets still occurs in at least one after each
product is pruned from its k - 1 largest baskets. Only the resulting candidate pairs are verified
against the pruned baskets.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.plans.joins import broadcast_if_small, join_lookup
from tallyhouse.plans.lineage import checkpoint

TILE_SIZE = 16
# Pruning a product from fewer baskets than allowed is less selective, but results stay exact.
MAX_PRUNED_PRODUCTS = 16
MEMBER_BYTES = 24


@dataclass(frozen=True)
class Baskets:
    """Baskets stored as `tiles` of `(order_id, products, large_size)`, with sorted product arrays.

    A small basket is a single tile with a null `large_size`; a large one is split across several.
    """

    tiles: DataFrame
    count: int
    large_rows: int

    def members(self) -> DataFrame:
        """Explode the tiles into one row per `order_id` and `product_id`."""
        return self.tiles.withColumn("product_id", explode("products")).drop("products")

    def product_counts(self) -> DataFrame:
        """Count the `orders` that contain each `product_id`."""
        return self.members().groupBy("product_id").agg(F.count("*").alias("orders"))


def build_baskets(items: DataFrame, tile_size: int = TILE_SIZE) -> Baskets:
    """Group `(order_id, product_id)` rows into baskets, dropping rows where either is null.

    An order with more than `tile_size` rows is considered large.
    """
    valid_items = items.select("order_id", "product_id").dropna()
    size = col("count")
    is_large = size > tile_size
    # Keep one row per large order and aggregate all other orders into a single row.
    basket_stats = checkpoint(
        valid_items.groupBy("order_id")
        .count()
        .groupBy(when(is_large, col("order_id")).alias("order_id"))
        .agg(
            F.count("*").alias("baskets"),
            F.sum(when(is_large, size)).alias("large_size"),
        )
    )
    totals = [zeroifnull(F.sum(name)) for name in ("baskets", "large_size")]
    count, large_rows, large_order_count = basket_stats.agg(
        *totals, F.count("order_id")
    ).first()

    large_orders = broadcast_if_small(
        basket_stats.dropna(), large_order_count * MEMBER_BYTES
    )
    items_with_size = join_lookup(valid_items, large_orders, ["order_id"], "left")
    tiles = _build_tiles(
        items_with_size, ceil(col("large_size") / tile_size), "large_size"
    )
    return Baskets(checkpoint(tiles.drop("tile")), count, large_rows)


def find_frequent_pairs(
    baskets: Baskets, min_orders: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return product pairs `a < b` in at least `min_orders` baskets, counted in `both_orders`."""
    return _find_pairs(baskets, min_orders, tile_size)


def find_strong_pairs(
    baskets: Baskets, min_orders: int, one_in: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return frequent pairs with a confidence of at least `1 / one_in` in both directions.

    This threshold lets a common product be pruned from more baskets and excludes its pairs with
    rare products.
    """
    pairs = with_product_counts(
        _find_pairs(baskets, min_orders, tile_size, one_in), baskets
    )
    is_strong = col("both_orders") * one_in >= greatest("orders_a", "orders_b")
    return pairs.filter(is_strong).select("a", "b", "both_orders")


def with_product_counts(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    """Add `orders_a` and `orders_b`, the number of baskets containing each product of a pair."""
    counts = baskets.product_counts()
    for side in ("a", "b"):
        pairs = join_lookup(pairs, counts.toDF(side, f"orders_{side}"), [side])
    return pairs


def _find_pairs(
    baskets: Baskets, min_orders: int, tile_size: int, one_in: int | None = None
) -> DataFrame:
    """Find frequent pairs, applying prefix filtering to large baskets.

    If `one_in` is set, pairs below the confidence threshold may be omitted or undercounted.
    """
    pairs = generate_pairs_within_tiles(
        baskets.tiles.filter(col("large_size").isNull())
    )
    is_frequent = col("both_orders") >= min_orders
    if not baskets.large_rows:
        return _count_pairs(pairs).filter(is_frequent)

    def maybe_broadcast(large_subset: DataFrame) -> DataFrame:
        return broadcast_if_small(large_subset, baskets.large_rows * MEMBER_BYTES)

    large_members = baskets.members().dropna(subset="large_size")
    candidates = large_members
    min_support = lit(min_orders)
    if one_in:
        counts = baskets.product_counts().withColumnRenamed("orders", "own_orders")
        candidates = checkpoint(join_lookup(large_members, counts, ["product_id"]))
        min_support = greatest(min_support, ceil(col("own_orders") / one_in))
    size_window = Window.partitionBy("product_id").orderBy(
        desc("large_size"), "order_id"
    )
    pruned = checkpoint(
        candidates.withColumn("place", row_number().over(size_window))
        .filter((col("place") <= MAX_PRUNED_PRODUCTS) & (col("place") < min_support))
        .groupBy("product_id")
        .agg(collect_list("order_id").alias("orders"))
    )
    excluded = pruned.select("product_id", explode("orders").alias("order_id"))
    remaining = candidates.join(
        maybe_broadcast(excluded), ["order_id", "product_id"], "left_anti"
    )
    generate_pairs = (
        partial(_generate_pairs_with_similar_support, one_in=one_in)
        if one_in
        else _generate_pairs_by_tile
    )
    pair_counts = _count_pairs(pairs.unionByName(generate_pairs(remaining, tile_size)))
    for side in ("a", "b"):
        pruned_col = f"withheld_{side}"
        pair_counts = join_lookup(
            pair_counts, maybe_broadcast(pruned).toDF(side, pruned_col), [side], "left"
        )
        pair_counts = pair_counts.filter(is_frequent | col(pruned_col).isNotNull())
    return _add_pruned_counts(pair_counts, maybe_broadcast(large_members)).filter(
        is_frequent
    )


def generate_pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    """Generate product pairs `a < b` within each tile. Tile size bounds the pairs per product."""
    exploded = tiles.select("products", posexplode("products").alias("place", "a"))
    return exploded.select("a", explode(after("products", col("place"))).alias("b"))


def after(array_col: str, index: Column) -> Column:
    """Return the elements of `array_col` after the zero-based `index`."""
    return F.slice(array_col, index + 2, F.size(array_col))


def _build_tiles(members: DataFrame, num_tiles: Column, *group_cols: str) -> DataFrame:
    """Hash each order's products into `num_tiles` sorted arrays, or one if `num_tiles` is null."""
    tile = pmod(xxhash64("product_id"), num_tiles).alias("tile")
    products = sort_array(collect_set("product_id")).alias("products")
    return members.groupBy("order_id", tile, *group_cols).agg(products)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("both_orders"))


def _generate_pairs_with_similar_support(
    members: DataFrame, tile_size: int, one_in: int
) -> DataFrame:
    """Generate pairs whose support counts (`own_orders`) differ by at most a factor of `one_in`."""
    with_support = members.withColumn("product_id", struct("product_id", "own_orders"))
    support_cols = ("a.own_orders", "b.own_orders")
    return (
        _generate_pairs_by_tile(with_support, tile_size)
        .filter(greatest(*support_cols) <= one_in * least(*support_cols))
        .selectExpr("a.product_id AS a", "b.product_id AS b")
    )


def _generate_pairs_by_tile(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate the remaining pairs in large baskets, partitioning the work by tile pair."""
    counts = members.groupBy("order_id").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = checkpoint(
        _build_tiles(join_lookup(members, counts, ["order_id"]), col("tiles"), "tiles")
    )
    tile_ids = explode(sequence(lit(0).cast("long"), col("tiles") - 1))
    replicated = tiles.select("order_id", "tile", tile_ids.alias("other"), "products")
    # Force a sort-merge join: a broadcast would skip the shuffle that distributes the work.
    tile_pairs = replicated.join(
        replicated.toDF("order_id", "other", "tile", "partners").hint("merge"),
        ["order_id", "tile", "other"],
    )
    return (
        tile_pairs.select(explode("products").alias("a"), "partners")
        .select("a", explode("partners").alias("b"))
        .filter(col("a") < col("b"))
    )


def _add_pruned_counts(pair_counts: DataFrame, large_members: DataFrame) -> DataFrame:
    """Add to each pair's count the shared baskets from which at least one product was pruned."""

    def build_keys(order_ids: Column, product_col: str) -> Column:
        product_id = col(product_col).alias("product_id")
        return transform(order_ids, lambda x: struct(x.alias("order_id"), product_id))

    # This is null unless both products occur in some large basket. Other pairs have no match, so
    # their null join key is salted with the pair's hash to avoid skew.
    lookup_keys = concat(
        build_keys(col("withheld_a"), "b"),
        build_keys(array_except("withheld_b", "withheld_a"), "a"),
    )
    return (
        pair_counts.select("a", "b", "both_orders", inline_outer(lookup_keys))
        .withColumn("product_id", coalesce("product_id", xxhash64("a", "b")))
        .join(large_members, ["order_id", "product_id"], "left")
        .groupBy("a", "b")
        .agg((F.max("both_orders") + F.count("large_size")).alias("both_orders"))
    )
