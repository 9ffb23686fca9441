"""Approximate aggregations using mergeable, fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.dates import GRAINS, month_label, month_number, period_key
from tallyhouse.functions.money import cents_to_double
from tallyhouse.operators.records import (
    deduplicate_orders,
    deduplicate_products,
    normalize_items,
)
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.ordering import with_position

# HyperLogLog standard error is 0.8% with 2^14 registers and 0.4% with 2^16.
DISTINCT_PRECISION = 14
OVERLAP_PRECISION = 16
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Sketches are pre-merged in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256
# Maximum sketches per block in the self-join (4 MiB at OVERLAP_PRECISION).
BLOCK_SKETCHES = 64


def estimate_distinct_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products sold per UTC day, month and year.

    Only daily sketches are built from the rows; they are then merged into months and years.
    """
    id_cols = {
        "est_orders": "order_id",
        "est_customers": "order_customer_id",
        "est_products": "product_id",
    }
    dated_orders = deduplicate_orders(orders.dropna(subset="order_date"))
    daily_sketches = (
        join_lookup(normalize_items(items), dated_orders, ["order_id"])
        .groupBy("order_day")
        .agg(
            *(
                hll_sketch_agg(key, DISTINCT_PRECISION).alias(name)
                for name, key in id_cols.items()
            )
        )
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_key(col("order_day"), grain).alias("period"),
        )
        for grain in GRAINS
    ]
    return (
        daily_sketches.select(inline(array(*periods)), *id_cols)
        .groupBy("grain", "period")
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols)
        )
    )


def estimate_order_value_percentiles(
    sales: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per UTC month. Each estimate is an actual order value."""
    fractions = [percent / 100 for percent in percents]
    return (
        sales.dropna(subset="order_day")
        .groupBy(month_number(col("order_day")).alias("month"))
        .agg(
            count("*").alias("total_orders"),
            percentile_approx("cents", fractions, PERCENTILE_ACCURACY).alias("values"),
        )
        .select("*", posexplode("values").alias("place", "cents"))
        .select(
            month_label(col("month")).alias("period"),
            lit(list(percents))[col("place")].alias("pct"),
            "total_orders",
            cents_to_double(col("cents")).alias("est_value"),
        )
    )


def estimate_best_sellers(items: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return products on at least `1 / one_in` of order lines, with estimated line counts.

    The frequent-items sketch never underestimates, so there are no false negatives. It is sized
    to overestimate by less than a fifth of the threshold.
    """
    # A sketch tracking m products has a count error of at most 3.5 / m of the total row count.
    max_tracked = math.ceil(3.5 * 5 * one_in)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {2 * one_in})"
    return (
        normalize_items(items)
        .dropna(subset="product_id")
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_tracked})").alias("sketch"),
            count("*").alias("lines"),
        )
        # Use a dummy grouping key so empty input yields no rows instead of an untyped sketch.
        .groupBy(col("lines") > 0)
        .agg(expr(top_k_expr).alias("top"), F.sum("lines").alias("total_lines"))
        .select(inline("top").alias("product_id", "est_lines"), "total_lines")
        .filter(col("est_lines") * one_in >= col("total_lines"))
    )


def estimate_category_overlap(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of categories.

    Customers are aggregated into one sketch per category, so only the sketches are self-joined.
    """
    customer_orders = deduplicate_orders(orders.dropna(subset="order_customer_id"))
    catalogue = deduplicate_products(products.dropna(subset="product_cat_id"))
    categorized_items = join_lookup(normalize_items(items), catalogue, ["product_id"])
    sketches = with_position(
        join_lookup(categorized_items, customer_orders, ["order_id"])
        .groupBy("product_cat_id")
        .agg(hll_sketch_agg("order_customer_id", OVERLAP_PRECISION).alias("sketch"))
        .withColumn("customers", hll_sketch_estimate("sketch")),
        "product_cat_id",
    )
    union_size = col("est_either")
    intersection_size = col("a.customers") + col("b.customers") - union_size
    return (
        _self_join_in_blocks(sketches)
        .withColumn(
            "est_either", hll_sketch_estimate(hll_union("a.sketch", "b.sketch"))
        )
        .select(
            col("a.product_cat_id").alias("category_a"),
            col("b.product_cat_id").alias("category_b"),
            union_size,
            least(greatest(intersection_size, lit(0)), union_size).alias("est_both"),
        )
    )


def _self_join_in_blocks(sketches: DataFrame) -> DataFrame:
    """Return every pair of rows as structs `a` and `b`, where `a.position < b.position`.

    Block pairs are distributed across tasks before being exploded into row pairs, so a sketch is
    shuffled once per block pair rather than once per row pair.
    """
    num_sketches = sketches.count()
    block_size = min(math.isqrt(num_sketches) + 1, BLOCK_SKETCHES)
    blocks = sketches.groupBy(
        expr(f"(position - 1) div {block_size}").alias("block")
    ).agg(collect_list(struct(*sketches.columns)).alias("members"))
    right_blocks = blocks.selectExpr(
        "members AS partners", "explode(sequence(0, block)) AS block"
    )
    parallelism = sketches.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.hint("merge")
        .join(right_blocks, "block")
        .repartition(max(parallelism, (num_sketches // BLOCK_SKETCHES) ** 2 // 16))
        .select(explode("members").alias("a"), "partners")
        .select("a", explode("partners").alias("b"))
        .filter(col("a.position") < col("b.position"))
    )
