"""Revenue by product and category. Rows are deduplicated and null amounts are treated as 0."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from tallyhouse.functions.dates import month_label, month_number
from tallyhouse.functions.money import cents_to_double
from tallyhouse.operators.prices import is_price_below
from tallyhouse.operators.records import (
    deduplicate_items,
    deduplicate_orders,
    deduplicate_products,
)
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.ordering import (
    slice_by_sorting,
    sum_after,
    sum_before,
    with_running,
)


def compute_category_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue, units and order counts by UTC month and category.

    `under_100_amount` is the revenue from products priced under 100. Items with no matching
    product are retained under the null category.
    """
    product_lookup = deduplicate_products(products).select(
        "product_id",
        "product_cat_id",
        is_price_below(col("price_cents"), 100).alias("under_100"),
    )
    order_months = deduplicate_orders(orders).select(
        "order_id", month_number(col("order_day")).alias("month")
    )
    order_totals = (
        join_lookup(deduplicate_items(items), product_lookup, ["product_id"], "left")
        .groupBy("order_id", "product_cat_id")
        .agg(
            F.sum("cents").alias("cents"),
            F.sum("quantity").alias("units"),
            F.sum(when(col("under_100"), col("cents"))).alias("under_100_cents"),
        )
    )
    totals = (
        join_lookup(order_totals, order_months, ["order_id"])
        .groupBy("month", "product_cat_id")
        .agg(
            cents_to_double(_sum_or_zero("cents")).alias("total_amount"),
            _sum_or_zero("units").alias("units"),
            count("*").alias("total_orders"),
            cents_to_double(_sum_or_zero("under_100_cents")).alias("under_100_amount"),
        )
    )
    return totals.select(month_label(col("month")).alias("period"), *totals.columns[1:])


def top_products_per_day(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by revenue for each UTC day, breaking ties by ascending id.

    Spark applies the rank limit in each task before the shuffle, so no task receives all of a
    day's rows.
    """
    days = deduplicate_orders(orders.dropna(subset="order_date")).select(
        "order_id", "order_day"
    )
    unique_items = deduplicate_items(items.dropna(subset="order_item_product_id"))
    revenue_window = Window.partitionBy("order_day").orderBy(
        desc("cents"), "product_id"
    )
    top_products = (
        join_lookup(unique_items, days, ["order_id"])
        .groupBy("order_day", "product_id")
        .agg(_sum_or_zero("cents").alias("cents"))
        .withColumn("position", row_number().over(revenue_window))
        .filter(col("position") <= top_n)
    )
    return top_products.join(
        deduplicate_products(products), "product_id", "left"
    ).select(
        "order_day",
        col("position").cast("long"),
        "product_id",
        "product_name",
        cents_to_double(col("cents")).alias("total_amount"),
    )


def compute_revenue_shares(items: DataFrame) -> DataFrame:
    """Rank products by revenue and compute the cumulative amount and share at each position."""
    cents = col("cents")
    totals = (
        deduplicate_items(items.dropna(subset="order_item_product_id"))
        .groupBy("product_id")
        .agg(_sum_or_zero("cents").alias("cents"))
    )
    ranked = with_running(
        slice_by_sorting(totals, cents.desc(), "product_id"),
        better=sum_before(lit(1)),
        before=sum_before(cents),
        after=sum_after(cents),
    )
    running_total = col("before") + cents
    return ranked.select(
        "product_id",
        cents_to_double(cents).alias("total_amount"),
        (col("better") + 1).alias("position"),
        cents_to_double(running_total).alias("cumulative_amount"),
        try_divide(running_total, running_total + col("after")).alias(
            "cumulative_share"
        ),
    )


def _sum_or_zero(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0))
