"""List price reports by category. Prices are rounded to cents before comparison or aggregation."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number, when

from tallyhouse.functions.money import (
    mean_cents,
    cents_to_double,
    to_cents,
    cents_to_decimal,
)
from tallyhouse.operators.records import deduplicate_products
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.ordering import with_position
from tallyhouse.plans.percentiles import percentile_of_counts

Price = Decimal | float
PRICE_BOUND = 100

PRICE_STATISTICS_STATEMENT = """
    WITH priced AS (
        SELECT product_id, product_cat_id, CAST(product_price AS DECIMAL(18, 2)) AS price
        FROM {products}
    )
    SELECT product_cat_id,
           max(price) AS maximum_price,
           count(DISTINCT product_id) AS total_products,
           CAST(CAST(sum(price) AS DECIMAL(20, 2)) / count(*) AS DECIMAL(18, 2)) AS average_price,
           min(price) AS minimum_price
    FROM priced
    WHERE price < :bound
    GROUP BY ALL
    ORDER BY product_cat_id
"""


def is_price_below(cents: Column, bound: Price) -> Column:
    """Return whether a price in cents is strictly below `bound`."""
    return cents < math.ceil(Decimal(str(bound)) * 100)


def filter_below_price(products: DataFrame, bound: Price = PRICE_BOUND) -> DataFrame:
    """Return products priced strictly below `bound`, including zero and negative prices."""
    return products.filter(is_price_below(to_cents(col("product_price")), bound))


def price_statistics(products: DataFrame, bound: Price = PRICE_BOUND) -> DataFrame:
    """Compute statistics for prices below `bound`, one row per category in ascending order.

    Rows are not deduplicated: `tot_rows` counts all rows and `tot_products` counts distinct ids.
    `avg_price` is `mean_price` rounded to cents.
    """
    total_cents = F.sum("cents")
    row_count = count("*")
    statistics = (
        products.withColumn("cents", to_cents(col("product_price")))
        .filter(is_price_below(col("cents"), bound))
        .groupBy("product_cat_id")
        .agg(
            cents_to_double(F.max("cents")).alias("max_price"),
            count_distinct("product_id").alias("tot_products"),
            cents_to_double(mean_cents(total_cents, row_count)).alias("avg_price"),
            cents_to_double(F.min("cents")).alias("min_price"),
            row_count.alias("tot_rows"),
            (total_cents / (row_count * 100)).alias("mean_price"),
        )
    )
    return with_position(statistics, "product_cat_id")


def compute_price_statistics_with_sql(
    products: DataFrame, bound: Price = PRICE_BOUND
) -> DataFrame:
    """Compute price statistics in a single Spark SQL query, returning prices as decimals."""
    query_params = {"bound": Decimal(str(bound))}
    return products.sparkSession.sql(
        PRICE_STATISTICS_STATEMENT, query_params, products=products
    )


def price_list(products: DataFrame, bound: Price = PRICE_BOUND) -> DataFrame:
    """Return unique products below `bound`, numbered by category, descending price and id."""
    deduplicated = deduplicate_products(filter_below_price(products, bound)).withColumn(
        "product_price", cents_to_decimal(col("price_cents"))
    )
    sort_order = ["product_cat_id", desc("product_price"), "product_id"]
    return with_position(deduplicated.select(*products.columns), *sort_order)


def get_top_priced_products(
    products: DataFrame, top_n: int = 3, bound: Price = PRICE_BOUND
) -> DataFrame:
    """Return products at each category's `top_n` highest prices below `bound`, including ties.

    Ranking runs on distinct prices, so a price shared by many products adds one row to the window.
    """
    join_keys = ["product_cat_id", "price_cents"]
    filtered = filter_below_price(products, bound)
    price_window = Window.partitionBy("product_cat_id").orderBy(desc("price_cents"))
    top_prices = (
        filtered.select(
            "product_cat_id", to_cents(col("product_price")).alias("price_cents")
        )
        .distinct()
        .withColumn("price_rank", row_number().over(price_window))
        .filter(col("price_rank") <= top_n)
    )
    return join_lookup(deduplicate_products(filtered), top_prices, join_keys).select(
        "product_id",
        "product_cat_id",
        "product_name",
        cents_to_double(col("price_cents")).alias("product_price"),
        col("price_rank").cast("long"),
    )


def find_price_outliers(products: DataFrame, factor: int = 10) -> DataFrame:
    """Return products priced at or below zero, or above `factor` times their category's median."""
    price = col("price_cents")
    priced = deduplicate_products(products.dropna(subset="product_price"))
    counts = priced.groupBy("product_cat_id", price.alias("median")).agg(
        count("*").alias("n")
    )
    medians = percentile_of_counts(counts, ["product_cat_id"], "median", 50)
    reason = when(price <= 0, "not_positive").when(
        price > factor * col("median"), "too_high"
    )
    return (
        join_lookup(priced, medians, ["product_cat_id"])
        .filter(reason.isNotNull())
        .select(
            "product_id",
            "product_cat_id",
            cents_to_double(price).alias("product_price"),
            cents_to_double(col("median")).alias("median_price"),
            col("total").alias("category_products"),
            reason.alias("reason"),
        )
    )
