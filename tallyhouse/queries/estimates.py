"""Approximate queries with known error bounds, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import sketches
from tallyhouse.operators.revenue import build_sales
from tallyhouse.sources.tables import read_table, read_tables


def approx_period_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products sold per day, month and year."""
    return sketches.estimate_distinct_counts(
        *read_tables(spark, data_dir, "order_records", "order_items")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of order value per month."""
    sales = build_sales(*read_tables(spark, data_dir, "order_records", "order_items"))
    return sketches.estimate_order_value_percentiles(sales)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.1% of all order lines."""
    return sketches.estimate_best_sellers(read_table(spark, data_dir, "order_items"))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of product categories."""
    tables = read_tables(
        spark, data_dir, "order_records", "order_items", "product_records"
    )
    return sketches.estimate_category_overlap(*tables)
