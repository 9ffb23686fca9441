"""Queries backed by models trained on the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.categories import predict_categories
from tallyhouse.models.forecast import forecast_revenue
from tallyhouse.models.recommendations import recommend
from tallyhouse.models.segments import segment_customers
from tallyhouse.models.suspects import score_orders
from tallyhouse.models.templates import mine_templates
from tallyhouse.models.trace_clusters import cluster_blocks
from tallyhouse.operators.blocks import BlockRule
from tallyhouse.operators.revenue import build_sales
from tallyhouse.plans.parallel import repartition_if_small
from tallyhouse.sources.tables import read_table, read_tables


def _load_orders_and_items(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "order_records", "order_items")


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2013, 3, 1),
    last_day: date = date(2015, 1, 31),
) -> DataFrame:
    """Forecast four weeks of daily revenue from historical data and compare with actuals."""
    return forecast_revenue(
        build_sales(*_load_orders_and_items(spark, data_dir)), first_day, last_day
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product text to impute missing labels and check existing ones."""
    return predict_categories(read_table(spark, data_dir, "product_records"))


def suspect_order_scores(
    spark: SparkSession, data_dir: str, first_scored_day: date = date(2014, 9, 1)
) -> DataFrame:
    """Score recent orders by their similarity to earlier orders flagged as suspect."""
    return score_orders(*_load_orders_and_items(spark, data_dir), first_scored_day)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(*_load_orders_and_items(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2014, 12, 1)
) -> DataFrame:
    """Recommend ten products per customer that they had not ordered before `cutoff_date`."""
    return recommend(*_load_orders_and_items(spark, data_dir), cutoff_date)


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and count log message templates to help identify new and rare ones."""
    return mine_templates(
        repartition_if_small(read_table(spark, data_dir, "log_lines"))
    )


def error_block_clusters(
    spark: SparkSession, data_dir: str, text: str | None = None
) -> DataFrame:
    """Cluster error blocks by cause, optionally only those whose header contains `text`."""
    return cluster_blocks(read_table(spark, data_dir, "log_lines"), BlockRule(text))
