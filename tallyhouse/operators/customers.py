"""Customer order summaries and cohort retention.

Orders are aggregated to one row per customer and day or month before any window function runs.
This limits skew from hot keys, such as a guest account with a large share of all orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag

from tallyhouse.functions.dates import epoch_ms_to_date, month_label, month_number
from tallyhouse.functions.money import cents_to_double
from tallyhouse.operators.revenue import build_sales


def order_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize each customer's orders, spend, first and last UTC day and longest gap in days."""
    customer_window = Window.partitionBy("order_customer_id").orderBy("order_day")
    prev_order_day = lag("order_day").over(customer_window)
    return (
        build_sales(orders.dropna(subset="order_customer_id"), items, "left")
        .groupBy("order_customer_id", "order_day")
        .agg(
            count("*").alias("orders"),
            F.sum("cents").alias("cents"),
            F.max("cents").alias("largest"),
        )
        .withColumn("gap", datediff("order_day", prev_order_day).cast("long"))
        .groupBy("order_customer_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            cents_to_double(F.sum("cents")).alias("total_amount"),
            cents_to_double(F.max("largest")).alias("largest_order"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention, with cohorts defined by first order month."""
    month = month_number(epoch_ms_to_date(col("order_date"))).alias("month")
    return (
        orders.dropna(subset=["order_customer_id", "order_date"])
        .select("order_customer_id", month)
        .distinct()
        .withColumn(
            "first", F.min("month").over(Window.partitionBy("order_customer_id"))
        )
        .groupBy("first", (col("month") - col("first")).alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("first"))
        )
        .select(
            month_label(col("first")).alias("cohort"),
            "months_since",
            "active_customers",
            "cohort_size",
            (col("active_customers") / col("cohort_size")).alias("retention"),
        )
    )
