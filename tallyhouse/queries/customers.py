"""Customer order history and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import customers
from tallyhouse.queries.sql_parts import SALES_CTE
from tallyhouse.sources.tables import read_table, read_tables


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's order count, spend and longest gap between orders."""
    return customers.order_summary(
        *read_tables(spark, data_dir, "order_records", "order_items")
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
    WITH {SALES_CTE}, amounts AS (
        SELECT order_id, sum(amount) AS amount FROM sold GROUP BY order_id
    ), spaced AS (
        SELECT order_customer_id, order_day, coalesce(amount, 0) AS amount, order_day
               - lag(order_day) OVER (PARTITION BY order_customer_id ORDER BY order_day) AS gap
        FROM each_order LEFT JOIN amounts USING (order_id) WHERE order_customer_id IS NOT NULL
    )
    SELECT order_customer_id, count(*) AS total_orders, sum(amount)::DOUBLE AS total_amount,
           max(amount)::DOUBLE AS largest_order, min(order_day) AS first_day,
           max(order_day) AS last_day, nullif(max(gap), 0) AS longest_gap_days
    FROM spaced GROUP BY order_customer_id
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-order month."""
    return customers.cohort_retention(read_table(spark, data_dir, "order_records"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
    WITH {SALES_CTE}, firsts AS (
        SELECT order_customer_id, date_trunc('month', min(order_day)) AS start,
               count(*) OVER (PARTITION BY start) AS cohort_size
        FROM each_order WHERE order_customer_id IS NOT NULL GROUP BY order_customer_id
    )
    SELECT strftime(start, '%Y-%m') AS cohort, date_diff('month', start, order_day) AS months_since,
           count(DISTINCT order_customer_id) AS active_customers, cohort_size,
           active_customers / cohort_size AS retention
    FROM each_order JOIN firsts USING (order_customer_id) WHERE order_day IS NOT NULL
    GROUP BY cohort, months_since, cohort_size
"""
