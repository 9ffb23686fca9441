"""Revenue by date and status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions import money
from tallyhouse.jobs.revenue_reports import write_report_csv
from tallyhouse.operators import revenue
from tallyhouse.plans.lineage import scratch_folder
from tallyhouse.plans.skew import find_hot_keys
from tallyhouse.queries.sql_parts import ORDER_LINES_CTE, SALES_CTE
from tallyhouse.sinks.files import to_single_sorted_partition, save_table
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.tables import read_table, read_tables

OFFICE_TIMEZONES = ("UTC", "America/New_York", "America/Los_Angeles")


def _load_orders_and_items(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "order_records", "order_items")


def _load_sales_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.build_sales_with_duplicates(*_load_orders_and_items(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and order counts by day and status from warehouse tables, newest first."""
    orders = read_table(spark, data_dir, "orders").select(
        col("o_orderkey").alias("order_id"),
        col("o_orderdate").cast("date").alias("order_day"),
        col("o_orderstatus").alias("order_status"),
    )
    items = read_table(spark, data_dir, "lineitem").select(
        col("l_orderkey").alias("order_id"),
        money.to_cents(col("l_extendedprice")).alias("cents"),
    )
    sales = orders.join(revenue.sum_items_by_order(items), "order_id")
    return revenue.daily_report(sales).withColumnRenamed("order_day", "order_date")


DAILY_REVENUE_SQL = """
    SELECT o_orderdate::DATE AS order_date, o_orderstatus AS order_status,
           sum(TRY_CAST(l_extendedprice AS DECIMAL(18, 2)))::DOUBLE AS total_amount,
           count(DISTINCT o_orderkey) AS total_orders,
           row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_status NULLS FIRST)
               AS position
    FROM orders JOIN lineitem ON l_orderkey = o_orderkey
    GROUP BY order_date, order_status
"""


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and order counts by UTC day and status from order records, newest first."""
    return revenue.daily_report(_load_sales_with_duplicates(spark, data_dir))


SORT_MULTI_KEY_SQL = f"""
    WITH {ORDER_LINES_CTE}
    SELECT order_day, order_status, sum(amount)::DOUBLE AS total_amount,
           count(DISTINCT order_id) AS total_orders,
           row_number() OVER (ORDER BY order_day DESC NULLS LAST, order_status NULLS FIRST)
               AS position
    FROM pairs GROUP BY order_day, order_status
"""


def daily_revenue_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and order counts by UTC day and status using Spark SQL."""
    report = revenue.compute_daily_report_with_sql(
        revenue.order_lines(*_load_orders_and_items(spark, data_dir))
    )
    return report.withColumn("total_amount", col("total_amount").cast("double"))


DAILY_REVENUE_BY_STATEMENT_SQL = f"""
    SELECT order_day AS order_formatted_date, order_status, total_amount, total_orders
    FROM ({SORT_MULTI_KEY_SQL})
"""


def daily_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, line and order counts by raw order timestamp and status, newest first."""
    return revenue.instant_report(_load_sales_with_duplicates(spark, data_dir))


DAILY_REVENUE_LINES_SQL = f"""
    WITH {ORDER_LINES_CTE}
    SELECT order_date, order_status, sum(amount)::DOUBLE AS total_amount, count(*) AS total_lines,
           count(DISTINCT order_id) AS total_orders,
           row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_status NULLS FIRST)
               AS position
    FROM pairs GROUP BY order_date, order_status
"""


def preview_top(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first rows of the revenue report by raw order timestamp and status."""
    return revenue.instant_report(
        _load_sales_with_duplicates(spark, data_dir), limit=rows
    )


PREVIEW_TOP_SQL = f"SELECT * FROM ({DAILY_REVENUE_LINES_SQL}) WHERE position <= 20"


def daily_revenue_by_zone(
    spark: SparkSession, data_dir: str, timezones: Sequence[str] = OFFICE_TIMEZONES
) -> DataFrame:
    """Compute revenue by local date and status for each office time zone."""
    return revenue.compute_daily_revenue_by_timezone(
        _load_sales_with_duplicates(spark, data_dir), timezones
    )


DAILY_REVENUE_BY_ZONE_SQL = f"""
    WITH {ORDER_LINES_CTE}
    SELECT zone, timezone(zone, timezone('UTC', epoch_ms(order_date)))::DATE AS order_day,
           order_status, sum(amount)::DOUBLE AS total_amount,
           count(DISTINCT order_id) AS total_orders
    FROM (SELECT * EXCLUDE (order_day), unnest({list(OFFICE_TIMEZONES)}) AS zone FROM pairs)
    GROUP BY ALL
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, orders and customers by day/month/year/overall, with and without status."""
    orders, items = _load_orders_and_items(spark, data_dir)
    sales = revenue.build_sales(
        orders, items, large_orders=find_hot_keys(items, "order_item_order_id")
    )
    return revenue.roll_up_revenue(
        sales, busy_customers=find_hot_keys(orders, "order_customer_id")
    )


REVENUE_ROLLUP_SQL = f"""
    WITH {SALES_CTE}, periods AS (
        SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
               coalesce(unnest([strftime(order_day, '%Y-%m-%d'), strftime(order_day, '%Y-%m'),
                                strftime(order_day, '%Y'), 'all']), 'unknown') AS period
        FROM sold
    )
    SELECT grain, period, grouping(order_status) = 1 AS all_statuses, order_status,
           sum(amount)::DOUBLE AS total_amount, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT order_customer_id) AS customers
    FROM periods GROUP BY grain, period, ROLLUP (order_status)
"""


def revenue_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by status with rolling 7-day, month-to-date and 7-day lag amounts."""
    return revenue.compute_running_totals(
        revenue.build_sales(*_load_orders_and_items(spark, data_dir))
    )


REVENUE_RUNNING_TOTALS_SQL = f"""
    WITH {SALES_CTE}, daily AS (
        SELECT order_day, order_status, sum(amount) AS amount
        FROM sold WHERE order_day IS NOT NULL GROUP BY ALL
    ), looking_back AS (
        SELECT d.order_day, d.order_status, d.order_day - e.order_day AS age, e.amount
        FROM daily d JOIN daily e
          ON d.order_status IS NOT DISTINCT FROM e.order_status
         AND e.order_day BETWEEN d.order_day - 31 AND d.order_day
    )
    SELECT order_day, order_status, sum(if(age = 0, amount, 0))::DOUBLE AS total_amount,
           sum(if(age < 7, amount, 0))::DOUBLE AS amount_7d,
           sum(if(age < day(order_day), amount, 0))::DOUBLE AS month_to_date,
           sum(if(age = 7, amount, 0))::DOUBLE AS week_before
    FROM looking_back GROUP BY order_day, order_status
"""


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each item's subtotal to remove floating-point error, as an amount and in cents."""
    subtotal = col("order_item_subtotal")
    return read_table(spark, data_dir, "order_items").select(
        "order_item_id",
        money.round_money(subtotal).cast("double").alias("amount"),
        money.to_cents(subtotal).alias("cents"),
    )


ROUND_MONEY_SQL = """
    SELECT order_item_id, rounded::DOUBLE AS amount, (rounded * 100)::BIGINT AS cents
    FROM (SELECT *, order_item_subtotal::DECIMAL(14, 2) AS rounded FROM order_items)
"""


def sink_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the daily revenue report as one sorted CSV file and read it back."""
    report = sort_multi_key(spark, data_dir)
    path = path or scratch_folder(spark, "revenue-csv")
    write_report_csv(to_single_sorted_partition(report), path)
    return read_csv(spark, path, report.schema)


SINK_CSV_SQL = f"""
    SELECT * REPLACE (nullif(order_status, '') AS order_status) FROM ({SORT_MULTI_KEY_SQL})
"""


def sink_parquet_gzip(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the daily revenue report as one gzip Parquet file and read it back."""
    path = path or scratch_folder(spark, "revenue-gzip")
    return save_table(
        to_single_sorted_partition(sort_multi_key(spark, data_dir)), path, "gzip"
    )


def sink_parquet_snappy(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the daily revenue report as one snappy Parquet file and read it back."""
    path = path or scratch_folder(spark, "revenue-snappy")
    return save_table(
        to_single_sorted_partition(sort_multi_key(spark, data_dir)), path, "snappy"
    )


SINK_PARQUET_GZIP_SQL = SINK_PARQUET_SNAPPY_SQL = SORT_MULTI_KEY_SQL
