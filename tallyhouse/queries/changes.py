"""Queries over order updates: upserts, incremental refreshes and status history."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.order_table import upsert_orders
from tallyhouse.jobs.revenue_table import refresh_revenue
from tallyhouse.operators import changes
from tallyhouse.operators.entries import order_errors
from tallyhouse.plans.lineage import scratch_folder
from tallyhouse.queries.sql_parts import LOG_ENTRIES_CTE, SALES_CTE, UPDATES_CTE
from tallyhouse.sources.tables import read_table, read_tables


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order records to a new table, upsert all updates in batches and return it."""
    records, updates = read_tables(spark, data_dir, "order_records", "order_updates")
    return upsert_orders(records, updates, scratch_folder(spark, "orders"))


ORDERS_UPSERT_SQL = f"""
    WITH {UPDATES_CTE}
    SELECT order_id, order_date, order_customer_id, order_status, changed_at,
           if(order_id IN (SELECT order_id FROM order_records), 'updated', 'inserted') AS action
    FROM last_updates
    UNION
    SELECT *, NULL, 'kept' FROM order_records ANTI JOIN last_updates USING (order_id)
"""


def daily_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new daily revenue table, apply all updates in batches and return it."""
    tables = read_tables(
        spark, data_dir, "order_records", "order_items", "order_updates"
    )
    return refresh_revenue(*tables, scratch_folder(spark, "revenue")).drop(
        "total_lines"
    )


DAILY_REVENUE_REFRESH_SQL = f"""
    SELECT epoch_ms(order_date)::DATE AS order_day, order_status,
           sum(order_item_subtotal::DECIMAL(18, 2))::DOUBLE AS total_amount,
           count(DISTINCT order_id) AS total_orders
    FROM ({ORDERS_UPSERT_SQL})
    JOIN (SELECT DISTINCT * FROM order_items) ON order_id = order_item_order_id
    GROUP BY ALL
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history as validity intervals (SCD Type 2)."""
    return changes.status_history(read_table(spark, data_dir, "order_updates"))


ORDER_STATUS_HISTORY_SQL = f"""
    WITH {UPDATES_CTE}, numbered AS (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS place,
               place - row_number()
                   OVER (PARTITION BY order_id, order_status ORDER BY changed_at, update_id) AS run
        FROM each_update
    ), runs AS (
        SELECT order_id, order_status, min(place) AS place, min(changed_at) AS valid_from,
               count(*) AS updates
        FROM numbered GROUP BY order_id, order_status, run
    )
    SELECT order_id, row_number() OVER in_order AS period_no, order_status, valid_from,
           lead(valid_from) OVER in_order AS valid_to,
           lead(order_status) OVER in_order AS next_status, updates
    FROM runs WINDOW in_order AS (PARTITION BY order_id ORDER BY place)
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and median duration of each order status transition."""
    return changes.status_transitions(order_status_history(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
    SELECT order_status, next_status, count(*) AS moves,
           quantile_disc(date_sub('second', valid_from, valid_to), 0.5) AS median_seconds
    FROM ({ORDER_STATUS_HISTORY_SQL}) WHERE valid_to IS NOT NULL GROUP BY ALL
"""


def status_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status at the end of each day."""
    return changes.daily_backlog(
        *read_tables(spark, data_dir, "order_records", "order_updates")
    )


STATUS_BACKLOG_DAILY_SQL = f"""
    WITH {SALES_CTE}, {UPDATES_CTE}, stays AS (
        SELECT order_status, changed_at::DATE AS since,
               lead(since) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS until
        FROM each_update
        UNION ALL
        SELECT order_status, order_day,
               (SELECT min(changed_at)::DATE FROM each_update u WHERE u.order_id = o.order_id)
        FROM each_order o WHERE order_day IS NOT NULL
    )
    SELECT report_day, order_status, count(*) AS n,
           (sum(n) OVER (PARTITION BY report_day))::BIGINT AS total
    FROM (SELECT DISTINCT since AS report_day FROM stays)
    JOIN stays ON since <= report_day AND report_day < coalesce(until, 'infinity')
    GROUP BY report_day, order_status
"""


def order_status_at_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order's status as of each logged error, along with its next status."""
    lines, *tables = read_tables(
        spark, data_dir, "log_lines", "order_records", "order_updates"
    )
    errors = order_errors(lines).select("path", "line_no", "logged_at", "order_id")
    return changes.status_at(errors, "logged_at", *tables)


ORDER_STATUS_AT_ERROR_SQL = f"""
    WITH {LOG_ENTRIES_CTE}, {SALES_CTE}, around AS (
        SELECT path, line_no, logged_at, order_id,
               list(order_status ORDER BY changed_at, update_id)
                   FILTER (changed_at <= logged_at) AS earlier,
               list(order_status ORDER BY changed_at, update_id)
                   FILTER (changed_at > logged_at) AS later
        FROM entries LEFT JOIN order_updates USING (order_id)
        WHERE level = 'ERROR' AND order_id IS NOT NULL GROUP BY ALL
    )
    SELECT path, line_no, logged_at, order_id,
           if(earlier IS NOT NULL, earlier[-1], order_status) AS status_then,
           CASE WHEN earlier IS NOT NULL THEN 'update'
                WHEN each_order.order_id IS NOT NULL THEN 'record' ELSE 'unknown'
           END AS status_source,
           later[1] AS next_status
    FROM around LEFT JOIN each_order USING (order_id)
"""
