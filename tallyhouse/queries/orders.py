"""Order counts by status and period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, transform

from tallyhouse.functions import dates
from tallyhouse.operators import orders
from tallyhouse.operators.quality import SHOP_TIMEZONE
from tallyhouse.queries.sql_parts import PARSED_ORDERS_CTE, SALES_CTE
from tallyhouse.sources.exports import ORDERS_LAYOUT, select_valid_rows, parse_export
from tallyhouse.sources.tables import read_table

REPORT_MONTH = "2014-07"


def _load_exported_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid_rows(
        parse_export(read_table(spark, data_dir, "order_text"), ORDERS_LAYOUT)
    )


def _load_status_counts(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    return orders.count_orders_by_period_status(
        _load_exported_orders(spark, data_dir), grain
    )


def _format_status_lists(counts: DataFrame) -> DataFrame:
    formatted = transform(
        "statuses", lambda entry: concat_ws("=", entry.status, entry.n)
    )
    return orders.nest_statuses(counts).withColumn(
        "statuses", array_join(formatted, ",")
    )


def _build_counts_cte(period_expr: str) -> str:
    return f"""
        WITH {PARSED_ORDERS_CTE}, counts AS (
            SELECT {period_expr} AS period, status, count(*) AS n FROM valid_orders GROUP BY ALL
        ), lists AS (
            SELECT period, sum(n)::BIGINT AS total,
                   string_agg(status || '=' || n, ',' ORDER BY n DESC, status) AS statuses
            FROM counts GROUP BY period
        )"""


def filter_period(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Return exported orders whose date field contains the substring `month`."""
    return orders.filter_by_period(_load_exported_orders(spark, data_dir), month)


FILTER_PERIOD_SQL = f"""
    WITH {PARSED_ORDERS_CTE}
    SELECT path, line_no, order_id, order_date, order_customer_id, order_status
    FROM valid_orders WHERE contains(order_date, '{REPORT_MONTH}')
"""


def period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting month and year of each exported order."""
    date = col("order_date")
    periods = [
        dates.period_key(date, grain).alias(f"order_{grain}")
        for grain in ("month", "year")
    ]
    return _load_exported_orders(spark, data_dir).select(
        "path", "line_no", date, *periods
    )


PERIOD_KEY_SQL = f"""
    WITH {PARSED_ORDERS_CTE}
    SELECT path, line_no, order_date, order_month, order_year FROM valid_orders
"""


def epoch_ms_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order record's timestamp to a date in UTC and in the shop's time zone."""
    epoch_ms = col("order_date")
    return read_table(spark, data_dir, "order_records").select(
        "order_id",
        epoch_ms,
        dates.epoch_ms_to_date(epoch_ms).alias("utc_day"),
        dates.epoch_ms_to_date(epoch_ms, SHOP_TIMEZONE).alias("shop_day"),
    )


EPOCH_MS_TO_DATE_SQL = f"""
    SELECT order_id, order_date, epoch_ms(order_date)::DATE AS utc_day,
           timezone('{SHOP_TIMEZONE}', timezone('UTC', epoch_ms(order_date)))::DATE AS shop_day
    FROM order_records
"""


def count_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported orders by raw date value."""
    return orders.count_orders_by_period(_load_exported_orders(spark, data_dir), "day")


COUNT_BY_PERIOD_SQL = (
    f"{_build_counts_cte('order_date')} SELECT period, total FROM lists"
)


def count_by_period_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported orders by raw date value and status."""
    return _load_status_counts(spark, data_dir, "day")


COUNT_BY_PERIOD_STATUS_SQL = f"{_build_counts_cte('order_date')} SELECT * FROM counts"


def join_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported orders by month and status, adding the monthly total to each row."""
    return orders.with_period_totals(_load_status_counts(spark, data_dir, "month"))


JOIN_PERIOD_TOTALS_SQL = f"""
    {_build_counts_cte("order_month")}
    SELECT period, total, status, n FROM counts JOIN lists USING (period)
"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported orders by month, newest month first."""
    return orders.sort_by_period_desc(
        orders.count_orders_by_period(_load_exported_orders(spark, data_dir), "month")
    )


SORT_BY_KEY_SQL = f"""
    {_build_counts_cte("order_month")}
    SELECT period, total, row_number() OVER (ORDER BY period DESC) AS position FROM lists
"""


def sort_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank statuses by order count within each month."""
    return orders.with_status_rank(_load_status_counts(spark, data_dir, "month"))


SORT_WITHIN_GROUP_SQL = f"""
    {_build_counts_cte("order_month")}
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY n DESC, status) AS status_rank
    FROM counts
"""


def nest_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw date value, listing statuses as `STATUS=n` by descending count."""
    return _format_status_lists(_load_status_counts(spark, data_dir, "day"))


NEST_BY_PERIOD_SQL = f"{_build_counts_cte('order_date')} SELECT * FROM lists"


def monthly_status_report(
    spark: SparkSession, data_dir: str, month: str = ""
) -> DataFrame:
    """Report totals and status counts for months whose key contains `month`, newest first."""
    monthly_counts = orders.filter_by_period(
        _load_status_counts(spark, data_dir, "month"), month, "period"
    )
    return orders.sort_by_period_desc(_format_status_lists(monthly_counts))


MONTHLY_STATUS_REPORT_SQL = f"""
    {_build_counts_cte("order_month")}
    SELECT *, row_number() OVER (ORDER BY period DESC) AS position FROM lists
"""


def yearly_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals and status counts by year, newest first."""
    return orders.sort_by_period_desc(
        _format_status_lists(_load_status_counts(spark, data_dir, "year"))
    )


YEARLY_STATUS_REPORT_SQL = f"""
    {_build_counts_cte("order_year")}
    SELECT *, row_number() OVER (ORDER BY period DESC) AS position FROM lists
"""


def format_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each month's status counts as a text block, newest month first."""
    return orders.sort_by_period_desc(
        orders.format_report_blocks(_load_status_counts(spark, data_dir, "month"))
    )


FORMAT_STATUS_REPORT_SQL = f"""
    {_build_counts_cte("order_month")}
    SELECT period,
           'Fecha ' || period || ', Total ' || sum(n) || '\n' || string_agg(
               '\t\t ' || status || repeat(' ', 20 - length(status)) || ' \t ' || n || '\n', ''
               ORDER BY n DESC, status
           ) || repeat('-', 45) AS report,
           row_number() OVER (ORDER BY period DESC) AS position
    FROM counts GROUP BY period
"""


def status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status's monthly share of order records and month-over-month count change."""
    return orders.compute_status_mix(read_table(spark, data_dir, "order_records"))


STATUS_MIX_BY_MONTH_SQL = f"""
    WITH {SALES_CTE}, counts AS (
        SELECT date_trunc('month', order_day) AS start, order_status, count(*) AS orders
        FROM each_order WHERE order_day IS NOT NULL GROUP BY ALL
    ), compared AS (
        SELECT coalesce(this.start, prior.start + INTERVAL 1 MONTH) AS start,
               coalesce(this.order_status, prior.order_status) AS order_status,
               coalesce(this.orders, 0) AS n, n - coalesce(prior.orders, 0) AS n_change
        FROM counts this FULL JOIN counts prior
          ON this.start = prior.start + INTERVAL 1 MONTH
         AND this.order_status IS NOT DISTINCT FROM prior.order_status
    )
    SELECT strftime(start, '%Y-%m') AS period, order_status, n, total, n / total AS share, n_change
    FROM compared JOIN (SELECT start, sum(orders)::BIGINT AS total FROM counts GROUP BY start)
    USING (start)
"""
