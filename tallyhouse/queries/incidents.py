"""Log parsing and error analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.logs import parse_entries
from tallyhouse.operators import incidents
from tallyhouse.operators.blocks import BlockRule
from tallyhouse.plans.lineage import scratch_folder
from tallyhouse.queries.search import SEARCH_TEXT
from tallyhouse.queries.sql_parts import (
    ERROR_BLOCKS_CTE,
    CONNECTED_COMPONENTS_CTE,
    LOG_ENTRIES_CTE,
    SALES_CTE,
)
from tallyhouse.sources.tables import read_table, read_tables


def parse_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into a new table of typed entries, each with its stack trace attached."""
    return parse_entries(
        read_table(spark, data_dir, "log_lines"), scratch_folder(spark, "entries")
    )


PARSE_LOG_ENTRIES_SQL = f"""
    WITH {LOG_ENTRIES_CTE}, counted AS (
        SELECT l.*, count(logged_at) OVER (PARTITION BY path ORDER BY line_no) AS entry_no
        FROM log_lines l LEFT JOIN entries USING (path, line_no)
    ), gathered AS (
        SELECT path, min(line_no) AS line_no, list(line ORDER BY line_no) AS texts
        FROM counted GROUP BY path, entry_no
    )
    SELECT path, line_no, logged_at, level, component, coalesce(message, texts[1]) AS message,
           len(texts) - 1 AS extra_lines,
           if(len(texts) > 1, array_to_string(texts[2:], '\n'), NULL) AS detail
    FROM gathered LEFT JOIN entries USING (path, line_no)
"""


def error_signatures(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Group the error blocks matching `text` by exception and top stack frame."""
    return incidents.error_signatures(
        read_table(spark, data_dir, "log_lines"), BlockRule(text)
    )


ERROR_SIGNATURES_SQL = f"""
    WITH RECURSIVE {ERROR_BLOCKS_CTE}, frames AS (
        SELECT path, start_line, split_part(arg_min(line, line_no)[5:], '(', 1) AS top_frame
        FROM placed_lines WHERE starts_with(line, '\tat ') GROUP BY path, start_line
    ), named AS (
        SELECT b.path, start_line,
               [word FOR word IN regexp_extract_all(line, '[A-Za-z]+')
                IF ends_with(word, 'Exception')][1] AS exception_name
        FROM blocks b JOIN log_lines l ON l.path = b.path AND line_no = start_line
    )
    SELECT exception_name, top_frame, count(*) AS blocks, count(DISTINCT path) AS files,
           min(path) AS example_path, first(start_line ORDER BY path, start_line) AS example_line
    FROM named LEFT JOIN frames USING (path, start_line) GROUP BY ALL
"""


def error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly error rate and p95 response time for each component."""
    return incidents.hourly_error_rates(read_table(spark, data_dir, "log_lines"))


ERROR_RATE_HOURLY_SQL = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT date_trunc('hour', logged_at) AS hour_start, component, count(*) AS entries,
           count(*) FILTER (level = 'ERROR') AS errors, errors / count(*) AS error_rate,
           list(took ORDER BY took NULLS LAST)[(95 * count(took) + 99) // 100] AS p95_ms
    FROM entries GROUP BY hour_start, component
"""


def error_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue affected by logged errors, per day and component."""
    tables = read_tables(spark, data_dir, "log_lines", "order_records", "order_items")
    return incidents.affected_revenue(*tables)


ERROR_ORDER_REVENUE_SQL = f"""
    WITH {LOG_ENTRIES_CTE}, {SALES_CTE}, named AS (
        SELECT logged_at::DATE AS log_day, component, order_id, count(*) AS errors
        FROM entries WHERE level = 'ERROR' AND order_id IS NOT NULL GROUP BY ALL
    ), amounts AS (
        SELECT order_id, sum(amount) AS amount FROM sold GROUP BY order_id
    )
    SELECT log_day, component, sum(errors)::BIGINT AS errors, count(*) AS total_orders,
           count(*) - count(each_order.order_id) AS unknown_orders,
           coalesce(sum(amount), 0)::DOUBLE AS total_amount
    FROM named LEFT JOIN each_order USING (order_id) LEFT JOIN amounts USING (order_id)
    GROUP BY log_day, component
"""


def request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each request across all log files to help find failed or slow requests."""
    return incidents.request_summaries(read_table(spark, data_dir, "log_lines"))


REQUEST_SUMMARIES_SQL = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT regexp_extract(line, ' req=([0-9a-f]+)', 1) AS request_id, min(logged_at) AS first_at,
           max(logged_at) AS last_at, count(*) AS entries,
           count(*) FILTER (level = 'ERROR') AS errors, count(DISTINCT path) AS files,
           max(took) AS slowest_ms
    FROM entries WHERE request_id <> '' GROUP BY request_id
"""


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all attempts of a request into a chain by following retries across log files."""
    return incidents.retry_chains(read_table(spark, data_dir, "log_lines"))


RETRY_CHAINS_SQL = f"""
    WITH RECURSIVE retries AS (
        SELECT unnest(regexp_extract(line, 'req=([0-9a-f]+) retry_of=([0-9a-f]+)', ['a', 'b']))
        FROM log_lines
    ), links AS (
        SELECT a, b FROM retries WHERE a <> b UNION SELECT b, a FROM retries WHERE a <> b
    ), {CONNECTED_COMPONENTS_CTE}
    SELECT node AS request_id, component AS chain_id,
           count(*) OVER (PARTITION BY component) AS attempts
    FROM components
"""
