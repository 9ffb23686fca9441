"""Data quality checks for the exports and logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators import quality
from tallyhouse.queries.sql_parts import PARSED_ORDERS_CTE, PARSED_PRODUCTS_CTE
from tallyhouse.sources.exports import (
    ORDERS_LAYOUT,
    PRODUCTS_LAYOUT,
    ExportLayout,
    select_valid_rows,
    parse_export,
)
from tallyhouse.sources.tables import read_table, read_tables


def validate_text_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order or product export file's errors and whether a strict load accepts it."""

    def validate_source(source: str, table: str, layout: ExportLayout) -> DataFrame:
        parsed = parse_export(read_table(spark, data_dir, table), layout)
        return quality.validate_export_files(parsed).select(
            lit(source).alias("source"), "*"
        )

    return validate_source("orders", "order_text", ORDERS_LAYOUT).unionByName(
        validate_source("products", "product_text", PRODUCTS_LAYOUT)
    )


VALIDATE_TEXT_EXPORTS_SQL = f"""
    WITH {PARSED_ORDERS_CTE}, {PARSED_PRODUCTS_CTE}, verdicts AS (
        SELECT 'orders' AS source, path, line_no, problem, extra_fields FROM parsed_orders
        UNION ALL
        SELECT 'products', path, line_no, problem, extra_fields FROM parsed_products
    )
    SELECT source, path, count(*) AS lines, count(*) FILTER (problem = 'short') AS short_lines,
           count(*) FILTER (problem = 'bad_number') AS bad_number_lines,
           count(*) FILTER (problem IS NULL AND extra_fields) AS extra_field_lines,
           min(line_no) FILTER (problem IS NOT NULL) AS first_bad_line,
           first_bad_line IS NULL AS loadable
    FROM verdicts GROUP BY source, path
"""


def order_exports_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the text export with the order records and return mismatched orders."""
    export_lines, records = read_tables(spark, data_dir, "order_text", "order_records")
    return quality.reconcile_orders(
        select_valid_rows(parse_export(export_lines, ORDERS_LAYOUT)), records
    )


ORDER_EXPORTS_RECONCILE_SQL = f"""
    WITH {PARSED_ORDERS_CTE}, last_lines AS (
        SELECT * FROM valid_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY path DESC, line_no DESC) = 1
    ), records AS (
        SELECT DISTINCT *, strftime(
            timezone('America/New_York', timezone('UTC', epoch_ms(order_date))), '%Y-%m-%d'
        ) AS shop_day
        FROM order_records
    )
    SELECT order_id, 'differs' AS verdict,
           split_part(t.order_date, ' ', 1) <> coalesce(shop_day, 'null') AS date_differs,
           t.order_customer_id IS DISTINCT FROM r.order_customer_id AS customer_differs,
           t.order_status <> coalesce(r.order_status, 'null') AS status_differs
    FROM last_lines t JOIN records r USING (order_id)
    WHERE date_differs OR customer_differs OR status_differs
    UNION ALL BY NAME
    SELECT order_id, 'text_only' AS verdict FROM last_lines ANTI JOIN records USING (order_id)
    UNION ALL BY NAME
    SELECT order_id, 'records_only' AS verdict FROM records ANTI JOIN last_lines USING (order_id)
"""


def order_item_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and items that revenue reports would drop, double-count or misstate."""
    tables = read_tables(
        spark, data_dir, "order_records", "order_items", "product_records"
    )
    return quality.find_integrity_violations(*tables)


ORDER_ITEM_INTEGRITY_SQL = """
    WITH o AS (
        SELECT order_id AS id, count(*) AS copies FROM order_records GROUP BY id
    ), i AS (
        SELECT *, order_item_id AS id, count(*) AS copies FROM order_items GROUP BY ALL
    )
    SELECT 'repeated_order' AS problem, id, copies FROM o WHERE copies > 1
    UNION ALL
    SELECT 'no_items', id, copies FROM o ANTI JOIN order_items ON order_item_order_id = id
    UNION ALL
    SELECT 'repeated_item', id, copies FROM i WHERE copies > 1
    UNION ALL
    SELECT 'no_order', id, copies FROM i ANTI JOIN order_records ON order_id = order_item_order_id
    UNION ALL
    SELECT 'no_product', id, copies
    FROM i ANTI JOIN product_records ON product_id = order_item_product_id
    UNION ALL
    SELECT 'missing_amount', id, copies
    FROM i WHERE order_item_quantity + order_item_subtotal + order_item_product_price IS NULL
    UNION ALL
    SELECT 'wrong_subtotal', id, copies
    FROM i WHERE order_item_subtotal::DECIMAL(28, 2)
                 <> order_item_quantity * order_item_product_price::DECIMAL(28, 2)
"""


def lost_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in log line numbers, where search results and error blocks may be incomplete."""
    return quality.lost_lines(read_table(spark, data_dir, "log_lines"))


LOST_LOG_LINES_SQL = """
    SELECT path, lag(line_no, 1, 0) OVER (PARTITION BY path ORDER BY line_no) + 1 AS first_lost,
           line_no - 1 AS last_lost, line_no - first_lost AS lost_lines
    FROM log_lines QUALIFY lost_lines > 0
"""


def copied_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log files, which cause searches to double-count matches."""
    return quality.find_duplicate_files(read_table(spark, data_dir, "log_files"))


COPIED_LOG_FILES_SQL = """
    SELECT path, min(path) OVER (PARTITION BY content) AS original, strlen(content) AS bytes
    FROM log_files WHERE content <> '' QUALIFY path <> original
"""
