"""Ad hoc SQL queries over raw exports, without a separate load step."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.intake import check_export
from tallyhouse.jobs.revenue_reports import LINES_VIEW
from tallyhouse.operators.revenue import order_lines
from tallyhouse.sinks.files import save_table
from tallyhouse.sources.avro import read_avro
from tallyhouse.sources.exports import PRODUCTS_LAYOUT, select_valid_rows, parse_export
from tallyhouse.sources.text_files import read_text

PRODUCTS_VIEW = "products"
# Column names for the product export fields, as used in analysts' queries.
PRODUCT_COLUMNS = (
    "productID",
    "productCatID",
    "productName",
    "productDesc",
    "productPrice",
    "productImage",
)

# Example query. Sales are aggregated per price before the join to avoid skew from best sellers.
SALES_BELOW_LIST_PRICE = """
    WITH listed AS (
        SELECT productID AS product_id, min(productPrice) AS lowest FROM products GROUP BY ALL
    ), sold AS (
        SELECT order_item_product_id AS product_id,
               CAST(order_item_product_price AS DECIMAL(18, 2)) AS charged,
               count(*) AS n, max(order_date) AS last_ms
        FROM order_joined GROUP BY ALL
    )
    SELECT product_id, CAST(lowest AS DOUBLE) AS list_price,
           zeroifnull(sum(n)) AS order_lines, sum(if(charged < lowest, n, 0)) AS below_list,
           date_from_unix_date(CAST(floor(max(last_ms) / 86400000) AS INT)) AS last_sold
    FROM listed LEFT JOIN sold USING (product_id)
    GROUP BY product_id, lowest
"""


def run_statement(
    spark: SparkSession,
    statement: str,
    input_folder: str,
    orders_path: str,
    items_path: str,
    output_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Run a SQL query, write its result to `answer` as Snappy-compressed Parquet, and return it.

    The `products` view holds the valid rows of the pipe-delimited exports in `input_folder`; invalid
    lines go to `quarantine`. `order_joined` joins the Avro orders to their items. Each input may be
    a file or a folder, and both temp views remain registered in the session.
    """
    parsed = parse_export(read_text(spark, input_folder), PRODUCTS_LAYOUT)
    products = (
        select_valid_rows(parsed)
        .select(*PRODUCTS_LAYOUT.schema.names)
        .toDF(*PRODUCT_COLUMNS)
    )
    products.createOrReplaceTempView(PRODUCTS_VIEW)
    joined_orders = order_lines(
        read_avro(spark, orders_path), read_avro(spark, items_path)
    )
    joined_orders.createOrReplaceTempView(LINES_VIEW)

    result = spark.sql(statement)
    check_export(parsed, input_folder, output_folder, strict)
    return save_table(result, f"{output_folder}/answer")
