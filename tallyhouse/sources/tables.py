"""Schemas and readers for the shop's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

NUMBERED_LINES_SCHEMA = "path string, line_no bigint, line string"
ORDER_SCHEMA = (
    "order_id bigint, order_date bigint, order_customer_id bigint, order_status string"
)

SCHEMAS = {
    "order_text": NUMBERED_LINES_SCHEMA,
    "order_records": ORDER_SCHEMA,
    "order_updates": (
        f"update_id bigint, {ORDER_SCHEMA}, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "order_items": (
        "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
        "order_item_quantity int, order_item_subtotal double, order_item_product_price double"
    ),
    "product_text": NUMBERED_LINES_SCHEMA,
    "product_records": (
        "product_id bigint, product_cat_id bigint, product_name string, product_desc string, "
        "product_price float, product_image string"
    ),
    "log_lines": NUMBERED_LINES_SCHEMA,
    "log_files": "path string, content string",
    "search_terms": "term_id bigint, term string",
    # The two warehouse tables declare only the columns that revenue reports need.
    "orders": "o_orderkey bigint, o_orderstatus string, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_extendedprice double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `NAME.parquet`, a file or a folder of files, from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `folder`, using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
