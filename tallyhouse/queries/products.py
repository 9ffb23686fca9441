"""List prices and revenue by product and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs import price_reports
from tallyhouse.operators import prices, product_sales
from tallyhouse.plans.lineage import scratch_folder
from tallyhouse.plans.projection import project
from tallyhouse.queries.sql_parts import (
    CATALOGUE_CTE,
    PARSED_PRODUCTS_CTE,
    ROUNDED_MEAN_PRICE_EXPR,
    SALES_CTE,
)
from tallyhouse.sources.exports import PRODUCTS_LAYOUT, select_valid_rows, parse_export
from tallyhouse.sources.tables import read_table, read_tables

_SALES_TABLES = ("order_records", "order_items", "product_records")


def _load_exported_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid_rows(
        parse_export(read_table(spark, data_dir, "product_text"), PRODUCTS_LAYOUT)
    )


def project_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each exported product's category, ID and price, cast to the declared schema."""
    schema = "product_cat_id bigint, product_id bigint, product_price double"
    return project(_load_exported_products(spark, data_dir), schema)


PROJECT_TYPED_SQL = f"""
    WITH {PARSED_PRODUCTS_CTE}
    SELECT product_cat_id, product_id, product_price::DOUBLE AS product_price FROM valid_products
"""


def filter_price_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported products priced under 100."""
    filtered = prices.filter_below_price(_load_exported_products(spark, data_dir))
    return filtered.withColumn("product_price", col("product_price").cast("double"))


FILTER_PRICE_BELOW_SQL = f"""
    WITH {PARSED_PRODUCTS_CTE}
    SELECT * EXCLUDE (extra_fields, problem) REPLACE (product_price::DOUBLE AS product_price)
    FROM valid_products WHERE product_price < 100
"""

PRICE_STATISTICS_SUBQUERY = f"""
    WITH {PARSED_PRODUCTS_CTE}
    SELECT product_cat_id, max(product_price)::DOUBLE AS max_price,
           count(DISTINCT product_id) AS tot_products, {ROUNDED_MEAN_PRICE_EXPR} AS avg_price,
           min(product_price)::DOUBLE AS min_price, count(*) AS tot_rows,
           avg(product_price) AS mean_price, row_number() OVER (ORDER BY product_cat_id) AS position
    FROM valid_products WHERE product_price < 100 GROUP BY product_cat_id
"""


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exported prices under 100 by category: min, max, distinct products, rounded mean."""
    return prices.price_statistics(_load_exported_products(spark, data_dir)).drop(
        "tot_rows", "mean_price"
    )


CATEGORY_PRICE_STATS_SQL = (
    f"SELECT * EXCLUDE (tot_rows, mean_price) FROM ({PRICE_STATISTICS_SUBQUERY})"
)


def category_price_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exported prices under 100 by category: min, max, row count, unrounded mean."""
    return prices.price_statistics(_load_exported_products(spark, data_dir)).drop(
        "tot_products", "avg_price"
    )


CATEGORY_PRICE_STATS_ROWS_SQL = f"""
    SELECT * EXCLUDE (tot_products, avg_price) FROM ({PRICE_STATISTICS_SUBQUERY})
"""


def category_price_stats_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by category using Spark SQL."""
    statistics = prices.compute_price_statistics_with_sql(
        _load_exported_products(spark, data_dir)
    )
    price_columns = ("maximum_price", "average_price", "minimum_price")
    return statistics.withColumns(
        {name: col(name).cast("double") for name in price_columns}
    )


CATEGORY_PRICE_STATS_BY_STATEMENT_SQL = f"""
    SELECT product_cat_id, max_price AS maximum_price, tot_products AS total_products,
           avg_price AS average_price, min_price AS minimum_price
    FROM ({PRICE_STATISTICS_SUBQUERY})
"""


def export_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted list of products priced under 100 to CSV and read it back."""
    products = read_table(spark, data_dir, "product_records")
    price_list = price_reports.export_price_list(
        products, scratch_folder(spark, "price-list")
    )
    return price_list.withColumn("product_price", col("product_price").cast("double"))


EXPORT_PRICE_LIST_SQL = f"""
    WITH {CATALOGUE_CTE}
    SELECT product_id, product_cat_id, nullif(product_name, '') AS product_name,
           nullif(product_desc, '') AS product_desc, product_price::DOUBLE AS product_price,
           nullif(product_image, '') AS product_image,
           row_number() OVER (ORDER BY product_cat_id NULLS FIRST, product_price DESC, product_id)
               AS position
    FROM catalogue WHERE product_price < 100
"""


def top_priced_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products at the three highest distinct prices under 100 in each category."""
    return prices.get_top_priced_products(
        read_table(spark, data_dir, "product_records")
    )


TOP_PRICED_PER_CATEGORY_SQL = f"""
    WITH {CATALOGUE_CTE}
    SELECT product_id, product_cat_id, product_name, product_price::DOUBLE AS product_price,
           dense_rank() OVER (PARTITION BY product_cat_id ORDER BY product_price DESC) AS price_rank
    FROM catalogue WHERE product_price < 100 QUALIFY price_rank <= 3
"""


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list prices that are non-positive or far above their category's median."""
    return prices.find_price_outliers(read_table(spark, data_dir, "product_records"))


CATEGORY_PRICE_OUTLIERS_SQL = f"""
    WITH {CATALOGUE_CTE}, compared AS (
        SELECT *, product_price AS price, count(*) OVER category AS category_products,
               quantile_disc(product_price, 0.5) OVER category AS median
        FROM catalogue WHERE product_price IS NOT NULL
        WINDOW category AS (PARTITION BY product_cat_id)
    )
    SELECT product_id, product_cat_id, price::DOUBLE AS product_price,
           median::DOUBLE AS median_price, category_products,
           if(price <= 0, 'not_positive', 'too_high') AS reason
    FROM compared WHERE price <= 0 OR price > 10 * median
"""


def category_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by category, with a subtotal for products listed under 100."""
    return product_sales.compute_category_revenue(
        *read_tables(spark, data_dir, *_SALES_TABLES)
    )


CATEGORY_REVENUE_MONTHLY_SQL = f"""
    WITH {SALES_CTE}, {CATALOGUE_CTE}
    SELECT strftime(order_day, '%Y-%m') AS period, product_cat_id,
           sum(amount)::DOUBLE AS total_amount,
           sum(coalesce(order_item_quantity, 0))::BIGINT AS units,
           count(DISTINCT order_id) AS total_orders,
           sum(if(product_price < 100, amount, 0))::DOUBLE AS under_100_amount
    FROM sold LEFT JOIN catalogue ON product_id = order_item_product_id GROUP BY ALL
"""


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's five products with the most revenue."""
    return product_sales.top_products_per_day(
        *read_tables(spark, data_dir, *_SALES_TABLES)
    )


TOP_PRODUCTS_PER_DAY_SQL = f"""
    WITH {SALES_CTE}, {CATALOGUE_CTE}, daily AS (
        SELECT order_day, order_item_product_id AS product_id, sum(amount) AS amount
        FROM sold WHERE order_day IS NOT NULL AND order_item_product_id IS NOT NULL GROUP BY ALL
    )
    SELECT order_day,
           row_number() OVER (PARTITION BY order_day ORDER BY amount DESC, product_id) AS position,
           product_id, product_name, amount::DOUBLE AS total_amount
    FROM daily LEFT JOIN catalogue USING (product_id) QUALIFY position <= 5
"""


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute their cumulative revenue share."""
    return product_sales.compute_revenue_shares(
        read_table(spark, data_dir, "order_items")
    )


PRODUCT_REVENUE_SHARE_SQL = f"""
    WITH {SALES_CTE}, totals AS (
        SELECT order_item_product_id AS product_id, sum(amount) AS amount
        FROM each_item WHERE order_item_product_id IS NOT NULL GROUP BY ALL
    )
    SELECT product_id, amount::DOUBLE AS total_amount, row_number() OVER ranked AS position,
           (sum(amount) OVER ranked)::DOUBLE AS cumulative_amount,
           cumulative_amount / nullif(sum(amount) OVER (), 0) AS cumulative_share
    FROM totals WINDOW ranked AS (ORDER BY amount DESC, product_id)
"""
