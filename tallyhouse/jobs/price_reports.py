"""Price statistics and price lists for the product catalogue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.money import round_money
from tallyhouse.jobs.intake import check_export
from tallyhouse.operators.prices import PRICE_BOUND, Price, price_list, price_statistics
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sinks.files import to_single_sorted_partition, write_csv, write_parquet
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.exports import PRODUCTS_LAYOUT, select_valid_rows, parse_export
from tallyhouse.sources.text_files import read_text


def report_prices(
    spark: SparkSession,
    input_folder: str,
    bound: Price,
    output_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Write and return per-category statistics for exported products priced below `bound`.

    Writes three variants, each as a single snappy Parquet file. `by_product` counts distinct
    products and has a rounded mean; `by_product_decimal` is the same with longer column names and a
    decimal mean; `by_line` counts rows and has the unrounded mean.
    """
    parsed = parse_export(read_text(spark, input_folder), PRODUCTS_LAYOUT)
    statistics, _ = run_concurrently(
        spark,
        partial(price_statistics, select_valid_rows(parsed), bound),
        partial(check_export, parsed, input_folder, output_folder, strict),
    )
    report_columns = {
        "by_product": ["max_price", "tot_products", "avg_price", "min_price"],
        "by_product_decimal": [
            col("max_price").alias("maximum_price"),
            col("tot_products").alias("total_products"),
            round_money(col("avg_price")).alias("average_price"),
            col("min_price").alias("minimum_price"),
        ],
        "by_line": ["max_price", "tot_rows", "mean_price", "min_price"],
    }

    def write_report(name: str) -> None:
        report = to_single_sorted_partition(statistics).select(
            "product_cat_id", *report_columns[name]
        )
        write_parquet(report, f"{output_folder}/{name}")

    run_concurrently(spark, *(partial(write_report, name) for name in report_columns))
    return statistics


def export_price_list(
    products: DataFrame,
    output_folder: str,
    bound: Price = PRICE_BOUND,
    single_file: bool = False,
) -> DataFrame:
    """Write products priced below `bound` as sorted CSV to `price_list` and read the result back.

    Rows are globally sorted across part files in filename order. Set `single_file` for one file.
    """
    prices = price_list(products, bound)
    path = f"{output_folder}/price_list"
    write_csv(to_single_sorted_partition(prices) if single_file else prices, path)
    return read_csv(products.sparkSession, path, prices.schema)
