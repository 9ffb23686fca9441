"""Revenue reports and the order line archive, built from Avro orders and items."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import epoch_ms_to_date
from tallyhouse.functions.money import round_money
from tallyhouse.operators import revenue
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.parallel import repartition_if_small, run_concurrently
from tallyhouse.sinks.files import (
    to_single_sorted_partition,
    save_table,
    write_csv,
    write_parquet,
)
from tallyhouse.sources.avro import read_avro

LINES_VIEW = "order_joined"


def with_decimal_amount(report: DataFrame) -> DataFrame:
    """Convert `total_amount` to a decimal with scale 2."""
    return report.withColumn("total_amount", round_money(col("total_amount")))


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write CSV with decimal amounts, since doubles of 1e7 or more use scientific notation."""
    write_csv(with_decimal_amount(report), path)


WRITERS = {
    "csv": write_report_csv,
    "gzip": partial(write_parquet, compression="gzip"),
    "snappy": partial(write_parquet, compression="snappy"),
}


def report_revenue(
    spark: SparkSession, orders_path: str, items_path: str, output_folder: str
) -> DataFrame:
    """Write three sorted revenue reports, each as one CSV, gzip Parquet and snappy Parquet file.

    `day` has revenue and order counts by UTC date and status, and `day_decimal` is the same with a
    decimal amount. `instant` has revenue and order line counts by raw timestamp and status. Output
    is written to `REPORT/csv`, `REPORT/gzip` and `REPORT/snappy`.

    Returns the union of `day` and `instant`, distinguished by the `report` column. Also registers
    the order lines as the temporary view `order_joined`.
    """
    orders = read_avro(spark, orders_path)
    items = read_avro(spark, items_path)
    revenue.order_lines(orders, items).createOrReplaceTempView(LINES_VIEW)

    totals = checkpoint(
        revenue.aggregate_revenue(
            revenue.build_sales_with_duplicates(orders, items),
            "order_day",
            "order_date",
        )
    )
    by_day, by_timestamp = run_concurrently(
        spark,
        partial(revenue.daily_report, totals),
        partial(revenue.instant_report, totals),
    )
    by_day_decimal = with_decimal_amount(by_day)
    reports = {
        "day": by_day,
        "day_decimal": by_day_decimal.withColumnRenamed(
            "order_day", "order_formatted_date"
        ),
        "instant": by_timestamp.drop("total_orders"),
    }
    run_concurrently(
        spark,
        *(
            partial(
                writer,
                to_single_sorted_partition(report).drop("position"),
                f"{output_folder}/{name}/{fmt}",
            )
            for name, report in reports.items()
            for fmt, writer in WRITERS.items()
        ),
    )

    timestamp_ms = col("order_date")
    day_rows = by_day.select(
        lit("day").alias("report"),
        "order_day",
        lit(None).cast("long").alias("order_ms"),
        "order_status",
        "total_amount",
        col("total_orders").alias("total_count"),
        "position",
    )
    timestamp_rows = by_timestamp.withColumns(
        {
            "report": lit("instant"),
            "order_day": epoch_ms_to_date(timestamp_ms),
            "order_ms": timestamp_ms,
            "total_count": col("total_lines"),
        }
    )
    return day_rows.unionByName(timestamp_rows.select(*day_rows.columns))


def archive_order_lines(
    spark: SparkSession, orders_path: str, items_path: str, output_folder: str
) -> DataFrame:
    """Write orders joined to their items as gzip Parquet to `order_lines`, and return them."""
    items = repartition_if_small(read_avro(spark, items_path))
    order_lines = revenue.order_lines(read_avro(spark, orders_path), items)
    return save_table(order_lines, f"{output_folder}/order_lines", compression="gzip")
