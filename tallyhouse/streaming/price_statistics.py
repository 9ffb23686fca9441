"""Per-category price statistics, updated as products are added, repriced or recategorised.

A running maximum cannot be retracted when a product changes, so the job stores the product count
at each price. Each batch applies deltas to those counts, and the statistics are derived from them
without rescanning the products table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import mean_cents, cents_to_double, to_cents
from tallyhouse.operators.prices import PRICE_BOUND, Price, is_price_below
from tallyhouse.operators.records import LINE_ORDER, latest
from tallyhouse.plans.lineage import cached
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.sources import exports
from tallyhouse.streaming.runner import start_incremental_query, quarantine

PRODUCTS = Table(
    "products",
    "product_id bigint, path string, line_no bigint, product_cat_id bigint, cents bigint",
    key="product_id",
)
PRICES = Table("prices", "product_cat_id bigint, cents bigint, n bigint")
STATISTICS = Table(
    "statistics",
    "product_cat_id bigint, max_price double, tot_products bigint, avg_price double, "
    "min_price double",
)


def start(
    lines: DataFrame, root: str, bound: Price = PRICE_BOUND, every: str | None = None
) -> StreamingQuery:
    """Maintain statistics for prices below `bound` from a stream of numbered pipe-delimited lines.

    Keeps each product's latest valid line by path and line number, regardless of arrival order.
    """
    deduplicate = partial(latest, key="product_id", order=LINE_ORDER)

    def process_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        on_change = partial(_update_statistics, store, bound)
        with cached(
            batch_df.withColumn("cents", to_cents(col("product_price")))
        ) as parsed_df:
            valid_df = exports.select_valid_rows(parsed_df)
            run_concurrently(
                lines.sparkSession,
                lambda: quarantine(parsed_df, root, batch_id),
                lambda: store.merge(
                    PRODUCTS, valid_df, "product_id", deduplicate, on_change
                ),
            )

    prices_df = exports.parse_export(lines, exports.PRODUCTS_LAYOUT).drop(
        *exports.PRODUCT_TEXT_COLUMNS
    )
    return start_incremental_query(prices_df, root, process_batch, every)


def read(spark: SparkSession, root: str) -> DataFrame:
    """Return the current statistics for each category with a product priced below the bound."""
    return TableStore(spark, root).read(STATISTICS)


def _update_statistics(
    store: TableStore, bound: Price, before: DataFrame, after: DataFrame
) -> None:
    cents, count = col("cents"), col("n")
    deltas_df = before.withColumn("n", lit(-1)).unionByName(
        after.withColumn("n", lit(1))
    )
    store.replace(
        PRICES,
        store.read(PRICES)
        .unionByName(deltas_df.select("product_cat_id", cents, count))
        .groupBy("product_cat_id", cents)
        .agg(F.sum(count).alias("n"))
        .filter(count > 0),
    )
    store.replace(
        STATISTICS,
        store.read(PRICES)
        .filter(is_price_below(cents, bound))
        .groupBy("product_cat_id")
        .agg(
            cents_to_double(F.max(cents)).alias("max_price"),
            F.sum(count).alias("tot_products"),
            cents_to_double(mean_cents(F.sum(cents * count), F.sum(count))).alias(
                "avg_price"
            ),
            cents_to_double(F.min(cents)).alias("min_price"),
        ),
    )
