"""Deduplication for tables with duplicate rows or multiple versions of a record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, rank, row_number, struct

from tallyhouse.functions.dates import epoch_ms_to_date
from tallyhouse.functions.money import to_cents

# Sort keys for selecting the last line per id and the most recent change per order.
LINE_ORDER = ("path", "line_no")
CHANGE_ORDER = ("changed_at", "update_id")


def deduplicate_with_counts(rows: DataFrame, key: str) -> DataFrame:
    """Collapse exact duplicates to one row per `key`, with the original row count in `copies`."""
    first_values = [first(name).alias(name) for name in rows.columns if name != key]
    return rows.groupBy(key).agg(*first_values, count("*").alias("copies"))


def latest(
    rows: DataFrame, key: str, order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per `key` according to the `order` columns, with nulls sorted first.

    Columns named in `aggregates` are instead aggregated over all rows with that key.
    """
    value_cols = [
        name for name in rows.columns if name not in (key, *order, *aggregates)
    ]
    aggregated = rows.groupBy(key).agg(
        F.max(struct(*order, *value_cols)).alias("newest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(key, "newest.*", *aggregates).select(*rows.columns)


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, adding the row count as `copies` and the UTC date as `order_day`."""
    deduplicated = deduplicate_with_counts(orders, "order_id")
    return deduplicated.withColumn("order_day", epoch_ms_to_date(col("order_date")))


def normalize_items(items: DataFrame) -> DataFrame:
    """Shorten order item column names and convert amounts to cents, without deduplicating."""
    return items.select(
        col("order_item_id").alias("item_id"),
        col("order_item_order_id").alias("order_id"),
        col("order_item_product_id").alias("product_id"),
        col("order_item_quantity").alias("quantity"),
        to_cents(col("order_item_subtotal")).alias("cents"),
        to_cents(col("order_item_product_price")).alias("unit_cents"),
    )


def deduplicate_items(items: DataFrame, by_order: bool = False) -> DataFrame:
    """Normalize and deduplicate items, adding each item's row count as `copies`.

    Duplicates share an order id, so partitioning `by_order` also co-locates them. This avoids a
    shuffle when later grouping by order, but is only suitable for orders that fit in one task.
    """
    normalized = normalize_items(items)
    if not by_order:
        return deduplicate_with_counts(normalized, "item_id")
    order_window = Window.partitionBy("order_id").orderBy("item_id")
    copies = count("*").over(
        order_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_first = row_number().over(order_window) == rank().over(order_window)
    flagged = normalized.withColumns({"copies": copies, "is_first": is_first})
    return flagged.filter(col("is_first")).drop("is_first")


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Deduplicate products, adding the row count as `copies` and list price as `price_cents`."""
    deduplicated = deduplicate_with_counts(products, "product_id")
    return deduplicated.withColumn("price_cents", to_cents(col("product_price")))
