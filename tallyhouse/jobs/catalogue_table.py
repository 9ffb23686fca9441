"""Upsert product exports into the stored catalogue table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tallyhouse.jobs.intake import validated_export
from tallyhouse.operators.records import LINE_ORDER, deduplicate_with_counts, latest
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.sources.exports import PRODUCTS_LAYOUT

# An export covers the whole range of products, so partitioning would not help.
CATALOGUE = Table(
    "catalogue",
    "product_id bigint, product_cat_id bigint, product_name string, product_desc string, "
    "product_price decimal(18, 2), product_image string",
)


def read_catalogue(store: TableStore) -> DataFrame:
    """Return the current record for each product."""
    return store.read(CATALOGUE)


def merge_products(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalogue with the last exported row for each product id upserted.

    `old_price` is the pre-merge price. `action` is `kept` if the id has no update, `inserted` for
    a new id, `unchanged` if all values match, and `updated` otherwise.
    """
    value_struct = struct(*catalogue.drop("product_id").columns)
    latest_updates = latest(updates, "product_id", LINE_ORDER).select(
        "product_id", value_struct.alias("new")
    )
    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        catalogue.select("product_id", value_struct.alias("old"))
        .join(latest_updates, "product_id", "full")
        .withColumns({"merged": coalesce(new, old), "old_price": old.product_price})
        .select("product_id", "merged.*", "old_price", action.alias("action"))
    )


def upsert_products(
    records: DataFrame, input_folder: str, root: str, strict: bool = False
) -> DataFrame:
    """Upsert a pipe-delimited export into the catalogue under `root`, seeded from `records` if new.

    Invalid lines go to `quarantine`. Returns the merged catalogue with each row's merge action.
    """
    spark = records.sparkSession
    store = TableStore(spark, root)
    with validated_export(
        spark, input_folder, PRODUCTS_LAYOUT, root, strict
    ) as updates:
        if not store.exists(CATALOGUE):
            with store.batch():
                store.replace(CATALOGUE, deduplicate_with_counts(records, "product_id"))
        merged = checkpoint(merge_products(read_catalogue(store), updates))
    if not merged.filter(col("action").isin("inserted", "updated")).isEmpty():
        with store.batch():
            store.replace(CATALOGUE, merged)
    return merged
