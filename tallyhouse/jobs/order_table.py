"""Persistent table holding the current state of each order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when

from tallyhouse.operators.records import CHANGE_ORDER, latest
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.sources.tables import ORDER_SCHEMA

ORDERS = Table(
    "orders",
    f"{ORDER_SCHEMA}, changed_at timestamp_ntz, update_id bigint, has_record boolean",
    key="order_id",
)


def merge_orders(store: TableStore, updates: DataFrame) -> None:
    """Upsert one batch of updates into the table and commit it.

    The latest change per order is kept across existing and incoming rows, so late or replayed
    batches are safe.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest(df, "order_id", CHANGE_ORDER, has_record=F.max("has_record"))

    with store.batch():
        store.merge(ORDERS, updates, "order_id", get_latest_records)


def store_orders(store: TableStore, records: DataFrame) -> None:
    """Load base order records into the table. Any update takes precedence over a base record."""
    merge_orders(store, records.withColumn("has_record", lit(True)))


def read_orders(store: TableStore) -> DataFrame:
    """Read each order's current state, with the `changed_at` of its latest update.

    `action` is `kept` if the order has no updates. Otherwise it is `updated` if the order has a
    base record and `inserted` if it does not.
    """
    action = (
        when(col("changed_at").isNull(), "kept")
        .when(col("has_record"), "updated")
        .otherwise("inserted")
    )
    return (
        store.read(ORDERS).withColumn("action", action).drop("update_id", "has_record")
    )


def split_batches_by_arrival(
    updates: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split updates into `num_batches` batches of similar size, ordered by `received_at`."""
    received_at = col("received_at")
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    cutoffs = (
        updates.agg(
            percentile_approx(received_at, percentiles, accuracy=100 * num_batches)
        ).first()[0]
        or []
    )
    remaining = updates
    for cutoff in cutoffs[:-1]:
        within_cutoff = received_at <= lit(cutoff.isoformat()).cast("timestamp_ntz")
        yield remaining.filter(within_cutoff)
        remaining = updates.filter(~within_cutoff)
    yield remaining


def upsert_orders(
    records: DataFrame, updates: DataFrame, root: str, batches: int = 2
) -> DataFrame:
    """Upsert order updates into the table under `root`, initializing it from `records` if needed.

    Each batch is committed separately, so an interrupted run can safely be restarted. Returns the
    resulting table (see `read_orders`).
    """
    store = TableStore(records.sparkSession, root)
    if not store.exists(ORDERS):
        store_orders(store, records)
    for batch in split_batches_by_arrival(updates, batches):
        merge_orders(store, batch)
    return read_orders(store)
