"""Incrementally maintained table of daily revenue by status.

A ledger table tracks each order's contribution to the report. When orders change, their old
contributions are subtracted and the new ones added, so unchanged orders are never re-aggregated.
Amounts are integer cents, so the report always matches a full recomputation.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, zeroifnull

from tallyhouse.functions.dates import epoch_ms_to_date
from tallyhouse.functions.money import cents_to_double
from tallyhouse.jobs.order_table import split_batches_by_arrival
from tallyhouse.operators.records import CHANGE_ORDER, deduplicate_items, latest
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.sinks.store import Table, TableStore

# `known` is set once a record or update for the order has been seen; its items may arrive first.
LEDGER = Table(
    "ledger",
    "order_id bigint, changed_at timestamp_ntz, update_id bigint, known boolean, order_day date, "
    "order_status string, cents bigint, lines bigint",
    key="order_id",
)
# One partition per day. `priced_orders` distinguishes a zero amount from a null amount.
REPORT = Table(
    "report",
    "order_day date, order_status string, cents bigint, priced_orders bigint, "
    "total_orders bigint, total_lines bigint",
    key="unix_date(order_day)",
    span=1,
)
_SUM_COLUMNS = ("cents", "priced_orders", "total_orders", "total_lines")


def read_report(store: TableStore) -> DataFrame:
    """Read the stored revenue, order count and line count by `order_day` and status."""
    amount = when(col("priced_orders") > 0, cents_to_double(col("cents")))
    return store.read(REPORT).select(
        "order_day",
        "order_status",
        amount.alias("total_amount"),
        "total_orders",
        "total_lines",
    )


def build_order_entries(orders: DataFrame) -> DataFrame:
    """Convert order records or updates to ledger entries. Merging keeps the latest per order."""
    order_day = epoch_ms_to_date(col("order_date"))
    return orders.withColumns({"known": lit(True), "order_day": order_day})


def build_sales_entries(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union `build_order_entries(orders)` with an additive entry per `(order_id, cents)` item."""
    item_entries = items.dropna(subset="order_id").select(
        "order_id", "cents", lit(1).alias("lines")
    )
    return build_order_entries(orders).unionByName(
        item_entries, allowMissingColumns=True
    )


def merge_ledger_entries(store: TableStore, entries: DataFrame) -> None:
    """Merge entries into the ledger and apply the delta to the report. Call within a batch."""
    sums = {"cents": F.sum("cents"), "lines": F.sum("lines")}
    merge_by_order = partial(
        latest, key="order_id", order=[*CHANGE_ORDER, "known"], **sums
    )
    store.merge(
        LEDGER, entries, "order_id", merge_by_order, partial(_adjust_report, store)
    )


def store_report(store: TableStore, orders: DataFrame, items: DataFrame) -> None:
    """Build the ledger and the report in an empty store. Duplicate rows are counted once."""
    with store.batch():
        merge_ledger_entries(
            store, build_sales_entries(orders, deduplicate_items(items))
        )


def apply_updates(store: TableStore, updates: DataFrame) -> None:
    """Apply one batch of order date and status updates and commit it.

    A change applies only if it is newer than the stored one, so late or replayed batches are safe.
    """
    with store.batch():
        merge_ledger_entries(store, build_order_entries(updates))


def refresh_revenue(
    orders: DataFrame, items: DataFrame, updates: DataFrame, root: str, batches: int = 2
) -> DataFrame:
    """Apply order updates to the daily revenue report under `root` and return the report.

    The first run builds it from `orders` and `items`. Each batch is committed separately, so an
    interrupted run can safely be restarted.
    """
    store = TableStore(orders.sparkSession, root)
    if not store.exists(REPORT):
        store_report(store, orders, items)
    for batch in split_batches_by_arrival(updates, batches):
        apply_updates(store, batch)
    return read_report(store)


def _adjust_report(store: TableStore, before: DataFrame, after: DataFrame) -> None:
    """Apply the ledger delta to the report, rewriting only the days whose totals change."""
    deltas = _sum_contributions(
        _signed_contributions(before, -1).unionByName(_signed_contributions(after, 1))
    )
    nonzero_deltas = checkpoint(deltas.filter(greatest(*map(F.abs, _SUM_COLUMNS)) > 0))
    partitions = store.parts_of(REPORT, nonzero_deltas)
    adjusted = _sum_contributions(
        store.read(REPORT, partitions).unionByName(nonzero_deltas)
    )
    store.replace(REPORT, adjusted.filter(col("total_orders") > 0), partitions)


def _signed_contributions(ledger: DataFrame, sign: int) -> DataFrame:
    cents, line_count = col("cents"), col("lines")
    values = [
        zeroifnull(cents),
        cents.isNotNull().cast("long"),
        lit(1).cast("long"),
        line_count,
    ]
    signed_columns = [
        (sign * value).alias(name) for name, value in zip(_SUM_COLUMNS, values)
    ]
    return ledger.filter(col("known") & (line_count > 0)).select(
        "order_day", "order_status", *signed_columns
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return contributions.groupBy("order_day", "order_status").agg(*sums)
