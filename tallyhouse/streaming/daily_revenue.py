"""Daily revenue per status, updated incrementally from separate order and item streams.

Either side may arrive first, with unbounded delay. A stream-stream join would have to keep every
row in state forever, so items are summed per order and held in a ledger until the order arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.revenue_table import (
    merge_ledger_entries,
    read_report,
    build_sales_entries,
)
from tallyhouse.operators.records import normalize_items
from tallyhouse.sinks.store import TableStore
from tallyhouse.streaming.repeats import deduplicate_stream
from tallyhouse.streaming.runner import start_incremental_query


def start(
    orders: DataFrame, items: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that merges order and item streams into the report under `root`.

    Duplicate rows are counted once, even across batches.
    """

    def process_batch(store: TableStore, entries: DataFrame, _batch_id: int) -> None:
        merge_ledger_entries(store, entries)

    unique_items = deduplicate_stream(
        normalize_items(items).select("item_id", "order_id", "cents")
    )
    return start_incremental_query(
        build_sales_entries(orders, unique_items),
        root,
        process_batch,
        every,
        output_mode="update",
    )


def read(spark: SparkSession, root: str) -> DataFrame:
    """Read the current amount, order count and line count per UTC date and status."""
    return read_report(TableStore(spark, root))
