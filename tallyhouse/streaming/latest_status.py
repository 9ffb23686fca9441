"""Track each order's latest status from a change feed with late and duplicate events."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.changes import CHANGE_COLUMNS
from tallyhouse.operators.records import CHANGE_ORDER, latest
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.streaming.repeats import deduplicate_stream
from tallyhouse.streaming.runner import start_incremental_query

LATE_AFTER = timedelta(hours=1)
STATUSES = Table(
    "statuses",
    "order_id bigint, order_status string, update_id bigint, changed_at timestamp_ntz, "
    "updates bigint, late_updates bigint",
    key="order_id",
)


def start(updates: DataFrame, root: str, every: str | None = None) -> StreamingQuery:
    """Start a query that upserts a stream of order updates into the table under `root`."""
    is_late = col("received_at") - col("changed_at") > lit(LATE_AFTER)
    changes = updates.select(*CHANGE_COLUMNS, is_late.cast("int").alias("late_updates"))
    unique_changes = deduplicate_stream(changes).withColumn("updates", lit(1))
    return start_incremental_query(
        unique_changes, root, _process_batch, every, output_mode="update"
    )


def read(spark: SparkSession, root: str) -> DataFrame:
    """Read each order's latest update, with counts of all updates and those over an hour late."""
    return TableStore(spark, root).read(STATUSES)


def _process_batch(store: TableStore, batch: DataFrame, _number: int) -> None:
    counts = {"updates": F.sum("updates"), "late_updates": F.sum("late_updates")}
    get_latest_per_order = partial(latest, key="order_id", order=CHANGE_ORDER, **counts)
    store.merge(STATUSES, batch, "order_id", get_latest_per_order)
