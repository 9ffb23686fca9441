"""Alerts for pending or held orders that are not updated again within a timeout.

A late update can retract or trigger an alert, so alerts for every order in a batch are recomputed
from that order's change history. Current event time is the latest change across all orders.
Candidate alerts that are not yet due are stored in a small separate table, which each batch
checks against the current event time.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.changes import find_overdue_updates
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.streaming.runner import start_incremental_query

WATCHED_STATUSES = ("PENDING", "HELD")
PATIENCE = timedelta(hours=72)

_WAIT_COLUMNS = (
    "update_id bigint, order_id bigint, order_status string, deadline timestamp_ntz, "
    "resolved_at timestamp_ntz"
)
CHANGES = Table(
    "changes",
    "order_id bigint, changed_at timestamp_ntz, update_id bigint, order_status string",
    key="order_id",
)
NOT_YET_DUE = Table("not_yet_due", _WAIT_COLUMNS)
ALERTS = Table("alerts", _WAIT_COLUMNS, key="order_id")


def start(
    updates: DataFrame,
    root: str,
    statuses: Sequence[str] = WATCHED_STATUSES,
    patience: timedelta = PATIENCE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the alerts under `root` from a stream of order updates."""

    def process_batch(store: TableStore, batch_df: DataFrame, _batch_id: int) -> None:
        def recompute_alerts(_before: DataFrame, history_df: DataFrame) -> None:
            orders = history_df.select("order_id").distinct()
            candidates_df = find_overdue_updates(history_df, statuses, patience)
            _update_alerts(
                store, orders, candidates_df, _advance_event_time(store, history_df)
            )

        store.merge(
            CHANGES, batch_df, "order_id", lambda df: df.distinct(), recompute_alerts
        )

    return start_incremental_query(updates, root, process_batch, every)


def read(spark: SparkSession, root: str) -> DataFrame:
    """Return stalled updates with their `deadline`, and `resolved_at` if a change followed it."""
    return TableStore(spark, root).read(ALERTS)


def _advance_event_time(store: TableStore, changes_df: DataFrame) -> Column:
    previous = lit(store.notes.get("clock")).cast("timestamp_ntz")
    event_time = changes_df.agg(
        greatest(F.max("changed_at"), previous).cast("string")
    ).first()[0]
    store.notes["clock"] = event_time
    return lit(event_time).cast("timestamp_ntz")


def _update_alerts(
    store: TableStore, orders: DataFrame, candidates_df: DataFrame, event_time: Column
) -> None:
    """Replace the stored alert state for `orders` with `candidates_df` and raise all due alerts."""
    unchanged_df = join_lookup(
        store.read(NOT_YET_DUE), orders, ["order_id"], "left_anti"
    )
    merged_df = checkpoint(unchanged_df.unionByName(candidates_df))
    is_due = col("deadline") < event_time
    run_concurrently(
        orders.sparkSession,
        lambda: store.swap(ALERTS, orders, merged_df.filter(is_due), ["order_id"]),
        lambda: store.replace(NOT_YET_DUE, merged_df.filter(~is_due)),
    )
