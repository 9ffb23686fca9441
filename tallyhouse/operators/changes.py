"""Order status history, transitions, point-in-time lookups and backlog.

An order's updates are ordered by `changed_at` and then `update_id`, regardless of arrival order.
Duplicate rows count once, and null is treated as a regular status.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    struct,
)

from tallyhouse.functions.dates import epoch_ms_to_date
from tallyhouse.operators.records import CHANGE_ORDER
from tallyhouse.plans.joins import (
    broadcast_if_small,
    join_lookup,
    with_group_aggregates,
)
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import (
    AddRunningAggregates,
    first_after,
    last_before,
    scan_groups,
    sum_after,
    sum_before,
    with_position,
)
from tallyhouse.plans.percentiles import percentile_of_counts

CHANGE_COLUMNS = ("order_id", *CHANGE_ORDER, "order_status")


def status_history(updates: DataFrame) -> DataFrame:
    """Collapse each order's consecutive updates with the same status into validity periods."""
    status = col("order_status")

    def build_periods(
        changes: DataFrame, add_running: AddRunningAggregates
    ) -> DataFrame:
        # Wrap the status in a struct so that `last_before` does not skip nulls.
        status_struct = struct(status)
        with_previous = add_running(
            changes, previous=last_before(status_struct), later=sum_after(lit(1))
        )
        period_starts = with_previous.filter(~col("previous").eqNullSafe(status_struct))
        next_start = first_after(struct("changed_at", status, "later"))
        return add_running(period_starts, earlier=sum_before(lit(1)), next=next_start)

    return scan_groups(
        updates.select(*CHANGE_COLUMNS), "order_id", CHANGE_ORDER, build_periods
    ).select(
        "order_id",
        (col("earlier") + 1).alias("period_no"),
        status,
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next.order_status").alias("next_status"),
        (col("later") - coalesce("next.later", lit(-1))).alias("updates"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count the transitions (`moves`) between each pair of statuses in a `status_history`.

    `median_seconds` is the median time in the source status, using the lower median for even counts.
    """
    keys = ["order_status", "next_status"]
    seconds = (col("valid_to") - col("valid_from")).cast("long").alias("median_seconds")
    duration_counts = (
        history.dropna(subset="valid_to")
        .groupBy(*keys, seconds)
        .agg(count("*").alias("n"))
    )
    medians = percentile_of_counts(duration_counts, keys, "median_seconds", 50)
    return medians.select(*keys, col("total").alias("moves"), "median_seconds")


def status_at(
    events: DataFrame, time_col: str, orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Look up the order status as of `time_col`, and the next status, for each distinct event.

    `status_then` comes from the latest update at or before that time, falling back to the order
    record. `status_source` is `update`, `record` or `unknown` accordingly. Events and updates are
    unioned into one sorted timeline to avoid a many-to-many join.
    """
    events = checkpoint(events)
    order_ids = broadcast_if_small(events.select("order_id").distinct())

    def select_states(df: DataFrame, source: str, *columns: Column | str) -> DataFrame:
        state = struct("order_status", lit(source).alias("source")).alias("state")
        return join_lookup(df, order_ids, ["order_id"], "left_semi").select(
            "order_id", state, *columns
        )

    changes = select_states(
        updates, "update", col("changed_at").alias(time_col), "update_id"
    )
    timeline = events.unionByName(changes, True).unionByName(
        select_states(orders, "record"), True
    )
    is_event = col("state").isNull()

    def add_adjacent_states(
        df: DataFrame, add_running: AddRunningAggregates
    ) -> DataFrame:
        return add_running(
            df, then=last_before(col("state")), next=first_after(col("state"))
        )

    # An order record has a null timestamp, so it sorts before that order's updates and events.
    with_states = scan_groups(
        timeline, "order_id", [time_col, is_event, "update_id"], add_adjacent_states
    )
    return with_states.filter(is_event).select(
        *events.columns,
        col("then.order_status").alias("status_then"),
        coalesce("then.source", lit("unknown")).alias("status_source"),
        col("next.order_status").alias("next_status"),
    )


def find_overdue_updates(
    updates: DataFrame, statuses: Sequence[str], timeout: timedelta
) -> DataFrame:
    """Find updates to one of `statuses` with no subsequent update within `timeout`.

    `deadline` is when the timeout expires; `resolved_at` is the time of the next update, if any.
    """

    def add_resolved_at(
        changes: DataFrame, add_running: AddRunningAggregates
    ) -> DataFrame:
        return add_running(changes, resolved_at=first_after(col("changed_at")))

    deadline = col("changed_at") + lit(timeout)
    resolved_at = col("resolved_at")
    return (
        scan_groups(
            updates.select(*CHANGE_COLUMNS), "order_id", CHANGE_ORDER, add_resolved_at
        )
        .filter(col("order_status").isin(*statuses))
        .filter(resolved_at.isNull() | (resolved_at > deadline))
        .select(
            "update_id",
            "order_id",
            "order_status",
            deadline.alias("deadline"),
            resolved_at,
        )
    )


def daily_backlog(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of each UTC day that has an order or an update.

    An order keeps its recorded status from its order date until its first update. Counts are a
    running sum of deltas (+1 on the day a status period starts, -1 on the day it ends), which
    avoids exploding each order into one row per day.
    """
    order_events = orders.dropna(subset="order_date").select(
        "order_id", epoch_ms_to_date(col("order_date")).alias("day"), "order_status"
    )
    update_events = updates.select(
        "order_id",
        col("changed_at").cast("date").alias("day"),
        "order_status",
        *CHANGE_ORDER,
    )
    events = update_events.unionByName(order_events, allowMissingColumns=True)
    days = with_position(events.select("day").distinct(), desc("day"), name="age")

    status_window = Window.partitionBy("order_status").orderBy("day")
    forward_fill_ages = sequence("age", lead("age", default=0).over(status_window) + 1)
    backlog = checkpoint(
        _net_status_changes(events)
        .join(days, "day")
        .withColumns(
            {"n": F.sum("move").over(status_window), "ages": forward_fill_ages}
        )
        .filter(col("n") > 0)
        .select("order_status", "n", explode("ages").alias("age"))
        .join(days, "age")
        .select(col("day").alias("report_day"), "order_status", "n")
    )
    return with_group_aggregates(backlog, "report_day", total=F.sum("n"))


def _net_status_changes(events: DataFrame) -> DataFrame:
    """Compute the net change in order count per status and day.

    Only an order's last event of each day matters, so its window has at most one row per day.
    """
    order_window = Window.partitionBy("order_id").orderBy("day")
    periods = (
        events.groupBy("order_id", "day")
        .agg(F.max(struct(*CHANGE_ORDER, "order_status")).alias("last"))
        .select(
            "order_id",
            "day",
            "last.*",
            (row_number().over(order_window) == 1).alias("is_first"),
        )
        .filter(col("is_first") | col("update_id").isNotNull())
        .withColumn("end", lead("day").over(order_window))
    )
    deltas = stack(lit(2), "day", lit(1), "end", lit(-1)).alias("day", "move")
    return (
        periods.select("order_status", deltas)
        .dropna(subset="day")
        .groupBy("order_status", "day")
        .agg(F.sum("move").alias("move"))
    )
