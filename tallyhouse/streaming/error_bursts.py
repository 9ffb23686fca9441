"""Sessionize streaming log errors into bursts per component, to show when outages began and ended.

Spark's session windows would shuffle all of a component's errors to one task. Instead, errors are
pre-aggregated to one span per time bucket, and the spans are merged with the stored bursts. A
late-arriving line can therefore extend a burst or merge two bursts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.entries import error_lines
from tallyhouse.operators.incidents import error_spans, merge_spans
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.streaming.runner import start_incremental_query

GAP = timedelta(minutes=10)
BURSTS = Table(
    "bursts",
    "component string, first_at timestamp_ntz, last_at timestamp_ntz, errors bigint",
)


def start(
    lines: DataFrame, root: str, gap: timedelta = GAP, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the bursts under `root`. A pause over `gap` starts a new burst."""

    def process_batch(store: TableStore, errors: DataFrame, _batch_id: int) -> None:
        spans = store.read(BURSTS).unionByName(error_spans(errors, gap))
        store.replace(BURSTS, merge_spans(spans, gap))

    return start_incremental_query(
        error_lines(lines).select("component", "logged_at"), root, process_batch, every
    )


def read(spark: SparkSession, root: str) -> DataFrame:
    """Read the bursts found so far, with their first and last timestamps and error counts."""
    return TableStore(spark, root).read(BURSTS)
