"""Count matches of a search string in streaming logs over sliding event-time windows.

Streaming aggregations do not support exact distinct counts, so the job stores matches per window,
level and file. A batch rewrites only the partitions containing its windows, however late its lines
arrive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.entries import entry_lines
from tallyhouse.operators.search import filter_matching_lines
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.streaming.runner import start_incremental_query

WINDOW = timedelta(minutes=60)
SLIDE = timedelta(minutes=15)

_SECOND = "window_start - TIMESTAMP_NTZ '1970-01-01'"
FILE_HITS = Table(
    "file_hits",
    "window_start timestamp_ntz, level string, path string, matches bigint",
    _SECOND,
)
COUNTS = Table(
    "counts",
    "window_start timestamp_ntz, level string, matches bigint, files bigint",
    _SECOND,
)


def start(
    lines: DataFrame,
    root: str,
    text: str,
    window: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that counts log entry lines containing `text` into the table under `root`."""
    window_duration, slide_duration = (
        f"{int(duration.total_seconds())} seconds" for duration in (window, slide)
    )
    hits = entry_lines(filter_matching_lines(lines, text)).select(
        F.window("logged_at", window_duration, slide_duration).start.alias(
            "window_start"
        ),
        "level",
        "path",
        lit(1).alias("matches"),
    )
    return start_incremental_query(hits, root, _process_batch, every)


def read(spark: SparkSession, root: str) -> DataFrame:
    """Read the current counts of `matches` and distinct `files` per `window_start` and level."""
    return TableStore(spark, root).read(COUNTS)


def _process_batch(store: TableStore, batch: DataFrame, _number: int) -> None:
    total_matches = F.sum("matches").alias("matches")

    def aggregate_by_file(hits: DataFrame) -> DataFrame:
        return hits.groupBy("window_start", "level", "path").agg(total_matches)

    def update_window_counts(_before: DataFrame, hits: DataFrame) -> None:
        counts = hits.groupBy("window_start", "level").agg(
            total_matches, count("*").alias("files")
        )
        store.swap(COUNTS, hits, counts, ["window_start"])

    store.merge(
        FILE_HITS, batch, "window_start", aggregate_by_file, update_window_counts
    )
