"""Run streaming queries whose micro-batches update the tables under a root directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sinks.files import write_parquet
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.exports import select_invalid_lines

BatchUpdate = Callable[[TableStore, DataFrame, int], None]


def start_incremental_query(
    stream_df: DataFrame,
    root: str,
    process_batch: BatchUpdate,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with the store, each micro-batch and its batch ID.

    With a `trigger_interval` such as "1 minute", the query runs until stopped; otherwise it
    processes the available data and terminates. Restarting with the same `root` resumes from the
    checkpoint.

    Spark replays interrupted batches. The last applied batch ID is committed together with the
    tables, so each batch is applied exactly once.
    """
    store = TableStore(stream_df.sparkSession, root)

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get("last_batch", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"batch {batch_id} cannot follow batch {last_batch_id} in {root}"
            )
        if batch_id == last_batch_id:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with store.batch():
            process_batch(store, batch_df, batch_id)
            store.notes["last_batch"] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch_once)
        .option("checkpointLocation", f"{root}/_progress")
        .trigger(**trigger)
        .start()
    )


def quarantine(parsed_df: DataFrame, root: str, batch_id: int) -> None:
    """Quarantine the invalid lines of a parsed export batch. A replay overwrites its partition."""
    write_parquet(
        select_invalid_lines(parsed_df), f"{root}/quarantine/batch={batch_id}"
    )
