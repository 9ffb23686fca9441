"""Monthly order counts by status, updated incrementally as export files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.orders import (
    roll_up_counts,
    period_status_keys,
    with_period_totals,
)
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.sources.exports import (
    ORDERS_LAYOUT,
    select_valid_rows,
    parse_export,
    preaggregate_export,
)
from tallyhouse.sources.text_files import stream_text
from tallyhouse.streaming.runner import start_incremental_query, quarantine

REPORT = Table("report", "period string, status string, n bigint, total bigint")


def start(
    spark: SparkSession,
    input_folder: str,
    root: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream comma-delimited files from `input_folder` into the report under `root`."""

    def process_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = preaggregate_export(
            batch_df, input_folder, *period_status_keys("month")
        )
        counts_df = roll_up_counts(
            store.read(REPORT).unionByName(select_valid_rows(batch_counts_df), True),
            "month",
        )
        run_concurrently(
            spark,
            lambda: quarantine(batch_counts_df, root, batch_id),
            lambda: store.replace(REPORT, with_period_totals(counts_df)),
        )

    lines_df = stream_text(spark, input_folder, files_per_batch)
    return start_incremental_query(
        parse_export(lines_df, ORDERS_LAYOUT), root, process_batch, every
    )


def read(spark: SparkSession, root: str) -> DataFrame:
    """Return the current order counts by month and status, with each month's total."""
    return TableStore(spark, root).read(REPORT)
