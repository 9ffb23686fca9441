"""Persistent archive of order exports, partitioned by month, with support for re-ingesting files.

Within a month, rows are clustered by source file. A load therefore rewrites only the partitions
that contain its files, and a report reads only the partitions for the requested months.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import period_key
from tallyhouse.jobs.intake import raise_on_bad_lines
from tallyhouse.jobs.order_reports import print_report
from tallyhouse.operators import orders
from tallyhouse.plans.joins import with_group_aggregates
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.sources.exports import (
    ORDERS_LAYOUT,
    QUARANTINE_SCHEMA,
    select_invalid_lines,
    select_valid_rows,
    parse_export,
)
from tallyhouse.sources.text_files import get_file_paths, numbered, read_text

_FILE_KEY_SPAN = 1 << 40
_FILE_KEY_EXPR = f"pmod(xxhash64(path), {_FILE_KEY_SPAN})"
# Periods are not validated. Any that do not match YYYY-MM map to month key 0.
_MONTH_KEY_EXPR = (
    r"if(period RLIKE r'\A\d{4}-\d\d\z', CAST(replace(period, '-') AS BIGINT), 0)"
)

LINES = Table(
    "orders",
    "period string, path string, line_no bigint, order_id bigint, order_date string, "
    "order_customer_id bigint, order_status string",
    key=f"{_MONTH_KEY_EXPR} * {_FILE_KEY_SPAN} + {_FILE_KEY_EXPR}",
    span=_FILE_KEY_SPAN,
)
CONTENTS = Table(
    "contents",
    "period string, path string, n bigint, first_line bigint, last_line bigint",
    _FILE_KEY_EXPR,
)
QUARANTINE = Table("quarantine", QUARANTINE_SCHEMA, _FILE_KEY_EXPR)


def archive_orders(
    spark: SparkSession,
    input_folder: str,
    root: str,
    relative_to: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest a comma-delimited file, or a folder of them, into the archive under `root`.

    Files are identified by their path relative to `relative_to`, which defaults to the input folder
    (a single file is then identified by its name). Re-ingesting a file replaces all its previous
    lines, valid and invalid, even if it is now empty. The load is atomic. Returns the archive
    inventory (see `read_inventory`).
    """
    store = TableStore(spark, root)
    base_path = relative_to or input_folder
    raw_lines = read_text(spark, input_folder)
    files = get_file_paths(raw_lines, base_path)
    existing = store.read(CONTENTS, store.parts_of(CONTENTS, files)).join(
        files, "path", "left_semi"
    )
    with numbered(
        parse_export(raw_lines, ORDERS_LAYOUT), base_path
    ) as parsed, store.batch():
        if strict:
            raise_on_bad_lines(parsed)
        valid_rows = select_valid_rows(parsed).withColumn(
            "period", period_key(col("order_date"), "month")
        )
        file_stats = valid_rows.groupBy("period", "path").agg(
            count("*").alias("n"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        run_concurrently(
            spark,
            partial(store.swap, LINES, existing, valid_rows, ["period", "path"]),
            partial(store.swap, CONTENTS, files, file_stats, ["path"]),
            partial(
                store.swap, QUARANTINE, files, select_invalid_lines(parsed), ["path"]
            ),
        )
    return read_inventory(spark, root)


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Return the line count `n` and line range per file and period, with the period `total`."""
    return with_group_aggregates(
        _open(spark, root).read(CONTENTS), "period", total=F.sum("n")
    )


def read_orders(spark: SparkSession, root: str, month: str = "") -> DataFrame:
    """Read archived orders whose period contains `month`, with source path and line number."""
    store = _open(spark, root)
    partitions = store.parts_of(
        LINES, orders.filter_by_period(store.read(CONTENTS), month, "period")
    )
    return orders.filter_by_period(store.read(LINES, partitions), month, "period")


def read_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the quarantined lines from the latest load of each file."""
    return _open(spark, root).read(QUARANTINE)


def report_months(
    spark: SparkSession, root: str, output_folder: str, month: str = ""
) -> DataFrame:
    """Write order counts by status as text to `monthly`, for periods that contain `month`.

    Returns the counts with their period totals.
    """
    counts = checkpoint(
        orders.count_orders_by_period_status(read_orders(spark, root, month), "month")
    )
    print_report(counts, f"{output_folder}/monthly")
    return orders.with_period_totals(counts)


def _open(spark: SparkSession, root: str) -> TableStore:
    store = TableStore(spark, root)
    if not store.exists(CONTENTS):
        raise FileNotFoundError(f"{root} holds no order archive")
    return store
