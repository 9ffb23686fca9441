"""Command-line interface: `python -m tallyhouse COMMAND ...`."""

import argparse
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs import (
    adhoc_sql,
    catalogue_table,
    intake,
    log_index,
    logs,
    order_archive,
    order_reports,
    order_table,
    price_reports,
    revenue_reports,
    revenue_table,
)
from tallyhouse.operators.blocks import BlockRule
from tallyhouse.operators.prices import PRICE_BOUND
from tallyhouse.operators.records import LINE_ORDER
from tallyhouse.operators.search import MATCH
from tallyhouse.queries import discover_queries
from tallyhouse.queries.search import search_lines
from tallyhouse.session import build_session
from tallyhouse.sinks.files import save_table
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.exports import ORDERS_LAYOUT, PRODUCTS_LAYOUT
from tallyhouse.sources.tables import read_tables, stream_table
from tallyhouse.streaming import (
    daily_revenue,
    error_blocks,
    error_bursts,
    latest_status,
    match_windows,
    price_statistics,
    stalled_orders,
    status_report,
)

# Argument definitions shared by the subcommands. Each is passed to the handler by keyword.
ARGUMENTS = {
    "input_folder": {"help": "file or folder of text exports"},
    "output_folder": {
        "help": "folder for the outputs, which replace those of an earlier run"
    },
    "orders_path": {"help": "file or folder of order records"},
    "items_path": {"help": "file or folder of order items"},
    "data_dir": {"help": "folder that holds the Parquet tables"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "root": {"help": "folder of the tables that the job keeps"},
    "tree": {
        "nargs": "?",
        "default": ".",
        "help": "folder tree of logs (default: this folder)",
    },
    "month": {"help": "text that the date must contain, such as 2014-07"},
    "text": {"help": "literal, case-sensitive search text"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "see list-queries",
    },
    "statement": {"help": "SQL query over the tables products and order_joined"},
    "words": {
        "nargs": "+",
        "help": "whole, case-sensitive words that a line must all hold",
    },
    "--month": {"default": "", "help": "report only the months that contain this text"},
    "--relative-to": {"help": "folder from which the files' paths are counted"},
    "--strict": {
        "action": "store_true",
        "help": "stop at a bad line before writing anything",
    },
    "--bound": {
        "type": Decimal,
        "default": PRICE_BOUND,
        "help": "keep prices below this",
    },
    "--single-file": {"action": "store_true", "help": "write the list as one file"},
    "--batches": {
        "type": int,
        "default": 2,
        "help": "number of batches to cut the updates into",
    },
    "--before": {"default": "[", "help": "marker in front of each hit"},
    "--after": {"default": "]", "help": "marker behind each hit"},
    "--output": {"help": "folder to write the whole result to"},
    "--every": {"help": 'keep running, with a batch at an interval such as "1 minute"'},
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files into one batch",
    },
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, then show the first rows of a batch result or await stream termination."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    handler = options.pop("run")
    if handler is _list_queries:
        return handler()
    try:
        result = handler(spark or build_session(), **options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        result.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Shop and log analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(usage: str, summary: str, handler: Callable) -> None:
        name, *arguments = usage.split()
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])

    for add_group in (
        _add_report_commands,
        _add_table_commands,
        _add_log_commands,
        _add_stream_commands,
    ):
        add_group(add_command)
    add_command("list-queries", "list the ready-made questions", _list_queries)
    add_command(
        "query name data_dir --output",
        "answer a ready-made question about the tables",
        _run_query,
    )
    return parser


def _add_report_commands(add: Callable) -> None:
    add(
        "order-reports input_folder output_folder --month --strict",
        "print monthly and yearly orders per status to text files",
        order_reports.report_orders,
    )
    add(
        "status-counts input_folder output_folder --strict",
        "count exported orders per status",
        order_reports.count_statuses,
    )
    add(
        "daily-status input_folder month output_folder --strict",
        "count one month's exported orders per date and status",
        order_reports.report_days,
    )
    add(
        "revenue-reports orders_path items_path output_folder",
        "export revenue per date and status from Avro orders and items",
        revenue_reports.report_revenue,
    )
    add(
        "price-reports input_folder output_folder --bound --strict",
        "write price statistics per category from product exports",
        price_reports.report_prices,
    )
    add(
        "price-list data_dir output_folder --bound --single-file",
        "export the catalogue as a sorted CSV price list",
        _make_batch_command(price_reports.export_price_list, "product_records"),
    )
    add(
        "sql statement input_folder orders_path items_path output_folder --strict",
        "answer a SQL query over product exports and Avro orders and items",
        adhoc_sql.run_statement,
    )
    add(
        "archive-report root output_folder --month",
        "print the archived orders per month and status to text files",
        order_archive.report_months,
    )


def _add_table_commands(add: Callable) -> None:
    add(
        "load-orders input_folder output_folder --strict",
        "load comma-text order exports into a typed table",
        partial(intake.load_export, layout=ORDERS_LAYOUT),
    )
    add(
        "load-products input_folder output_folder --strict",
        "load pipe-text product exports into a typed table",
        partial(intake.load_export, layout=PRODUCTS_LAYOUT),
    )
    add(
        "archive-order-lines orders_path items_path output_folder",
        "archive Avro orders joined to their items",
        revenue_reports.archive_order_lines,
    )
    add(
        "upsert-orders data_dir root --batches",
        "merge order updates into the stored orders",
        _make_batch_command(
            order_table.upsert_orders, "order_records", "order_updates"
        ),
    )
    add(
        "upsert-products data_dir input_folder root --strict",
        "merge a product export into the stored catalogue",
        _make_batch_command(catalogue_table.upsert_products, "product_records"),
    )
    add(
        "refresh-revenue data_dir root --batches",
        "apply order updates to the stored revenue report",
        _make_batch_command(
            revenue_table.refresh_revenue,
            "order_records",
            "order_items",
            "order_updates",
        ),
    )
    add(
        "archive-orders input_folder root --relative-to --strict",
        "add order exports to the archive, replacing files that were delivered before",
        order_archive.archive_orders,
    )
    add(
        "list-outdated root",
        "list what earlier runs left under a root and no recent version uses",
        lambda spark, root: print(*TableStore(spark, root).outdated(), sep="\n"),
    )


def _add_log_commands(add: Callable) -> None:
    add(
        "search text tree --output --before --after",
        "search a folder tree of logs and print matches, error blocks and counts",
        _run_search,
    )
    add(
        "search-lines text data_dir --output --before --after",
        "list the collected log lines that hold a text",
        lambda spark, output, **options: _save_if_requested(
            search_lines(spark, **options), output
        ),
    )
    add(
        "load-logs tree output_folder",
        "load a folder tree of logs into a table of numbered lines",
        lambda spark, tree, output_folder: logs.load_logs(spark, tree, output_folder),
    )
    add(
        "saved-searches data_dir output_folder",
        "count the hits of all saved searches per file",
        _make_batch_command(logs.run_saved_searches, "log_lines", "search_terms"),
    )
    add(
        "parse-entries data_dir output_folder",
        "turn log lines into typed entries with their traces",
        _make_batch_command(logs.parse_entries, "log_lines"),
    )
    add(
        "index-logs tree root",
        "add a folder tree of logs to a word index",
        log_index.index_logs,
    )
    add(
        "find-words root words --output",
        "list the indexed lines that hold all given words",
        lambda spark, output, **options: _save_if_requested(
            log_index.find_lines(spark, **options), output
        ),
    )
    add("compact-index root", "merge the runs of a word index", log_index.compact)


def _add_stream_commands(add: Callable) -> None:
    add(
        "stream-status-report input_folder root --every --files-per-batch",
        "keep monthly orders per status current as export files arrive",
        status_report.start,
    )
    add(
        "stream-revenue orders_path items_path root --every --files-per-batch",
        "keep daily revenue current as Parquet files of orders and items arrive",
        _make_stream_command(
            daily_revenue.start, orders_path="order_records", items_path="order_items"
        ),
    )
    add(
        "stream-prices inbox root --bound --every --files-per-batch",
        "keep price statistics current as product export lines arrive",
        _make_stream_command(price_statistics.start, inbox="product_text"),
    )
    add(
        "stream-latest-status inbox root --every --files-per-batch",
        "keep each order's status current as updates arrive",
        _make_stream_command(latest_status.start, inbox="order_updates"),
    )
    add(
        "stream-stalled-orders inbox root --every --files-per-batch",
        "keep alerts for orders that stay pending or held for three days",
        _make_stream_command(stalled_orders.start, inbox="order_updates"),
    )
    add(
        "stream-error-blocks text inbox root --every --files-per-batch",
        "record the error blocks of a search as log lines arrive",
        _make_stream_command(_stream_error_blocks, inbox="log_lines"),
    )
    add(
        "stream-match-windows text inbox root --every --files-per-batch",
        "count a search's hits in sliding windows as log lines arrive",
        _make_stream_command(match_windows.start, inbox="log_lines"),
    )
    add(
        "stream-error-bursts inbox root --every --files-per-batch",
        "group errors into bursts per component as log lines arrive",
        _make_stream_command(error_bursts.start, inbox="log_lines"),
    )


def _make_batch_command(job: Callable, *table_names: str) -> Callable:
    """Build a handler that reads tables from `data_dir` and passes them as the job's first arguments."""
    return lambda spark, data_dir, **options: job(
        *read_tables(spark, data_dir, *table_names), **options
    )


def _make_stream_command(start_query: Callable, **tables_by_arg: str) -> Callable:
    """Build a handler that opens streams and passes them as the job's first arguments.

    `tables_by_arg` maps folder argument names to table names.
    """

    def handler(
        spark: SparkSession, files_per_batch: int | None, **options
    ) -> StreamingQuery:
        streams = [
            stream_table(spark, options.pop(folder_arg), table, files_per_batch)
            for folder_arg, table in tables_by_arg.items()
        ]
        return start_query(*streams, **options)

    return handler


def _stream_error_blocks(lines: DataFrame, text: str, **options) -> StreamingQuery:
    return error_blocks.start(lines, rule=BlockRule(text), **options)


def _list_queries() -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    return _save_if_requested(discover_queries()[name](spark, data_dir), output)


def _save_if_requested(df: DataFrame, output: str | None) -> DataFrame:
    return save_table(df, f"{output}/result") if output else df


def _run_search(
    spark: SparkSession, text: str, tree: str, output: str | None, **markers: str
) -> None:
    listing = logs.search_logs(spark, text, tree, output, **markers)
    total_matches = 0
    rows = listing.orderBy(*LINE_ORDER).toLocalIterator()
    for (path, match_count), file_rows in groupby(
        rows, lambda row: (row.path, row.file_matches)
    ):
        print(f"{path}: {match_count} matching")
        total_matches += match_count
        for row in file_rows:
            print(f"{row.line_no:>8}{':' if row.kind == MATCH else ' '} {row.line}")
    print(f"{total_matches} matching in all files")
