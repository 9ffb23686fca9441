"""Reports of order counts by status, built from comma-delimited order exports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from tallyhouse.jobs.intake import set_aside
from tallyhouse.operators import orders
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sinks.files import write_csv, write_text
from tallyhouse.sources.exports import (
    ORDERS_LAYOUT,
    select_valid_rows,
    parse_export,
    preaggregate_export,
)
from tallyhouse.sources.text_files import read_text


def report_orders(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    strict: bool = False,
    month: str = "",
) -> DataFrame:
    """Write the `monthly` and `yearly` reports of order counts by status as text.

    `month` filters the monthly report to periods containing that substring. Returns the rows of
    both reports, distinguished by `grain`. Yearly counts are rolled up from the monthly counts, so
    the orders are aggregated only once.
    """
    partial_counts = compute_partial_counts(spark, input_folder, "month")
    counts = _build_report_from_counts(
        partial_counts, "month", checkpoint, output_folder, strict
    )
    monthly = orders.filter_by_period(counts, month, "period")
    yearly = orders.roll_up_counts(counts, "year")
    reports, *_ = run_concurrently(
        spark,
        partial(orders.status_reports, month=monthly, year=yearly),
        partial(print_report, monthly, f"{output_folder}/monthly"),
        partial(print_report, yearly, f"{output_folder}/yearly"),
    )
    return reports


def print_report(counts: DataFrame, path: str) -> None:
    """Write each period's total followed by its status counts as text, latest period first."""
    write_text(
        orders.format_report_blocks(counts).orderBy(desc("period")).select("report"),
        path,
    )


def count_statuses(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Write order counts by status, in descending order, as CSV to `statuses` and return them."""
    partial_counts = compute_partial_counts(spark, input_folder, "year")
    counts = _build_report_from_counts(
        partial_counts, "year", orders.status_ranking, output_folder, strict
    )
    write_csv(counts.drop("position"), f"{output_folder}/statuses")
    return counts


def report_days(
    spark: SparkSession,
    input_folder: str,
    month: str,
    output_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Write one month's order counts by date and status as CSV to `daily` and return them.

    `month` is a substring to match in the date field, such as `2014-07`.
    """
    partial_counts = compute_partial_counts(spark, input_folder, "day", month)
    build_report = partial(orders.daily_report, month=month)
    report = _build_report_from_counts(
        partial_counts, "day", build_report, output_folder, strict
    )
    write_csv(report.drop("position"), f"{output_folder}/daily")
    return report


def compute_partial_counts(
    spark: SparkSession, input_folder: str, grain: str, date_filter: str = ""
) -> DataFrame:
    """Return partial counts by period and status, plus invalid lines, in one scan of the files.

    Orders whose date does not contain `date_filter` get a null period and status, so they aggregate
    to one row per input split.
    """
    parsed = parse_export(read_text(spark, input_folder), ORDERS_LAYOUT)
    if date_filter:
        matches_filter = col("order_date").contains(date_filter)
        keys = ("order_date", "order_status")
        parsed = parsed.withColumns(
            {key: when(matches_filter, col(key)) for key in keys}
        )
    return preaggregate_export(parsed, input_folder, *orders.period_status_keys(grain))


def _build_report_from_counts(
    partial_counts: DataFrame,
    grain: str,
    build_report: Callable[[DataFrame], DataFrame],
    output_folder: str,
    strict: bool,
) -> DataFrame:
    """Apply `build_report` to the counts by period and status while quarantining invalid lines."""
    report, _ = run_concurrently(
        partial_counts.sparkSession,
        partial(
            build_report,
            orders.roll_up_counts(select_valid_rows(partial_counts), grain),
        ),
        partial(set_aside, partial_counts, output_folder, strict),
    )
    return report
