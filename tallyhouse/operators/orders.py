"""Order counts by status and by period.

Orders must have `order_status` and an `order_date` of string, date or timestamp type. Reports are
built from pre-aggregated counts, `(period, status, n)`, so they process one row per period and
status regardless of order volume.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from tallyhouse.functions.dates import month_label, month_number, period_key
from tallyhouse.functions.text import pad_right
from tallyhouse.operators.records import deduplicate_orders
from tallyhouse.plans.joins import join_lookup, with_group_aggregates
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import with_position

# Text report layout: heading, status line, status column width and trailing separator.
HEADING_FORMAT = "Fecha %s, Total %s"
STATUS_FORMAT = "\t\t %s \t %s"
STATUS_WIDTH = 20
REPORT_SEPARATOR = "-" * 45


def filter_by_period(
    df: DataFrame, period: str, date_col: str = "order_date"
) -> DataFrame:
    """Keep rows whose `date_col`, cast to string, contains `period` (e.g. `2014-07`).

    An empty `period` keeps all rows.
    """
    return df.filter(col(date_col).cast("string").contains(period)) if period else df


def count_orders_by_period(orders: DataFrame, grain: str) -> DataFrame:
    """Count orders per day, month or year, returning `(period, total)`."""
    period = period_key(col("order_date"), grain).alias("period")
    return orders.groupBy(period).agg(count("*").alias("total"))


def period_status_keys(grain: str) -> list[Column]:
    """Return the `period` and `status` grouping keys for order counts."""
    period = period_key(col("order_date"), grain)
    return [period.alias("period"), col("order_status").alias("status")]


def count_orders_by_period_status(orders: DataFrame, grain: str) -> DataFrame:
    """Count orders per observed period and status, returning `(period, status, n)`."""
    return orders.groupBy(*period_status_keys(grain)).agg(count("*").alias("n"))


def roll_up_counts(counts: DataFrame, grain: str) -> DataFrame:
    """Roll up counts to the same or a coarser `grain`."""
    period = period_key(col("period"), grain).alias("period")
    return counts.groupBy(period, "status").agg(F.sum("n").alias("n"))


def with_period_totals(counts: DataFrame) -> DataFrame:
    """Add the period total to each row, returning `(period, total, status, n)`."""
    with_totals = with_group_aggregates(counts, "period", total=F.sum("n"))
    return with_totals.select("period", "total", "status", "n")


def with_status_rank(counts: DataFrame) -> DataFrame:
    """Add a 1-based `status_rank` within each period, by descending order count."""
    ordered = with_position(counts, "period", desc("n"), "status")
    return with_group_aggregates(ordered, "period", first=F.min("position")).select(
        *counts.columns, (col("position") - col("first") + 1).alias("status_rank")
    )


def sort_by_period_desc(periods: DataFrame) -> DataFrame:
    """Sort by period descending and add `position`. Expects one row per period."""
    return with_position(periods, desc("period"))


def status_ranking(counts: DataFrame) -> DataFrame:
    """Rank statuses by descending order count across all periods: `(status, n, position)`."""
    return with_position(
        counts.groupBy("status").agg(F.sum("n").alias("n")), desc("n"), "status"
    )


def daily_report(counts: DataFrame, month: str) -> DataFrame:
    """Return daily counts and totals for `month`, ordered by day descending and then by status."""
    daily_counts = filter_by_period(counts, month, "period")
    return with_position(with_period_totals(daily_counts), desc("period"), "status")


def status_reports(**counts: DataFrame) -> DataFrame:
    """Union the counts keyed by `grain`, add period totals and number the rows in a single sort.

    Within each grain, `position` orders rows by period and then order count, both descending.
    """
    grain_counts = (df.withColumn("grain", lit(grain)) for grain, df in counts.items())
    combined = reduce(DataFrame.unionByName, grain_counts)
    keys = ["grain", "period"]
    totals = combined.groupBy(*keys).agg(F.sum("n").alias("total"))
    reports = join_lookup(combined, totals, keys).select(*keys, "total", "status", "n")
    numbered = with_position(reports, "grain", desc("period"), desc("n"), "status")
    with_offsets = with_group_aggregates(
        numbered, "grain", before=F.min("position") - 1
    )
    return with_offsets.withColumn("position", col("position") - col("before")).drop(
        "before"
    )


def nest_statuses(counts: DataFrame) -> DataFrame:
    """Return each period's `total` and a `statuses` array of `(status, n)` by descending count."""
    sorted_counts = sort_array(
        collect_list(struct((-col("n")).alias("rank"), "status", "n"))
    )
    statuses = transform(sorted_counts, lambda entry: entry.dropFields("rank"))
    return counts.groupBy("period").agg(
        F.sum("n").alias("total"), statuses.alias("statuses")
    )


def format_report_blocks(counts: DataFrame) -> DataFrame:
    """Format each period as a text block, returning `(period, report)`."""

    def format_status_line(entry: Column) -> Column:
        return format_string(
            STATUS_FORMAT, pad_right(entry.status, STATUS_WIDTH), entry.n
        )

    heading = format_string(HEADING_FORMAT, "period", "total")
    block = concat_ws(
        "\n", heading, transform("statuses", format_status_line), lit(REPORT_SEPARATOR)
    )
    return nest_statuses(counts).select("period", block.alias("report"))


def compute_status_mix(records: DataFrame) -> DataFrame:
    """Compute each status's share of orders per UTC month and its month-over-month count change.

    A status that occurred in the previous month but not the current one is included with `n` = 0.
    """
    month, n = col("month"), col("n")
    counts = (
        deduplicate_orders(records.dropna(subset="order_date"))
        .groupBy(month_number(col("order_day")).alias("month"), "order_status")
        .agg(count("*").alias("n"))
    )
    current_and_next_month = array(
        struct(month, n, n.alias("n_change")),
        struct((month + 1).alias("month"), (n * 0).alias("n"), (-n).alias("n_change")),
    )
    monthly_changes = (
        counts.select("order_status", inline(current_and_next_month))
        .groupBy("month", "order_status")
        .agg(F.sum("n").alias("n"), F.sum("n_change").alias("n_change"))
    )
    return (
        with_group_aggregates(checkpoint(monthly_changes), "month", total=F.sum("n"))
        .filter(col("total") > 0)
        .select(
            month_label(month).alias("period"),
            "order_status",
            "n",
            "total",
            (n / col("total")).alias("share"),
            "n_change",
        )
    )
