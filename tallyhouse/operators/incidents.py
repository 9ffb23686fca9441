"""Incident analysis from logs: error signatures, rates, bursts, retries and affected revenue."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    regexp_extract,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import floor_time
from tallyhouse.functions.log_fields import (
    RETRY_PATTERN,
    duration_ms,
    exception_name,
    frame_name,
    request_id,
)
from tallyhouse.functions.money import cents_to_double
from tallyhouse.operators.blocks import BlockRule, block_lines, in_body
from tallyhouse.operators.entries import ERROR, entry_lines, order_errors
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.revenue import build_sales
from tallyhouse.plans.joins import broadcast_if_small, join_lookup
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.percentiles import percentile_of_counts
from tallyhouse.plans.projection import with_computed_columns


def error_signatures(lines: DataFrame, rule: BlockRule) -> DataFrame:
    """Count error blocks and their files by exception and top frame, with the first example."""
    line = col("line")
    frame = when(in_body(), frame_name(line))
    block_signatures = (
        block_lines(lines, rule)
        .groupBy("path", "start_line")
        .agg(
            F.max(when(~in_body(), exception_name(line))).alias("exception_name"),
            min_by(frame, when(frame.isNotNull(), col("line_no"))).alias("top_frame"),
        )
    )
    return (
        block_signatures.groupBy("exception_name", "top_frame", "path")
        .agg(count("*").alias("blocks"), F.min("start_line").alias("start_line"))
        .groupBy("exception_name", "top_frame")
        .agg(
            F.sum("blocks").alias("blocks"),
            count("*").alias("files"),
            F.min("path").alias("example_path"),
            min_by("start_line", "path").alias("example_line"),
        )
    )


def hourly_error_rates(lines: DataFrame) -> DataFrame:
    """Compute entry and error counts, error rate and exact p95 duration per hour and component."""
    keys = ["hour_start", "component"]
    counts = checkpoint(
        entry_lines(lines)
        .groupBy(
            floor_time(col("logged_at"), timedelta(hours=1)).alias("hour_start"),
            "component",
            duration_ms(col("line")).alias("duration"),
        )
        .agg(count("*").alias("n"), count_if(col("level") == ERROR).alias("errors"))
    )
    p95_durations = percentile_of_counts(
        counts.dropna(subset="duration"), keys, "duration", 95
    )
    return (
        counts.groupBy(*keys)
        .agg(F.sum("n").alias("entries"), F.sum("errors").alias("errors"))
        .withColumn("error_rate", col("errors") / col("entries"))
        .join(
            p95_durations.select(*keys, col("duration").alias("p95_ms")), keys, "left"
        )
    )


def affected_revenue(
    lines: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate order-related errors, affected orders and their revenue per day and component."""
    error_counts = checkpoint(
        order_errors(lines)
        .groupBy(
            col("logged_at").cast("date").alias("log_day"), "component", "order_id"
        )
        .agg(count("*").alias("errors"))
    )
    order_ids = broadcast_if_small(error_counts.select("order_id").distinct())
    item_key = "order_item_order_id"
    sales = build_sales(
        join_lookup(orders, order_ids, ["order_id"], "left_semi"),
        join_lookup(items, order_ids.toDF(item_key), [item_key], "left_semi"),
        "left",
    )
    return (
        error_counts.join(sales, "order_id", "left")
        .groupBy("log_day", "component")
        .agg(
            F.sum("errors").alias("errors"),
            count("*").alias("total_orders"),
            count_if(col("cents").isNull()).alias("unknown_orders"),
            cents_to_double(F.sum(zeroifnull("cents"))).alias("total_amount"),
        )
    )


def request_summaries(lines: DataFrame) -> DataFrame:
    """Summarize each request across files: time range, entry and error counts and max duration."""
    logged_at = col("logged_at")
    return (
        with_computed_columns(entry_lines(lines), request_id=request_id(col("line")))
        .dropna(subset="request_id")
        .groupBy("request_id")
        .agg(
            F.min(logged_at).alias("first_at"),
            F.max(logged_at).alias("last_at"),
            count("*").alias("entries"),
            count_if(col("level") == ERROR).alias("errors"),
            count_distinct("path").alias("files"),
            F.max(duration_ms(col("line"))).alias("slowest_ms"),
        )
    )


def retry_chains(lines: DataFrame) -> DataFrame:
    """Label each request in a retry chain with the chain's smallest ID and number of `attempts`."""
    edges = lines.filter(col("line").contains(" retry_of=")).select(
        regexp_extract("line", RETRY_PATTERN, 1).alias("a"),
        regexp_extract("line", RETRY_PATTERN, 2).alias("b"),
    )
    return connected_components(edges).toDF("request_id", "chain_id", "attempts")


def error_spans(errors: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate errors into `(component, first_at, last_at, errors)` per time bucket of size `gap`.

    Errors in a bucket are never more than `gap` apart, so it is safe to pre-aggregate them for
    `merge_spans`.
    """
    logged_at = col("logged_at")
    buckets = errors.groupBy("component", floor_time(logged_at, gap).alias("slot"))
    return buckets.agg(*_span_aggregates(logged_at, logged_at, lit(1))).drop("slot")


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each component's spans into bursts separated by more than `gap`."""
    component_window = Window.partitionBy("component").orderBy("first_at")
    max_prev_end = F.max("last_at").over(
        component_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", col("first_at") - max_prev_end > lit(gap))
        .withColumn("burst", count_if("after_pause").over(component_window))
        .groupBy("component", "burst")
        .agg(*_span_aggregates(col("first_at"), col("last_at"), col("errors")))
        .drop("burst")
    )


def _span_aggregates(
    first_at: Column, last_at: Column, error_count: Column
) -> list[Column]:
    return [
        F.min(first_at).alias("first_at"),
        F.max(last_at).alias("last_at"),
        F.sum(error_count).alias("errors"),
    ]
