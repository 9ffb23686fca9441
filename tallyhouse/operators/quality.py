"""Data quality and reconciliation checks for exports and logs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    try_multiply,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import epoch_ms_to_date
from tallyhouse.operators.records import (
    LINE_ORDER,
    deduplicate_with_counts,
    deduplicate_items,
    normalize_items,
    latest,
)
from tallyhouse.plans.joins import join_lookup, with_group_aggregates
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import last_before, slice_by_number, with_running
from tallyhouse.sources.exports import BAD_NUMBER, SHORT

SHOP_TIMEZONE = "America/New_York"
# Null marker used in text exports.
NULL_TEXT = "null"


def validate_export_files(parsed: DataFrame) -> DataFrame:
    """Summarize parse errors per export file and flag whether it would pass a strict load."""
    problem = col("problem")
    return parsed.groupBy("path").agg(
        count("*").alias("lines"),
        count_if(problem == SHORT).alias("short_lines"),
        count_if(problem == BAD_NUMBER).alias("bad_number_lines"),
        count_if(problem.isNull() & col("extra_fields")).alias("extra_field_lines"),
        F.min(when(problem.isNotNull(), col("line_no"))).alias("first_bad_line"),
        (count(problem) == 0).alias("loadable"),
    )


def reconcile_orders(
    exported: DataFrame, records: DataFrame, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return mismatches between the valid lines of a text export and the order records.

    The last export line for each id is used, and its date is local to `zone`. `verdict` is
    `text_only`, `records_only` or `differs`. For `differs`, three flags mark the mismatched fields.
    """
    text_orders = latest(exported, "order_id", LINE_ORDER).select(
        "order_id",
        _comparison_struct(substring_index("order_date", " ", 1)).alias("text"),
    )
    record_orders = deduplicate_with_counts(records, "order_id").select(
        "order_id",
        _comparison_struct(
            epoch_ms_to_date(col("order_date"), zone).cast("string")
        ).alias("record"),
    )
    text, record = col("text"), col("record")
    verdict = (
        when(record.isNull(), "text_only")
        .when(text.isNull(), "records_only")
        .otherwise("differs")
    )
    diff_flags = [
        when(verdict == "differs", ~text[name].eqNullSafe(record[name])).alias(
            f"{name}_differs"
        )
        for name in ("date", "customer", "status")
    ]
    mismatches = text_orders.join(record_orders, "order_id", "full").filter(
        ~text.eqNullSafe(record)
    )
    return mismatches.select("order_id", verdict.alias("verdict"), *diff_flags)


def find_integrity_violations(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Find orders and items that revenue reports would drop, double-count or misstate.

    Returns one row per `problem` and order or item `id`, with the id's row count in `copies`.
    Each check selects only the item columns it needs, so amounts are never shuffled. Duplicates
    have the same violations, so they are counted after valid rows have been filtered out.
    """
    is_duplicate = col("copies") > 1
    normalized = normalize_items(items)
    order_usage = _summarize_key_usage(orders, normalized, "order_id")
    product_usage = _summarize_key_usage(products, normalized, "product_id")
    has_no_items = ~col("has_items") | isnull("order_id")
    order_checks = {"repeated_order": is_duplicate, "no_items": has_no_items}

    is_incomplete = isnull("quantity") | isnull("cents") | isnull("unit_cents")
    subtotal_matches = col("cents").eqNullSafe(try_multiply("quantity", "unit_cents"))
    violations = [
        _build_violation_rows(
            order_usage.filter(col("copies") > 0), "order_id", order_checks
        ),
        _build_violation_rows(
            deduplicate_items(items), "item_id", {"repeated_item": is_duplicate}
        ),
        _select_invalid_items(
            _find_orphaned_items(normalized, order_usage, "order_id"), lit("no_order")
        ),
        _select_invalid_items(
            _find_orphaned_items(normalized, product_usage, "product_id"),
            lit("no_product"),
        ),
        _select_invalid_items(
            normalized,
            when(is_incomplete, "missing_amount").when(
                ~subtotal_matches, "wrong_subtotal"
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def lost_lines(lines: DataFrame) -> DataFrame:
    """Find gaps in each file's line numbers, as ranges from `first_lost` to `last_lost`.

    Lines missing from the end of a file leave no gap and cannot be detected.
    """
    line_no = col("line_no")
    sliced = slice_by_number(lines.select("path", line_no), "line_no")
    gap_start = zeroifnull("previous") + 1
    return (
        with_running(sliced, ["path"], previous=last_before(line_no))
        .filter(gap_start < line_no)
        .select(
            "path",
            gap_start.alias("first_lost"),
            (line_no - 1).alias("last_lost"),
            (line_no - gap_start).alias("lost_lines"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find duplicates among non-empty `(path, content)` files.

    `original` is the first file by path with the same content. Files are compared by SHA-256
    digest to avoid shuffling their content.
    """
    hashed = checkpoint(
        files.filter(col("content") != "").select(
            "path",
            octet_length("content").cast("long").alias("bytes"),
            sha2("content", 256).alias("digest"),
        )
    )
    matched = with_group_aggregates(hashed, "digest", original=F.min("path"))
    return matched.filter(col("path") != col("original")).select(
        "path", "original", "bytes"
    )


def _comparison_struct(date: Column) -> Column:
    return struct(
        coalesce(date, lit(NULL_TEXT)).alias("date"),
        col("order_customer_id").alias("customer"),
        coalesce("order_status", lit(NULL_TEXT)).alias("status"),
    )


def _summarize_key_usage(records: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """Return each `key` in either table with its `copies` in `records` and a `has_items` flag."""
    all_keys = records.select(key, lit(False).alias("by_item")).unionByName(
        items.select(key, lit(True).alias("by_item"))
    )
    return all_keys.groupBy(key).agg(
        count_if(~col("by_item")).alias("copies"), bool_or("by_item").alias("has_items")
    )


def _find_orphaned_items(items: DataFrame, usage: DataFrame, key: str) -> DataFrame:
    """Return items whose foreign `key` is null or has no parent record according to `usage`."""
    unmatched_keys = usage.filter(
        col("has_items") & (isnull(key) | (col("copies") == 0))
    )
    return _with_exists_flag(items, "unknown", key, unmatched_keys).filter(
        col("unknown")
    )


def _with_exists_flag(
    df: DataFrame, flag_col: str, key: str, lookup: DataFrame
) -> DataFrame:
    """Add `flag_col` to indicate whether `key` exists in `lookup`, whose keys must be unique.

    Each task holds only its partition of `lookup` in memory. `df` is the streamed side of the
    hash join, so its rows are not buffered even for hot keys.
    """
    existing_keys = lookup.select(key, lit(True).alias(flag_col)).hint("shuffle_hash")
    return join_lookup(df, existing_keys, [key], "left").fillna({flag_col: False})


def _select_invalid_items(items: DataFrame, problem: Column) -> DataFrame:
    """Return items with a non-null `problem`, each with its row count in `copies`."""
    labeled = items.select(problem.alias("problem"), col("item_id").alias("id"))
    copies = count("*").alias("copies")
    return labeled.dropna(subset="problem").groupBy("problem", "id").agg(copies)


def _build_violation_rows(
    df: DataFrame, key: str, checks: dict[str, Column]
) -> DataFrame:
    violations = array(*(when(condition, name) for name, condition in checks.items()))
    exploded = df.select(
        explode(violations).alias("problem"), col(key).alias("id"), "copies"
    )
    return exploded.dropna(subset="problem")
