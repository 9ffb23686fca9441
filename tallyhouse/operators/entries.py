"""Parse numbered log lines, `(path, line_no, line)`, into typed entries.

An entry line starts with a valid timestamp, a level and a component in brackets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    flatten,
    lead,
    left,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from tallyhouse.functions.log_fields import (
    entry_head,
    head_component,
    head_level,
    head_time,
    named_order,
)
from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.text import count_occurrences
from tallyhouse.plans.ordering import SLICE_SPAN
from tallyhouse.plans.projection import with_computed_columns

ERROR = "ERROR"


def with_entry_fields(lines: DataFrame) -> DataFrame:
    """Add `logged_at`, `level`, `component` and `message`.

    For non-entry lines, the first three are null and `message` is the whole line.
    """
    return _split_head(_with_head_metadata(lines))


def entry_lines(lines: DataFrame) -> DataFrame:
    """Return the entry lines with their parsed fields."""
    return with_entry_fields(lines).dropna(subset="logged_at")


def error_lines(lines: DataFrame) -> DataFrame:
    """Return ERROR-level entry lines. A cheap prefilter in the scan avoids parsing most lines."""
    candidates = lines.filter(col("line").contains(f" {ERROR} ["))
    return entry_lines(candidates).filter(col("level") == ERROR)


def order_errors(lines: DataFrame) -> DataFrame:
    """Return the `error_lines` that reference an order, with the extracted `order_id`."""
    errors = with_computed_columns(
        error_lines(lines), order_id=named_order(col("line"))
    )
    return errors.dropna(subset="order_id")


def assemble_entries(lines: DataFrame, slice_lines: int = SLICE_SPAN) -> DataFrame:
    """Return one row per entry, with its continuation lines as `detail`.

    Lines before a file's first entry form an extra row with a null timestamp. Lines are shuffled
    once, by file and slice. Most entries are a single line and need no further work. The rest are
    merged within their slice, and then fragments at slice boundaries are merged across slices.
    """
    slice_window = Window.partitionBy("path", "slice").orderBy("line_no")
    is_entry = col("logged_at").isNotNull()
    is_complete = is_entry & col("ends_entry")
    sliced_lines = (
        _with_head_metadata(lines)
        .withColumn("slice", floor_div(col("line_no"), slice_lines))
        # Repartition explicitly so that both branches below reuse the same shuffle.
        .repartition("path", "slice")
        .withColumn(
            "entry_no", F.max(when(is_entry, col("line_no"))).over(slice_window)
        )
        .withColumn("ends_entry", lead(is_entry, default=False).over(slice_window))
        .withColumn("detail", lit(None).cast("string"))
    )
    # Complete entries stay partitioned by slice, so the file-level window partition gets at most
    # two fragments per slice.
    boundary_window = Window.partitionBy(
        "path", when(is_complete, col("slice"))
    ).orderBy("line_no")
    fragments = _merge_entry_lines(sliced_lines.filter(~is_complete), "slice")
    merged = _merge_entry_lines(
        fragments.withColumn("entry_no", F.max("entry_no").over(boundary_window))
    )

    entries = sliced_lines.filter(is_complete).drop("slice").unionByName(merged)
    extra_lines = zeroifnull(count_occurrences(col("detail"), lit("\n")) + 1)
    return _split_head(entries).select(
        "path",
        "line_no",
        "logged_at",
        "level",
        "component",
        "message",
        extra_lines.alias("extra_lines"),
        "detail",
    )


def _with_head_metadata(lines: DataFrame) -> DataFrame:
    """Add `logged_at` and `head_length` so that later steps do not re-evaluate the regex."""
    head = col("head")
    with_head = with_computed_columns(lines, head=entry_head(col("line")))
    with_timestamp = with_computed_columns(with_head, logged_at=head_time(head))
    head_length = when(col("logged_at").isNotNull(), octet_length(head))
    return with_timestamp.withColumn("head_length", head_length).drop("head")


def _split_head(lines: DataFrame) -> DataFrame:
    line = col("line")
    head_length = col("head_length")
    head = left(line, head_length)
    return lines.withColumns(
        {
            "level": head_level(head),
            "component": head_component(head),
            "message": substr(line, zeroifnull(head_length) + 1),
        }
    ).drop("head_length")


def _merge_entry_lines(fragments: DataFrame, *keys: str) -> DataFrame:
    """Merge an entry's fragments, keeping the first `line` and putting the rest in `detail`."""
    text = array("line", "detail").alias("text")
    texts = sort_array(collect_list(struct("line_no", text)))
    merged = fragments.groupBy("path", "entry_no", *keys).agg(
        F.min("line_no").alias("line_no"),
        *(
            F.max(name).alias(name)
            for name in ("logged_at", "head_length", "ends_entry")
        ),
        array_compact(flatten(texts.text)).alias("texts"),
    )
    count = size("texts")
    detail = when(count > 1, array_join(F.slice("texts", 2, count), "\n"))
    return merged.withColumns({"line": col("texts")[0], "detail": detail}).drop("texts")
