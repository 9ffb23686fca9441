"""Literal, case-sensitive search over log lines with the schema `(path, line_no, line)`."""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import count_occurrences, highlight
from tallyhouse.operators.blocks import (
    BlockRule,
    find_blocks,
    in_body,
    mark_lines,
    with_block,
)
from tallyhouse.plans.joins import broadcast_if_small, join_lookup
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import (
    SLICE_SPAN,
    last_before,
    slice_by_number,
    sum_before,
    with_running,
)

MATCH = "match"
CONTEXT = "context"
TERMS_PER_SCAN = 128


def filter_matching_lines(lines: DataFrame, text: str) -> DataFrame:
    """Return the lines that contain `text`, unchanged."""
    if not text:
        raise ValueError("the search text must not be empty")
    return lines.filter(col("line").contains(text))


def search_lines(
    lines: DataFrame, text: str, before: str = "[", after: str = "]"
) -> DataFrame:
    """Return lines containing `text`, with matches highlighted and counted in `occurrences`."""
    line = col("line")
    return filter_matching_lines(lines, text).select(
        "path",
        "line_no",
        highlight(line, text, before, after).alias("line"),
        count_occurrences(line, lit(text)).alias("occurrences"),
    )


def find_error_headers(lines: DataFrame, rule: BlockRule) -> DataFrame:
    """Return lines that qualify as error block headers, including those already inside a block."""
    return lines.filter(rule.is_header(col("line")))


def search_with_context(
    lines: DataFrame, rule: BlockRule, before: str = "[", after: str = "]"
) -> DataFrame:
    """Return matching lines and all block body lines, with the search text highlighted.

    `kind` is `match` for matches outside block bodies and `context` for body lines.
    """
    line = col("line")
    annotated = with_block(lines, find_blocks(mark_lines(lines, rule), rule))
    return annotated.filter(in_body() | line.contains(rule.text)).select(
        "path",
        "line_no",
        _kind_column(~in_body()),
        highlight(line, rule.text, before, after).alias("line"),
    )


def count_matches_per_file(lines: DataFrame, rule: BlockRule) -> DataFrame:
    """Count matching lines per file, omitting files with none.

    `matches` excludes lines in block bodies, while `plain_hits` includes them.
    """
    blocks = find_blocks(mark_lines(lines, rule), rule)
    matches = with_block(filter_matching_lines(lines, rule.text), blocks)
    return matches.groupBy("path").agg(
        count_if(~in_body()).alias("matches"), count("*").alias("plain_hits")
    )


def sum_file_counts(file_counts: DataFrame) -> DataFrame:
    """Sum each count in `file_counts` into a single row, returning zeros if there are no files."""
    counts = file_counts.drop("path")
    return counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns)
    )


def find_nearby_lines(
    lines: DataFrame, text: str, distance: int = 3, slice_lines: int = SLICE_SPAN
) -> DataFrame:
    """Return the lines within `distance` lines of a match, without duplicates.

    `excerpt_no` numbers each file's ranges of consecutive lines, starting at 1.
    """
    line_no = col("line_no")
    nearby_line_no = explode(sequence(line_no - distance, line_no + distance)).alias(
        "line_no"
    )
    matches = checkpoint(filter_matching_lines(lines, text).select("path", "line_no"))
    excerpt_keys = broadcast_if_small(matches.select("path", nearby_line_no))
    excerpt_lines = checkpoint(
        lines.join(excerpt_keys, ["path", "line_no"], "left_semi")
    )

    starts_excerpt = (~col("previous").eqNullSafe(line_no - 1)).cast("long")
    sliced = slice_by_number(excerpt_lines, "line_no", slice_lines)
    with_previous = with_running(sliced, ["path"], previous=last_before(line_no))
    with_excerpt_count = with_running(
        with_previous, ["path"], started=sum_before(starts_excerpt)
    )
    return with_excerpt_count.select(
        "path",
        "line_no",
        (col("started") + starts_excerpt).alias("excerpt_no"),
        _kind_column(col("line").contains(text)),
        "line",
    )


def rejected_terms(terms: DataFrame) -> DataFrame:
    """Return invalid saved search terms with the rejection `reason`: `null` or `empty`."""
    reason = when(col("term").isNull(), "null").when(col("term") == "", "empty")
    return terms.select("term_id", reason.alias("reason")).dropna(subset="reason")


def term_counts(
    lines: DataFrame, terms: DataFrame, terms_per_scan: int = TERMS_PER_SCAN
) -> DataFrame:
    """Compute `matches`, `occurrences` and `first_line` per file and saved `(term_id, term)`.

    A term with no matches yields one row with a null path. Terms are inlined as literals, so lines
    are never shuffled. They are fetched in batches of `terms_per_scan`, with one scan per batch.
    """
    valid_terms = terms.filter(col("term") != "")
    distinct_terms = (
        row.term for row in valid_terms.select("term").distinct().toLocalIterator()
    )
    counts = _count_terms(lines.limit(0), ())
    for index, batch in enumerate(batched(distinct_terms, terms_per_scan)):
        counts = (checkpoint(counts) if index else counts).unionByName(
            _count_terms(lines, batch)
        )
    joined = join_lookup(counts, valid_terms, ["term"], "right")
    return joined.select(
        "term_id",
        "path",
        zeroifnull("matches").alias("matches"),
        zeroifnull("occurrences").alias("occurrences"),
        "first_line",
    )


def _count_terms(lines: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    line = col("line")
    matched_terms = array(*(when(line.contains(term), term) for term in terms))
    return (
        lines.withColumn("term", explode(matched_terms.cast("array<string>")))
        .dropna(subset="term")
        .groupBy("term", "path")
        .agg(
            count("*").alias("matches"),
            F.sum(count_occurrences(line, col("term"))).alias("occurrences"),
            F.min("line_no").alias("first_line"),
        )
    )


def _kind_column(is_match: Column) -> Column:
    return when(is_match, MATCH).otherwise(CONTEXT).alias("kind")
