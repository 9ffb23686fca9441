"""Error block detection in numbered log lines, `(path, line_no, line)`.

A header is a line that contains the search text and reports an exception. Its body runs through a
set number of delimiter lines, up to a maximum length. A header inside a body does not start a new
block, so whether a header starts one depends on all preceding blocks.

To avoid scanning a whole file in one task, files are split into chunks by line number. A chunk
depends on earlier chunks only through its carryover (the `overhang` column): the number of its
leading lines covered by their last block. Each chunk computes its outgoing carryover for every
possible incoming value. The result is almost always constant; the remaining chunks are resolved
by pointer doubling.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.plans.joins import broadcast_if_small
from tallyhouse.plans.lineage import checkpoint

CHUNK_LINES = 4096
# Bin size, in lines, used to turn the range join of lines and blocks into an equi-join.
CELL_LINES = 128

_RESOLVED_CONDITION = "array_min(outcomes) = array_max(outcomes)"


@dataclass(frozen=True)
class BlockRule:
    """Start and end conditions for an error block. If `text` is None, every error matches."""

    text: str | None = None
    # Defaults match the shop's stack traces: "error" followed by "exception" (case-insensitive),
    # then up to 200 lines, ending at the fourth line that contains 29 consecutive asterisks.
    header_words: tuple[str, str] = ("error", "exception")
    max_lines: int = 200
    delimiter: str = "*" * 29
    delimiters: int = 4

    def __post_init__(self):
        if self.text == "":
            raise ValueError("the search text must not be empty")
        if self.max_lines < 1 or self.delimiters < 1:
            raise ValueError("max_lines and delimiters must be at least 1")

    def is_header(self, line: Column) -> Column:
        """Check for the search text and, case-insensitively, both header words in order."""
        first, second = map(re.escape, self.header_words)
        # The optional group stops the search at the first word's first match, keeping it linear.
        in_order = regexp_extract(line, f"(?is){first}(.*{second})?", 1) != ""
        return line.contains(self.text) & in_order if self.text else in_order


def mark_lines(lines: DataFrame, rule: BlockRule) -> DataFrame:
    """Add `is_header` and `is_delimiter` flags so block detection no longer needs the text."""
    line = col("line")
    return lines.withColumns(
        {
            "is_header": rule.is_header(line),
            "is_delimiter": line.contains(rule.delimiter),
        }
    )


def find_blocks(
    marked: DataFrame, rule: BlockRule, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Return the blocks in marked lines as `(path, start_line, stop_line)` for `with_block`.

    The body starts after `start_line` and runs through `stop_line`, which may not exist in the
    file. Small results get a broadcast hint to avoid shuffling the lines.
    """
    chunk_size = max(chunk_lines, rule.max_lines)
    prev_chunk_end = col("chunk") * chunk_size - 1
    outcomes = _compute_carryover_outcomes(
        prev_chunk_end, prev_chunk_end + chunk_size, rule.max_lines
    )
    chunks = checkpoint(
        _find_candidate_spans(marked, rule, chunk_size).withColumn("outcomes", outcomes)
    )
    unresolved_count, block_bytes = chunks.selectExpr(
        f"count_if(NOT {_RESOLVED_CONDITION})",
        "zeroifnull(sum(size(spans) * (octet_length(path) + 32)))",
    ).first()

    carryover_chunks = chunks.dropna(subset="outcomes")
    carryovers = (
        _resolve_carryover(carryover_chunks) if unresolved_count else carryover_chunks
    ).selectExpr("path", "chunk + 1 AS chunk", "outcomes[0] AS overhang")
    blocks = chunks.join(carryovers, ["path", "chunk"], "left").select(
        "path", inline(_select_block_spans(prev_chunk_end + zeroifnull("overhang")))
    )
    max_cells_per_block = rule.max_lines // CELL_LINES + 2
    return broadcast_if_small(blocks, block_bytes * max_cells_per_block)


def with_block(lines: DataFrame, blocks: DataFrame, how: str = "left") -> DataFrame:
    """Add the `start_line` of the block that contains each line, as its header or in its body.

    With `how="inner"`, lines outside of blocks are dropped.
    """
    cells = sequence(
        *(floor_div(col(bound), CELL_LINES) for bound in ("start_line", "stop_line"))
    )
    block_cells = blocks.select(
        col("path").alias("_path"),
        explode(cells).alias("_cell"),
        "start_line",
        "stop_line",
    )
    join_condition = [
        col("path") == col("_path"),
        floor_div(col("line_no"), CELL_LINES) == col("_cell"),
        col("line_no").between(col("start_line"), col("stop_line")),
    ]
    return lines.join(block_cells, join_condition, how).select(
        *lines.columns, "start_line"
    )


def block_lines(lines: DataFrame, rule: BlockRule) -> DataFrame:
    """Return the marked header and body lines of all blocks, with each block's `start_line`."""
    marked = mark_lines(lines, rule)
    return with_block(marked, find_blocks(marked, rule), "inner")


def in_body() -> Column:
    """Check whether a line from `with_block` belongs to the body of a block."""
    return coalesce(col("line_no") > col("start_line"), lit(False))


def block_extents(lines_in_blocks: DataFrame) -> DataFrame:
    """Aggregate `block_lines` per block into `end_line`, `body_lines` and body `delimiters`."""
    return lines_in_blocks.groupBy("path", "start_line").agg(
        F.max("line_no").alias("end_line"),
        count_if(in_body()).alias("body_lines"),
        count_if(in_body() & col("is_delimiter")).alias("delimiters"),
    )


def _find_candidate_spans(
    marked: DataFrame, rule: BlockRule, chunk_size: int
) -> DataFrame:
    """Collect each chunk's `spans` in line order, assuming that every header starts a block."""
    line_no = col("line_no")
    chunk_id = floor_div(line_no, chunk_size)
    # A delimiter near the start of a chunk may end a block from the previous chunk.
    lookback_chunk_id = when(
        col("is_delimiter"), floor_div(line_no - rule.max_lines, chunk_size)
    )
    closing_line = expr(
        f"lead(if(is_delimiter, line_no, NULL), {rule.delimiters}) IGNORE NULLS"
    )
    chunk_window = Window.partitionBy("path", "chunk").orderBy("line_no")
    span = struct(line_no.alias("start_line"), "stop_line")
    return (
        marked.filter(col("is_delimiter") | col("is_header"))
        .withColumn(
            "chunk", explode(sequence(coalesce(lookback_chunk_id, chunk_id), chunk_id))
        )
        .withColumn(
            "stop_line",
            least(closing_line.over(chunk_window), line_no + rule.max_lines),
        )
        .filter(col("is_header") & (col("chunk") == chunk_id))
        .groupBy("path", "chunk")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _compute_carryover_outcomes(
    prev_chunk_end: Column, chunk_end: Column, max_lines: int
) -> Column:
    """Return a chunk's outgoing carryover for each incoming value, or null if it is always 0."""

    def compute_outgoing(incoming: Column) -> Column:
        last_covered_line = aggregate(
            "spans",
            prev_chunk_end + incoming,
            lambda stop, span: when(span.start_line > stop, span.stop_line).otherwise(
                stop
            ),
        )
        return greatest(last_covered_line - chunk_end, lit(0)).cast("int")

    may_carry_over = element_at("spans", -1).stop_line > chunk_end
    return when(
        may_carry_over, transform(sequence(lit(0), lit(max_lines)), compute_outgoing)
    )


def _resolve_carryover(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's `outcomes` to a single value by pointer doubling.

    `outcomes[i]` is a chunk's outgoing carryover if the chunk `distance` before it carries over
    `i`. Each iteration doubles the distance, so n consecutive unresolved chunks take log2(n)
    iterations. Missing chunks have a carryover of 0.
    """
    outcomes = col("outcomes")
    is_resolved = expr(_RESOLVED_CONDITION)
    composed = transform(coalesce("incoming", lit([0])), lambda i: outcomes[i])
    distance = 1
    while not chunks.filter(~is_resolved).isEmpty():
        predecessors = chunks.selectExpr(
            "path", f"chunk + {distance} AS chunk", "outcomes AS incoming"
        )
        chunks = checkpoint(
            chunks.join(predecessors, ["path", "chunk"], "left").select(
                "path",
                "chunk",
                when(is_resolved, outcomes).otherwise(composed).alias("outcomes"),
            )
        )
        distance *= 2
    return chunks


def _select_block_spans(last_covered_line: Column) -> Column:
    """Select the `spans` that start a block, given the last line covered by earlier blocks."""

    def append_if_disjoint(blocks: Column, span: Column) -> Column:
        stop = coalesce(try_element_at(blocks, lit(-1)).stop_line, last_covered_line)
        return when(span.start_line > stop, array_append(blocks, span)).otherwise(
            blocks
        )

    empty_blocks = array().cast("array<struct<start_line: bigint, stop_line: bigint>>")
    return aggregate("spans", empty_blocks, append_if_disjoint)
