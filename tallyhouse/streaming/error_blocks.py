"""Detect error blocks in streaming logs, including blocks that span batches.

The only state needed per file is its open block, if any. That block's marked lines are stored and
prepended to the next batch, which then goes through the same chunked block detection as a full
table. A file that dominates a batch is therefore still distributed across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.blocks import (
    BlockRule,
    block_extents,
    find_blocks,
    mark_lines,
    with_block,
)
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.lineage import cached, checkpoint
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.streaming.runner import start_incremental_query

OPEN_LINES = Table(
    "open_lines", "path string, line_no bigint, is_header boolean, is_delimiter boolean"
)
OPEN_BLOCKS = Table(
    "open_blocks",
    "path string, start_line bigint, end_line bigint, body_lines bigint, closed boolean",
)
# Closed blocks are immutable. Small batches append to the last partition; no other is rewritten.
CLOSED_BLOCKS = Table(
    "closed_blocks", f"{OPEN_BLOCKS.schema}, batch bigint", key="batch"
)


def start(
    lines: DataFrame, root: str, rule: BlockRule, every: str | None = None
) -> StreamingQuery:
    """Start a query that stores blocks under `root`. Each file's lines must arrive in order."""
    reached_max_lines = col("last_line") >= col("start_line") + rule.max_lines
    is_closed = (col("delimiters") == rule.delimiters) | reached_max_lines

    def process_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        with cached(store.read(OPEN_LINES).unionByName(batch)) as marked_lines:
            block_lines = checkpoint(
                with_block(marked_lines, find_blocks(marked_lines, rule), "inner")
            )
            last_lines = marked_lines.groupBy("path").agg(
                F.max("line_no").alias("last_line")
            )
            extents = join_lookup(block_extents(block_lines), last_lines, ["path"])
            blocks = checkpoint(
                extents.withColumns({"closed": is_closed, "batch": lit(batch_id)})
            )
        open_lines = block_lines.join(
            blocks.filter(~is_closed), ["path", "start_line"], "left_semi"
        )
        run_concurrently(
            lines.sparkSession,
            lambda: store.merge(
                CLOSED_BLOCKS, blocks.filter(is_closed), "batch", lambda df: df
            ),
            lambda: store.replace(OPEN_BLOCKS, blocks.filter(~is_closed)),
            lambda: store.replace(OPEN_LINES, open_lines),
        )

    marked_stream = mark_lines(lines, rule).select(
        "path", "line_no", "is_header", "is_delimiter"
    )
    return start_incremental_query(marked_stream, root, process_batch, every)


def read(spark: SparkSession, root: str) -> DataFrame:
    """Read the blocks found so far. `closed` is false if later lines can still extend a block."""
    store = TableStore(spark, root)
    return store.read(CLOSED_BLOCKS).drop("batch").unionByName(store.read(OPEN_BLOCKS))
