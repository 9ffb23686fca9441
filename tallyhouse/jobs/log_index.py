"""An inverted index that maps each word in a tree of log files to the lines containing it.

A posting lists the lines containing a word within one block of a file, as `offsets` from a base
`line_no`, so the word and path are shuffled and stored only once per block.

Each run appends its postings in new partitions, ordered by word hash, without rewriting earlier
runs. The `files` table tracks the current run for each file. A lookup reads one partition per
word and run; `compact` merges the runs and drops stale postings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.records import LINE_ORDER
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.parallel import compute_num_partitions
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.sources.log_tree import list_log_tree, read_log_files

# Underscores and Unicode letters, marks and decimal digits.
WORD_PATTERN = r"[_\p{L}\p{M}\p{Nd}]+"
# The number of lines a tinyint offset can address. Bounds posting size regardless of file length.
BLOCK_LINES = 128
# Longer lines start their own block, to avoid skew from many long lines in one task.
LONG_LINE_BYTES = 4 << 10

_RUN_KEY_SPAN = 1 << 40
POSTINGS = Table(
    "postings",
    "word string, path string, line_no bigint, offsets array<tinyint>, run bigint",
    key=f"run * {_RUN_KEY_SPAN} + pmod(xxhash64(word), {_RUN_KEY_SPAN})",
    span=_RUN_KEY_SPAN,
    # The offsets of a full block take up to twice the memory of the other columns.
    row_weight=3,
)
FILES = Table("files", "path string, run bigint", key="xxhash64(path)")


def index_logs(spark: SparkSession, tree: str, root: str) -> None:
    """Add every file under `tree` to the index under `root`, keyed by its path relative to `tree`.

    Reindexing a file replaces its earlier entries, even if the file is now empty.
    """
    store = TableStore(spark, root)
    run_id = store.notes.get("runs", 0)
    files = list_log_tree(spark, tree)
    total_bytes = files.agg(zeroifnull(F.sum("size"))).first()[0]
    postings = _build_postings(read_log_files(files, tree), total_bytes)
    with store.batch():
        store.replace(
            POSTINGS, postings.withColumn("run", lit(run_id)), [run_id * _RUN_KEY_SPAN]
        )
        store.swap(FILES, files, files.withColumn("run", lit(run_id)), ["path"])
        store.notes["runs"] = run_id + 1


def find_lines(spark: SparkSession, root: str, words: Sequence[str]) -> DataFrame:
    """Return the sorted `path` and `line_no` of indexed lines containing all `words` (exact match)."""
    search_words = sorted({words} if isinstance(words, str) else set(words))
    if not search_words:
        raise ValueError("give at least one word")
    store = _open(spark, root)
    runs = spark.range(store.notes["runs"]).toDF("run")
    partitions = store.parts_of(
        POSTINGS, runs.withColumn("word", explode(lit(search_words)))
    )
    matching_lines = (
        _read_postings(store, partitions)
        .filter(col("word").isin(search_words))
        .withColumn("offset", explode("offsets"))
        .withColumn("line_no", col("line_no") + col("offset"))
        .groupBy(*LINE_ORDER, "run")
        .count()
        .filter(col("count") == len(search_words))
    )
    return (
        _filter_current_postings(store, matching_lines)
        .select(*LINE_ORDER)
        .orderBy(*LINE_ORDER)
    )


def word_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Return the line count, file count and first occurrence of each indexed `word`."""
    store = _open(spark, root)
    postings = _read_postings(store).withColumns(
        {"lines": size("offsets"), "line_no": col("line_no") + array_min("offsets")}
    )
    num_partitions = compute_num_partitions(
        spark, postings.agg(zeroifnull(F.sum("lines"))).first()[0]
    )
    # Aggregate before the join, so a large file contributes only one row per distinct word.
    per_file = (
        postings.repartition(num_partitions, "word", "path", "run")
        .groupBy("word", "path", "run")
        .agg(F.sum("lines").alias("lines"), F.min("line_no").alias("line_no"))
    )
    first_occurrence = F.min(struct("path", "line_no"))
    return (
        _filter_current_postings(store, per_file)
        .groupBy("word")
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("files"),
            first_occurrence.path.alias("first_path"),
            first_occurrence.line_no.alias("first_line"),
        )
    )


def compact(spark: SparkSession, root: str) -> None:
    """Compact the index into a single run, dropping stale postings."""
    store = _open(spark, root)
    live_data = {
        POSTINGS: _filter_current_postings(store, store.read(POSTINGS)),
        FILES: store.read(FILES),
    }
    with store.batch():
        for table, df in live_data.items():
            store.replace(table, df.withColumn("run", lit(0)))
        store.notes["runs"] = 1


def _build_postings(lines: DataFrame, total_bytes: int) -> DataFrame:
    """Build postings from numbered lines whose combined size is `total_bytes`.

    Lines are repartitioned by block before tokenization, so grouping their words needs no shuffle.
    """
    # A word and its delimiter can fit in two bytes, and grouping sorts each word up to twice.
    num_partitions = compute_num_partitions(lines.sparkSession, total_bytes)
    is_long = octet_length("line") > LONG_LINE_BYTES
    offset = when(is_long, 0).otherwise(col("line_no") % BLOCK_LINES).cast("tinyint")
    words = array_distinct(regexp_extract_all("line", lit(WORD_PATTERN), 0))
    return (
        lines.withColumns({"line_no": col("line_no") - offset, "offset": offset})
        .repartition(num_partitions, *LINE_ORDER)
        .withColumn("word", explode(words))
        .groupBy("word", *LINE_ORDER)
        .agg(collect_list("offset").alias("offsets"))
    )


def _read_postings(
    store: TableStore, partitions: Sequence[int] | None = None
) -> DataFrame:
    """Read stored postings, treating any written without `offsets` as a single line."""
    default_offsets = array(lit(0).cast("tinyint"))
    return store.read(POSTINGS, partitions).withColumn(
        "offsets", coalesce("offsets", default_offsets)
    )


def _open(spark: SparkSession, root: str) -> TableStore:
    store = TableStore(spark, root)
    if not store.exists(POSTINGS):
        raise FileNotFoundError(f"{root} holds no word index")
    return store


def _filter_current_postings(store: TableStore, postings: DataFrame) -> DataFrame:
    return join_lookup(postings, store.read(FILES), ["path", "run"], "left_semi")
