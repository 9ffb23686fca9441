"""Read text files with Spark's built-in reader, adding a path and line number to each line.

Spark skips names that start with `.` or `_`. That is correct for marker files such as `_SUCCESS`,
but other hidden files would be silently dropped, so they raise an error that lists them.
`log_tree` reads every file.

A line number is the line's position in its split plus the line count of the file's earlier splits,
so a large file never has to be shuffled to one task. Spark may split a file differently each time
it plans a scan, so counting and numbering always share one scan.
"""

import logging
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from tallyhouse.filesystem import Folder
from tallyhouse.plans.joins import broadcast_if_small
from tallyhouse.plans.lineage import cached, checkpoint

# Marker and metadata files that Spark, Hadoop and file managers write alongside the data.
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.spark-staging-.*"
    r"|\..*\.crc|\.DS_Store"
)
_SPLIT_KEYS = ["_file", "_offset"]

logger = logging.getLogger(__name__)


class HiddenFileError(ValueError):
    """Raised when an input contains files that Spark's reader would skip."""


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read a file, or all files under a folder, as input for `numbered` or `preaggregate_lines`."""
    if hidden_files := find_hidden_files(spark, folder):
        raise HiddenFileError(
            f"cannot read hidden names in {folder}: {', '.join(hidden_files)}"
        )
    return _with_split_keys(spark.read.text(folder, recursiveFileLookup=True))


def find_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List folders and non-empty files at or under `path` that Spark skips, excluding markers."""
    folder = Folder(spark, path)
    if not folder.exists():
        name = posixpath.basename(folder.path)
        return [name] if name.startswith((".", "_")) else []
    hidden_files, parent_glob = [], ""
    while folder.glob(f"{parent_glob}*"):
        for entry in folder.glob(f"{parent_glob}[._]*"):
            name = posixpath.relpath(entry.getPath().toUri().getPath(), folder.path)
            if not MARKER_FILE_PATTERN.fullmatch(posixpath.basename(name)):
                hidden_files += [name] if entry.isDirectory() or entry.getLen() else []
        parent_glob += "[!._]*/"
    return sorted(hidden_files)


def get_file_paths(lines: DataFrame, folder: str) -> DataFrame:
    """Return the `path` of each file in a scan, as in `numbered`, including empty files."""
    files = lines.sparkSession.createDataFrame(
        pa.table({"_file": pa.array(lines.inputFiles(), pa.string())})
    )
    return files.select(_relative_path(lines.sparkSession, folder))


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files arriving under `folder`, with the same schema as `read_text`.

    Producers may hide a file until it is complete, so hidden files only log a warning at startup.
    """
    if hidden_files := find_hidden_files(spark, folder):
        logger.warning(
            "not read until renamed, in %s: %s", folder, ", ".join(hidden_files)
        )
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_split_keys(reader.text(folder, recursiveFileLookup=True))


@contextmanager
def numbered(lines: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Add `path`, relative to `folder`, and `line_no` to an unfiltered scan in its original order.

    For a single-file input, `path` is the file name. The rows stay cached until the context exits.
    """
    with cached(lines.withColumn("_row", monotonically_increasing_id())) as df:
        splits = checkpoint(_compute_split_offsets(df, count("*"), folder))
        yield _with_path_and_line_number(df, broadcast_if_small(splits))


def preaggregate_lines(
    lines: DataFrame, folder: str, keep_separate: Column, *keys: Column | str
) -> DataFrame:
    """Count lines as `n` per split and `keys`. Requires an unfiltered scan in its original order.

    Lines matching `keep_separate` remain individual rows with their `path` and `line_no`. One pass
    therefore yields both a report and a list of invalid lines, without caching the full input.
    """
    row_id = col("_row")
    partial_counts = checkpoint(
        lines.withColumn("_row", monotonically_increasing_id())
        .groupBy(*_SPLIT_KEYS, when(keep_separate, row_id).alias("_apart"), *keys)
        .agg(count("*").alias("n"), F.max(row_id).alias("_row"))
    )
    return _with_path_and_line_number(
        partial_counts.drop("_apart"),
        _compute_split_offsets(partial_counts, F.sum("n"), folder),
    )


def _with_split_keys(scan: DataFrame) -> DataFrame:
    return scan.selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _offset",
        "value AS line",
    )


def _compute_split_offsets(df: DataFrame, lines: Column, folder: str) -> DataFrame:
    """Compute each split's `path` and the `_shift` that converts its `_row` ids to line numbers.

    `lines` is the aggregate expression that counts a split's lines.
    """
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("_file").orderBy("_offset")
    )
    return (
        df.groupBy(*_SPLIT_KEYS)
        .agg(lines.alias("lines"), F.max("_row").alias("last_row"))
        .select(
            *_SPLIT_KEYS,
            _relative_path(df.sparkSession, folder),
            (cumulative_lines - col("last_row")).alias("_shift"),
        )
    )


def _with_path_and_line_number(df: DataFrame, splits: DataFrame) -> DataFrame:
    return df.join(splits, _SPLIT_KEYS, "left").select(
        "path",
        (col("_row") + col("_shift")).alias("line_no"),
        *df.drop(*_SPLIT_KEYS, "_row").columns,
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    source = Folder(spark, folder)
    root_pattern = re.escape(
        (source.path if source.exists() else posixpath.dirname(source.path)).rstrip("/")
    )
    decoded = url_decode(replace("_file", lit("+"), lit("%2B")))
    return regexp_replace(decoded, rf"\A[^/]*(//[^/]*)?({root_pattern}/)?", "").alias(
        "path"
    )
