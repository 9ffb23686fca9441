"""Read a directory tree of log files as numbered lines.

Spark's file sources skip names that start with `.` or `_`, but a search must include them. Tasks
therefore list the tree and fetch byte ranges through Arrow's file systems, and Spark splits the
bytes into lines. Lines are never shuffled: each range's first line number is derived from the line
feed counts of the file's earlier ranges.
"""

import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    split,
    zeroifnull,
)

from tallyhouse.filesystem import Folder
from tallyhouse.plans.lineage import checkpoint

RANGE_BYTES = 8 << 20
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, in bytes that could be read in the same time.
OPEN_COST_BYTES = 256 << 10
FOLDERS_PER_TASK = 10_000

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_AHEAD_BYTES = 64 << 10

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_log_tree(
    spark: SparkSession,
    root: str,
    range_bytes: int = RANGE_BYTES,
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """Read every file under `root` as `(path, line_no, line)`.

    Lines end at LF only, and a trailing LF does not add a line. `path` is relative to `root`.
    Invalid UTF-8 bytes become U+FFFD. Data appended to a file after the listing is ignored, so a
    retried task sees the same lines.
    """
    return read_log_files(
        list_log_tree(spark, root, folders_per_task), root, range_bytes
    )


def read_log_files(
    listing: DataFrame, root: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the files that `list_log_tree` found under `root`, as described in `read_log_tree`."""
    spark = listing.sparkSession
    files = listing.filter(col("size") > 0)
    tree = _open_tree(spark, root)
    cost_bytes, max_file_size = files.agg(
        zeroifnull(F.sum(col("size") + OPEN_COST_BYTES)), zeroifnull(F.max("size"))
    ).first()
    num_tasks = max(spark.sparkContext.defaultParallelism, cost_bytes // TASK_BYTES)

    start_offsets = sequence(
        lit(0).cast("long"), col("size") - 1, lit(range_bytes).cast("long")
    )
    ranges = files.withColumn("start", explode(start_offsets)).withColumn(
        "end", least(col("start") + range_bytes, "size")
    )
    if max_file_size > range_bytes:
        ranges = _with_first_line_number(ranges, tree, num_tasks)
    else:
        ranges = ranges.withColumn("first_line", lit(1))

    chunks = ranges.repartition(num_tasks, "path", "start").mapInArrow(
        tree.read_lines, "path string, first_line bigint, text binary"
    )
    lines = split(make_valid_utf8(col("text").cast("string")), "\n")
    return chunks.select(
        "path", "first_line", posexplode(lines).alias("place", "line")
    ).select("path", (col("first_line") + col("place")).alias("line_no"), "line")


def list_log_tree(
    spark: SparkSession, root: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """List the `path` and `size` of each file under `root`.

    Each task walks a limited number of folders and returns the rest, which are redistributed to
    new tasks. A small tree takes one pass, and no single task has to list a huge subtree.
    """
    tree = _open_tree(spark, root)
    size = col("size")
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    files = None
    while True:
        entries = checkpoint(
            folders.mapInArrow(
                lambda batches: tree.walk(batches, folders_per_task),
                "path string, size bigint",
            )
        )
        files = entries if files is None else files.unionByName(entries)
        folders = entries.filter(size.isNull())
        if folders.isEmpty():
            return files
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "path")


def _open_tree(spark: SparkSession, root: str) -> "_Tree":
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"{root} is not a folder")
    return _Tree(
        _ARROW_SCHEMES.get(folder.scheme, folder.scheme), folder.authority, folder.path
    )


def _with_first_line_number(
    ranges: DataFrame, tree: "_Tree", num_tasks: int
) -> DataFrame:
    """Add each range's first line number. Only files with multiple ranges are scanned."""
    line_feed_counts = (
        ranges.filter(col("end") < col("size"))
        .repartition(num_tasks, "path", "start")
        .mapInArrow(tree.count_line_feeds, "path string, end bigint, line_feeds bigint")
    )
    completed_lines = F.sum("line_feeds").over(
        Window.partitionBy("path").orderBy("end")
    )
    # Add 2 because the line after the completed ones is read in full by an earlier range.
    first_lines = line_feed_counts.select("path", "end", completed_lines + 2).toDF(
        "path", "start", "first_line"
    )
    return checkpoint(
        ranges.join(first_lines, ["path", "start"], "left").fillna({"first_line": 1})
    )


@dataclass(frozen=True)
class _Tree:
    """Executor-side file access. Each public method is a `mapInArrow` function."""

    scheme: str
    authority: str
    path: str

    def walk(
        self, batches: Iterator[pa.RecordBatch], max_folders: int
    ) -> Iterator[pa.RecordBatch]:
        """List the files in up to `max_folders` folders; unvisited folders get a null size."""
        filesystem, root = self._connect()
        pending = [row["path"] for row in _iter_rows(batches)]
        for _ in range(max_folders):
            if not pending:
                break
            folder = pending.pop()
            entries = filesystem.get_file_info(fs.FileSelector(root + folder))
            pending += [
                f"{folder}{entry.base_name}/"
                for entry in entries
                if self._is_subfolder(entry)
            ]
            sizes = {
                folder + entry.base_name: entry.size
                for entry in entries
                if entry.is_file
            }
            if sizes:
                yield pa.record_batch(
                    {"path": list(sizes), "size": list(sizes.values())}
                )
        if pending:
            yield pa.record_batch(
                {"path": pending, "size": pa.nulls(len(pending), pa.int64())}
            )

    def count_line_feeds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = self._connect()
        for row in _iter_rows(batches):
            with filesystem.open_input_file(root + row["path"]) as file:
                count = file.read_at(row["end"] - row["start"], row["start"]).count(
                    b"\n"
                )
            yield _single_row_batch(path=row["path"], end=row["end"], line_feeds=count)

    def read_lines(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = self._connect()
        for row in _iter_rows(batches):
            with filesystem.open_input_file(root + row["path"]) as file:
                text = _read_complete_lines(file, row["start"], row["end"], row["size"])
            if text:
                lines = text.removesuffix(b"\n")
                yield _single_row_batch(
                    path=row["path"], first_line=row["first_line"], text=lines
                )

    def _connect(self) -> tuple[fs.FileSystem, str]:
        filesystem, root = fs.FileSystem.from_uri(
            f"{self.scheme}://{self.authority}{quote(self.path)}"
        )
        return filesystem, root.rstrip("/") + "/"

    def _is_subfolder(self, entry: fs.FileInfo) -> bool:
        """Return whether `entry` is a directory. Symlinks are excluded as they can form cycles."""
        is_symlink = self.scheme == "file" and os.path.islink(entry.path)
        return entry.type == fs.FileType.Directory and not is_symlink


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _single_row_batch(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _read_complete_lines(
    file: pa.NativeFile, start: int, end: int, file_size: int
) -> bytes:
    """Read the full line after each line feed in the range, plus the first line if `start` is 0."""
    text = file.read_at(end - start, start)
    if start > 0:
        _, line_feed, text = text.partition(b"\n")
        if not line_feed:
            return b""
    chunks = [text]
    for offset in range(end, file_size, _READ_AHEAD_BYTES):
        buffer = file.read_at(min(_READ_AHEAD_BYTES, file_size - offset), offset)
        remainder, line_feed, _ = buffer.partition(b"\n")
        chunks += [remainder, line_feed]
        if line_feed:
            break
    return b"".join(chunks)
