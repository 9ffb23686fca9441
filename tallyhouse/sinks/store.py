"""Versioned Parquet tables that a job updates incrementally.

Overwriting Parquet in place is not atomic, and a job's tables must be committed together. Each
batch therefore writes changed partitions to new folders, then commits a small JSON manifest that
maps every partition to its current folder. Readers see the last committed batch. Only one writer
at a time is supported.
"""

import copy
import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyhouse.filesystem import Folder
from tallyhouse.plans.joins import broadcast_if_small, fits_broadcast, join_lookup
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.projection import project
from tallyhouse.sinks.parts import KeyRanges, write_partitions

# Number of its own versions that a writer retains for in-flight readers.
KEPT_VERSIONS = 10
KEY_BYTES = 16


@dataclass(frozen=True)
class Table:
    """A table's name, schema and the SQL expression for its integer partition `key`.

    A partition is a key range with a bounded row count that never crosses a multiple of `span`.
    Changes mostly affect recent ids and timestamps, so a batch rewrites few partitions. A table
    without a key is always rewritten in full. When sizing partitions and write tasks, each row
    counts as `row_weight` narrow rows.
    """

    name: str
    schema: str
    key: str | None = None
    span: int | None = None
    row_weight: int = 1


class TableStore:
    """The tables under one root folder, as of the last committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root)
        names = self._folder.list("_versions")
        self._version = max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )
        self._state = {"tables": {}, "part_rows": {}, "notes": {}}
        if self._version:
            self._state = json.loads(
                self._folder.read_text(_version_file_path(self._version))
            )
        if "part_rows" not in self._state:
            raise ValueError(
                f"{root} holds tables in hash buckets; build them anew elsewhere"
            )
        self._created: set[str] = set()
        self._in_use: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    @property
    def notes(self) -> dict:
        """Small JSON metadata values that are committed together with the tables."""
        return self._state["notes"]

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return table.name in self._state["tables"]

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        folders = self._state["tables"].get(table.name, {})
        selected = set(
            filter(folders.get, folders if partitions is None else map(str, partitions))
        )
        if not selected:
            return self._spark.createDataFrame([], table.schema).limit(0)
        paths = [
            self._folder.url(f"{folders[partition]}/part={partition}")
            for partition in sorted(selected)
        ]
        return self._spark.read.schema(table.schema).parquet(*paths)

    def parts_of(self, table: Table, df: DataFrame) -> list[int]:
        """Return the ids of the partitions that the rows of `df` belong to."""
        return list(self._ranges(table).counts(df))

    def outdated(self) -> list[str]:
        """List paths from earlier runs that none of the last `KEPT_VERSIONS` versions references.

        A run only cleans up its own files. These paths are safe to delete while no job is writing.
        """
        versions = {f"_versions/{name}" for name in self._folder.list("_versions")}
        recent = versions & {
            _version_file_path(self._version - age) for age in range(KEPT_VERSIONS)
        }
        referenced = recent.union(
            *(
                _get_referenced_folders(json.loads(self._folder.read_text(path)))
                for path in recent
            )
        )
        tables = self._state["tables"]
        data_folders = {
            f"{table}/{name}" for table in tables for name in self._folder.list(table)
        }
        return sorted(map(self._folder.url, (versions | data_folders) - referenced))

    @contextmanager
    def batch(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll back if it fails."""
        previous_state = copy.deepcopy(self._state)
        version_file = _version_file_path(self._version + 1)
        try:
            yield
            self._folder.publish_text(version_file, json.dumps(self._state))
        except BaseException:
            self._state = previous_state
            raise
        self._version += 1
        self._created.add(version_file)
        self._remove_own_outdated(version_file)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Within a `batch`, overwrite the table or the given partitions with `df`."""
        folder = f"{table.name}/{self._version + 1}-{uuid.uuid4().hex}"
        self._created.add(folder)
        existing = (
            {} if partitions is None else self._state["tables"].get(table.name, {})
        )
        ranges = KeyRanges(table.key, table.span, map(int, existing))
        target_sizes = self._state["part_rows"]
        df = project(df, table.schema)
        url = self._folder.url(folder)
        lower_bounds, target_sizes[table.name] = write_partitions(
            df,
            url,
            ranges,
            target_sizes.get(table.name, 0),
            partitions,
            table.row_weight,
        )

        names = self._folder.list(folder)
        written = {
            name.removeprefix("part="): folder
            for name in names
            if name.startswith("part=")
        }
        replaced = set(map(str, partitions or ()))
        unchanged = {
            partition: path
            for partition, path in existing.items()
            if partition not in replaced
        }
        # An empty partition has no folder, but its lower bound still ends the previous partition.
        self._state["tables"][table.name] = (
            dict.fromkeys(map(str, lower_bounds)) | unchanged | written
        )

    def swap(
        self,
        table: Table,
        delete_keys: DataFrame,
        new_rows: DataFrame,
        on: Sequence[str],
    ) -> None:
        """Within a `batch`, delete rows whose `on` columns match `delete_keys` and add `new_rows`.

        The table's key must be derivable from these columns. Only affected partitions are
        rewritten.
        """
        delete_keys = checkpoint(delete_keys.select(*on).distinct())
        new_rows = project(new_rows, table.schema)
        partitions = self.parts_of(table, delete_keys.union(new_rows.select(*on)))
        retained = join_lookup(
            self.read(table, partitions),
            broadcast_if_small(delete_keys),
            on,
            "left_anti",
        )
        self.replace(table, retained.unionByName(new_rows), partitions)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        on_change: Callable[[DataFrame, DataFrame], None] = lambda before, after: None,
    ) -> None:
        """Within a `batch`, upsert `df` into the table on `key`, a numeric or timestamp column.

        `combine` reduces existing or incoming rows in the table's schema to the merged rows for
        each key. Columns missing from `df` are null. Only partitions containing the incoming keys
        are read and rewritten. `on_change` runs concurrently with the write and receives the rows
        for these keys before and after the merge, so it can update other tables.
        """
        incoming = combine(project(df, table.schema, missing_as_null=True))
        if not self.exists(table):
            empty_df = self.read(table)
            self.replace(table, incoming)
            on_change(empty_df, self.read(table))
            return

        incoming = checkpoint(incoming)
        partition_counts = self._ranges(table).counts(incoming)
        can_broadcast = fits_broadcast(
            self._spark, KEY_BYTES * sum(partition_counts.values())
        )
        keys = (
            broadcast(incoming.select(key))
            if can_broadcast
            else incoming.select(key).distinct()
        )
        existing = self.read(table, partition_counts)
        before = join_lookup(existing, keys, [key], "left_semi")
        after = checkpoint(combine(before.unionByName(incoming)))
        merged = join_lookup(existing, keys, [key], "left_anti").unionByName(after)
        run_concurrently(
            self._spark,
            lambda: self.replace(table, merged, partition_counts),
            lambda: on_change(before, after),
        )

    def _ranges(self, table: Table) -> KeyRanges:
        return KeyRanges(
            table.key, table.span, map(int, self._state["tables"].get(table.name, {}))
        )

    def _remove_own_outdated(self, version_file: str) -> None:
        """Delete this instance's files that no recent version references, keeping other runs'."""
        self._in_use.append({version_file, *_get_referenced_folders(self._state)})
        for name in self._created.difference(*self._in_use):
            self._folder.remove(name)
            self._created.remove(name)


def _version_file_path(version: int) -> str:
    return f"_versions/{version}.json"


def _get_referenced_folders(state: dict) -> set[str]:
    return {
        folder
        for partitions in state["tables"].values()
        for folder in partitions.values()
        if folder
    }
