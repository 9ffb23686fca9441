from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.records import latest
from tallyhouse.plans import parallel
from tallyhouse.plans.ordering import with_position
from tallyhouse.sinks import files, parts, store
from tallyhouse.sinks.store import Table, TableStore
from tallyhouse.sources.avro import read_avro
from tallyhouse.sources.csv_files import read_csv
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    get_parquet_codec,
    configured,
    list_data_files,
    frame,
    rows_of,
    read_output_text,
)

RANGE_PARTITIONED_TABLE = Table("numbers", "id bigint, name string", key="id", span=10)
GROWING_TABLE = Table("growing", RANGE_PARTITIONED_TABLE.schema, key="id")


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = Random(5)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "é",
        "\ufeff",
        "\0",
        "null",
        "'",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    rows = [(n, generate_text(), generate_text()) for n in range(3000)] + [
        (3000, None, "x" * 100_000)
    ]
    input_df = frame(spark, "id bigint, a string, b string", rows)
    files.write_csv(input_df, str(tmp_path))
    expected = [(n, a or None, b or None) for n, a, b in rows]
    assert rows_of(read_csv(spark, str(tmp_path), input_df.schema)) == expected


def test_csv_uses_standard_quoting_and_writes_nulls_as_empty(spark, tmp_path):
    df = frame(
        spark,
        "a string, b string, c string, d string",
        [('say "hi", \\', None, "", " x ")],
    )
    files.write_csv(df, str(tmp_path))
    assert read_output_text(tmp_path) == '"say ""hi"", \\",,, x \n'


@pytest.mark.parametrize("one_file", [False, True])
def test_written_reports_preserve_sort_order(spark, tmp_path, one_file):
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        report_df = with_position(spark.range(500).selectExpr("-id AS id"), "id")
        output_df = (
            files.to_single_sorted_partition(report_df) if one_file else report_df
        )
        files.write_csv(output_df.select("id"), str(tmp_path))
    assert read_output_text(tmp_path).split() == [str(n) for n in range(-499, 1)]
    assert len(list_data_files(tmp_path)) == (1 if one_file else 8)


def test_save_table_overwrites_parquet_with_requested_codec(spark, tmp_path):
    for row_count, codec in [(5, "gzip"), (3, "snappy")]:
        saved_df = files.save_table(
            spark.range(row_count).coalesce(1), str(tmp_path), codec
        )
        assert saved_df.count() == row_count
        assert [get_parquet_codec(file) for file in list_data_files(tmp_path)] == [
            codec.upper()
        ]


def test_avro_round_trips_schema_and_data(spark, tmp_path):
    input_df = frame(
        spark, "order_records", [(2**40, 0, None, "É "), (2**41, None, 1, "")]
    )
    files.write_avro(input_df, str(tmp_path))
    result_df = read_avro(spark, str(tmp_path))
    assert result_df.dtypes == input_df.dtypes and rows_of(result_df) == rows_of(
        input_df
    )


@pytest.fixture
def numbers(spark, tmp_path) -> TableStore:
    table_store = TableStore(spark, str(tmp_path))
    with table_store.batch():
        table_store.replace(
            RANGE_PARTITIONED_TABLE,
            frame(
                spark, RANGE_PARTITIONED_TABLE.schema, [(1, "a"), (2, "b"), (11, "c")]
            ),
        )
    return table_store


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, numbers):
    snapshot_df = numbers.read(RANGE_PARTITIONED_TABLE)
    files_before = set(list_data_files(tmp_path))
    changes = []
    with numbers.batch():
        numbers.merge(
            RANGE_PARTITIONED_TABLE,
            frame(
                spark, RANGE_PARTITIONED_TABLE.schema, [(2, "y"), (2, "z"), (3, None)]
            ),
            "id",
            lambda df: latest(df, "id", ["name"]),
            lambda *versions: changes.extend(map(rows_of, versions)),
        )
    stored_df = TableStore(spark, str(tmp_path)).read(RANGE_PARTITIONED_TABLE)
    assert rows_of(stored_df) == [(1, "a"), (2, "z"), (3, None), (11, "c")]
    assert changes == [[(2, "b")], [(2, "z"), (3, None)]]
    assert {
        file.parent.name for file in set(list_data_files(tmp_path)) - files_before
    } == {"part=0"}
    assert rows_of(snapshot_df) == [(1, "a"), (2, "b"), (11, "c")]


def test_replace_with_empty_input_clears_partition(spark, numbers):
    with numbers.batch():
        numbers.replace(
            RANGE_PARTITIONED_TABLE,
            frame(spark, RANGE_PARTITIONED_TABLE.schema, []),
            [0],
        )
    assert rows_of(numbers.read(RANGE_PARTITIONED_TABLE)) == [(11, "c")]


def test_failed_batch_is_rolled_back(spark, tmp_path, numbers):
    with pytest.raises(ValueError, match="outside the parts"), numbers.batch():
        numbers.notes["seen"] = True
        numbers.replace(
            RANGE_PARTITIONED_TABLE,
            frame(spark, RANGE_PARTITIONED_TABLE.schema, [(5, "x")]),
            [0],
        )
        numbers.replace(
            RANGE_PARTITIONED_TABLE,
            frame(spark, RANGE_PARTITIONED_TABLE.schema, [(25, "y")]),
            [10],
        )
    for table_store in (numbers, TableStore(spark, str(tmp_path))):
        assert (
            table_store.read(RANGE_PARTITIONED_TABLE).count() == 3
            and table_store.notes == {}
        )


def test_stale_writer_cannot_commit(spark, tmp_path, numbers):
    with TableStore(spark, str(tmp_path)).batch():
        pass
    with pytest.raises(FileExistsError), numbers.batch():
        pass


def test_writer_removes_only_its_own_expired_versions(
    spark, tmp_path, numbers, monkeypatch
):
    monkeypatch.setattr(store, "KEPT_VERSIONS", 2)
    second_writer = TableStore(spark, str(tmp_path))
    for name in "wxyz":
        with second_writer.batch():
            second_writer.replace(
                RANGE_PARTITIONED_TABLE,
                frame(spark, RANGE_PARTITIONED_TABLE.schema, [(1, name)]),
            )
    versions = sorted(
        version_dir.name.split("-")[0]
        for version_dir in (tmp_path / "numbers").iterdir()
    )
    assert versions == ["1", "4", "5"]
    assert rows_of(TableStore(spark, str(tmp_path)).read(RANGE_PARTITIONED_TABLE)) == [
        (1, "z")
    ]
    [manifest, version_dir] = second_writer.outdated()
    assert manifest.endswith("/_versions/1.json") and "/numbers/1-" in version_dir


def merge_and_count(table_store: TableStore, store_dir, df) -> int:
    """Merge `df` into `GROWING_TABLE` and return the number of rows written to new data files."""
    files_before = set(list_data_files(store_dir))
    with table_store.batch():
        table_store.merge(GROWING_TABLE, df, "id", lambda merged_df: merged_df)
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(list_data_files(store_dir)) - files_before
    )


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_single_row_merge_rewrites_one_partition_at_any_table_size(
    spark, tmp_path, size
):
    sparse_keys_df = spark.range(size).selectExpr("(id - 7) * 1000003 AS id")
    assert (
        merge_and_count(TableStore(spark, str(tmp_path)), tmp_path, sparse_keys_df)
        == size
    )
    table_store = TableStore(spark, str(tmp_path))
    assert (
        merge_and_count(table_store, tmp_path, spark.range(1, 2))
        < 2 * parts.MIN_PART_ROWS
    )
    assert table_store.read(GROWING_TABLE).distinct().count() == size + 1


def test_oversized_partition_is_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "MIN_PART_ROWS", 100)
    table_store = TableStore(spark, str(tmp_path))
    batches = [spark.range(start, start + 150) for start in range(0, 900, 150)]
    assert (
        max(merge_and_count(table_store, tmp_path, batch_df) for batch_df in batches)
        < 450
    )
    assert rows_of(table_store.read(GROWING_TABLE)) == [(n, None) for n in range(900)]


def test_hot_key_gets_multiple_writers_and_dedicated_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "MIN_PART_ROWS", 100)
    monkeypatch.setattr(parts, "MAX_PART_ROWS", 100)
    table_store = TableStore(spark, str(tmp_path))
    merge_and_count(
        table_store, tmp_path, spark.range(3000).selectExpr("id AS name", "5 AS id")
    )
    assert len(list_data_files(tmp_path)) > 1
    other_keys_df = frame(spark, "id bigint", [(4,), (6,), (None,), (parts.HIGHEST,)])
    assert merge_and_count(table_store, tmp_path, other_keys_df) == 4
    assert table_store.read(GROWING_TABLE).count() == 3004


@pytest.mark.parametrize("key", ["id", "5"])
def test_write_task_count_scales_with_row_count(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(parallel, "TASK_ROWS", 1000)
    row_count = 4000 * spark.sparkContext.defaultParallelism
    df = spark.range(row_count).selectExpr(f"{key} AS id")
    table_store = TableStore(spark, str(tmp_path))
    assert merge_and_count(table_store, tmp_path, df) == row_count
    rows_per_task = Counter()
    for file in list_data_files(tmp_path):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_per_task.values()) < 2000
    assert rows_of(table_store.read(GROWING_TABLE).select("id")) == rows_of(df)


@pytest.mark.parametrize(
    ("key", "module", "limit"),
    [("5", parallel, "TASK_ROWS"), ("id", parts, "MIN_PART_ROWS")],
)
def test_row_weight_reduces_rows_per_task_and_partition(
    spark, tmp_path, monkeypatch, key, module, limit
):
    monkeypatch.setattr(module, limit, 1000)
    df = spark.range(1000 * spark.sparkContext.defaultParallelism)
    table_store = TableStore(spark, str(tmp_path))
    with table_store.batch():
        table_store.replace(Table("wide", "id bigint", key=key, row_weight=4), df)
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(tmp_path)) < 500
    )


def test_range_partitioning_collects_at_most_one_row_per_partition(
    spark, tmp_path, monkeypatch
):
    df, collected_counts = spark.range(100_000), []
    original_collect = type(df).collect

    def collect_spy(target_df):
        collected_counts.append(len(result := original_collect(target_df)))
        return result

    monkeypatch.setattr(type(df), "collect", collect_spy)
    assert merge_and_count(TableStore(spark, str(tmp_path)), tmp_path, df) == 100_000
    assert max(collected_counts) <= len(list_data_files(tmp_path))


def test_rows_per_file_are_bounded_when_all_rows_are_identical(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "MAX_PART_ROWS", 100)
    df = spark.range(1000).selectExpr("5 AS id")
    assert merge_and_count(TableStore(spark, str(tmp_path)), tmp_path, df) == 1000
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(tmp_path))
        <= 100
    )


@pytest.mark.parametrize("span", [None, 1, 10, 2**40])
@pytest.mark.parametrize(
    "cuts",
    [[], [7], [-13, 0, 3, 4, 20, 25, 2**41 + 1], [parts.LOWEST + 1, parts.HIGHEST]],
)
def test_key_maps_to_partition_with_greatest_lower_bound(spark, span, cuts):
    lower_bounds = [parts.LOWEST, *cuts]
    boundary_keys = {
        key + offset
        for key in [*lower_bounds, parts.HIGHEST]
        for offset in range(-11, 12)
    }
    keys = sorted(key for key in boundary_keys if parts.LOWEST <= key <= parts.HIGHEST)
    df = frame(spark, "id bigint", [(key,) for key in keys])
    assert rows_of(parts.KeyRanges("id", span, cuts).with_part(df)) == [
        (
            key,
            max(
                bound
                for bound in lower_bounds + ([key - key % span] if span else [])
                if bound <= key
            ),
        )
        for key in keys
    ]


def test_partition_size_grows_with_table_up_to_limit():
    sizes = [
        parts.compute_partition_size(0, 0, row_count)
        for row_count in (0, 10**6, 2**28, 10**12)
    ]
    assert sizes == [4096, 4096, 2**20, 2**22]
    assert (
        parts.compute_partition_size(2**20, 256, 1)
        == 2**20
        == parts.compute_partition_size(4096, 2**16, 1)
    )
