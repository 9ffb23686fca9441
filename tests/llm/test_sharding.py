from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    difference,
    shard_documents,
    shard_manifest,
    write_shards,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_sorted_rows,
)
from tests.support import FORCE_SHUFFLE_SETTINGS, configured, list_data_files, in_order


def compute_shard_loads(sizes, shards) -> list[int]:
    loads = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        loads[shard] += size
    return sorted(loads.values())


def assert_valid_shard_assignment(texts, rows) -> None:
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for text, row in zip(texts, rows, strict=True):
        shards_by_text[text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_balances_better_than_greedy_assignment():
    sizes = [8, 7, 6, 5, 4]
    assert compute_shard_loads(sizes, difference(sizes, [0, 0])) == [14, 16]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=30))
def test_two_shard_imbalance_equals_karmarkar_karp_residual(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    min_load, max_load = compute_shard_loads(sizes, difference(sizes, [0, 0]))
    assert max_load - min_load == remaining[0]


def test_differencing_balances_uneven_initial_loads():
    assert Counter(difference([1] * 9, [5, 0, 1])) == {1: 5, 2: 4}


def test_balances_skewed_groups_across_blocks(spark):
    rng = Random(3)
    texts = [f"{i}{'x' * rng.randrange(100)}" for i in range(3000)]
    texts += ["a" * 99] * 300 + ["b" * 20_000] + ["é" * 4000] * 2
    docs = documents(spark, texts)
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        rows = collect_sorted_by_id(
            shard_manifest(docs.repartition(5), 4, groups_per_shard=32)
        )
    assert_valid_shard_assignment(texts, rows)
    loads = compute_shard_loads((row.size for row in rows), (row.shard for row in rows))
    assert len(loads) == 4 and loads[-1] - loads[0] < 0.002 * loads[0]
    assert collect_sorted_by_id(shard_manifest(docs, 4, groups_per_shard=32)) == rows


def test_edge_case_rows_keep_their_columns_and_are_written_in_slot_order(
    spark, tmp_path
):
    docs = make_edge_case_documents(spark)
    sharded_df = shard_documents(docs.withColumn("slot", docs.doc_id), 3)
    rows = sharded_df.collect()
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert in_order(row[:4] for row in rows) == in_order(make_edge_case_rows())
    assert_valid_shard_assignment((row.text for row in rows), rows)
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        write_shards(sharded_df.select("text", "shard", "slot"), str(tmp_path / "out"))
    for shard, count in Counter(row.shard for row in rows).items():
        tables = map(
            pq.read_table, list_data_files(tmp_path / "out" / f"shard={shard}")
        )
        assert [slot for table in tables for slot in table["slot"].to_pylist()] == list(
            range(count)
        )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, [])).count() == 0


def test_corpus_shards_are_balanced_within_a_tenth_of_a_percent(spark, medium_dir):
    texts = [(doc["text"] or "").encode() for doc in read_sorted_rows(medium_dir)]
    rows = collect_sorted_by_id(queries.balanced_shards(spark, medium_dir))
    assert [row[1:4] for row in rows] == [
        (len(text) + 1, crc32(text), "bytes") for text in texts
    ]
    assert_valid_shard_assignment(texts, rows)
    loads = compute_shard_loads((row.size for row in rows), (row.shard for row in rows))
    assert len(loads) == 8 and loads[-1] - loads[0] < 0.001 * loads[0]
