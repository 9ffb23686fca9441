from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_edges,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    read_sorted_rows,
)
from tests.support import FORCE_SHUFFLE_SETTINGS, configured, frame, in_order, rows_of


def signed(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


@pytest.mark.parametrize(
    "rule",
    [
        SimHashConfig(),
        SimHashConfig(bucket_size=8),
        SimHashConfig(max_distance=5, segments=3, bucket_size=64),
    ],
    ids=["plain", "crowded", "three segments"],
)
def test_hamming_edges_match_all_pairs_comparison(spark, rule):
    rng, values = Random(1), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(300):
            flipped_bits = rng.sample(range(64), rng.randrange(6))
            values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    pairs = combinations(values, 2)
    expected_edges = [
        (a, b) for a, b in pairs if (a ^ b).bit_count() <= rule.max_distance
    ]
    fingerprints = frame(
        spark, "fingerprint bigint", [(signed(value),) for value in values]
    )
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        actual_edges = rows_of(find_hamming_edges(fingerprints, rule))
    assert actual_edges == sorted(
        tuple(sorted(map(signed, pair))) for pair in expected_edges
    )


def test_fingerprints_match_brute_force_for_short_tied_and_long_texts(spark):
    texts = [
        None,
        " ",
        "One",
        "a\vB",
        "a b c",
        "A b c d",
        "É\u00a0é x\x1cy z",
        generate_text(1, 40_000),
    ]
    rows = collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    assert [row.fingerprint for row in rows] == [
        signed(brute_force.fingerprint(text)) for text in texts
    ]


def test_keeps_one_edge_case_row_per_duplicate_group(spark):
    docs = make_edge_case_documents(spark)
    rows = make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[0], rows[3], rows[6], rows[8], *rows[10:]]
    assert in_order(row[:4] for row in deduplicated_df.collect()) == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    fingerprints = {
        doc["doc_id"]: brute_force.fingerprint(doc["text"])
        for doc in read_sorted_rows(small_dir)
    }
    components = brute_force.find_connected_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert rows_of(queries.near_duplicate_groups(spark, small_dir)) == expected


def test_groups_near_duplicates_transitively_beyond_max_distance(spark):
    words = generate_text(5, 1100).split()
    texts = [" ".join(words[start : start + 1000]) for start in range(100)] * 3
    fingerprints = dict(
        enumerate([brute_force.fingerprint(text) for text in texts[:100]] * 3)
    )
    components = brute_force.find_connected_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 3
        for doc_id, component_id in components.items()
    )
    rows = find_near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == components
    assert {row.doc_id for row in rows if row.representative} == set(
        components.values()
    )
