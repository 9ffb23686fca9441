from collections import Counter
from itertools import cycle

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    MixConfig,
    cyclic_weights,
    allocate_targets,
    mix,
    plan_mix,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_sorted_rows,
)
from tests.support import FORCE_SHUFFLE_SETTINGS, configured, frame, rows_of

SOURCES_SCHEMA = "source_size bigint, weight double"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The first source's excess (430 of 1,500 words) is redistributed, pushing the second over its cap.
    sources = frame(
        spark, SOURCES_SCHEMA, [(10, 3.0), (240, 3.0), (400, 2.0), (350, 2.0), (0, 0.0)]
    )
    targets = allocate_targets(sources, MixConfig()).select("source_size", "target")
    assert rows_of(targets) == [(0, 0), (10, 20), (240, 480), (350, 500), (400, 500)]


def test_targets_are_capped_when_budget_exceeds_total_capacity(spark):
    sources = frame(spark, SOURCES_SCHEMA, [(10, 1.0), (30, 5.0), (60, 0.0)])
    assert rows_of(allocate_targets(sources, MixConfig(epochs=9)).select("target")) == [
        (0,),
        (20,),
        (60,),
    ]


def test_source_mix_meets_targets_within_half_a_document(spark, medium_dir):
    docs = read_sorted_rows(medium_dir)
    sizes = Counter()
    rows = collect_sorted_by_id(queries.source_mix(spark, medium_dir))
    for doc, row in zip(docs, rows, strict=True):
        assert row.size == len(brute_force.split_words(doc["text"]))
        sizes[doc["source"]] += row.size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in brute_force.targets(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2])))
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(float(target))
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        assert collect_sorted_by_id(queries.source_mix(spark, medium_dir)) == rows


def test_seed_determines_documents_sampled_for_fractional_epoch(spark):
    docs = documents(spark, ["word"] * 1000)
    weights = frame(
        spark, "source string, weight double", [("a", 1.0), ("a", None), ("b", 9.0)]
    )
    first_counts, second_counts = (
        Counter(
            row.doc_id
            for row in mix(docs, weights, MixConfig(1.25, seed=seed)).collect()
        )
        for seed in (1, 2)
    )
    assert first_counts != second_counts
    assert (
        Counter(first_counts.values())
        == Counter(second_counts.values())
        == {1: 750, 2: 250}
    )


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs = make_edge_case_documents(spark)
    weights = cyclic_weights(docs)
    assert dict(weights.collect()) == {"": 3, "a": 1, "b": 2, "é": 3, None: 1}
    plan_rows = plan_mix(docs, weights).collect()
    expected_copies = Counter()
    for row in plan_rows:
        expected_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix(docs, weights)
    assert (
        len(plan_rows) == len(make_edge_case_rows())
        and mixed_df.columns == docs.columns
    )
    assert (
        Counter((row.doc_id, row.source) for row in mixed_df.collect())
        == expected_copies
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix(docs, cyclic_weights(docs)).count() == 0
