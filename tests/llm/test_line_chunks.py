from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.line_chunks import ChunkingConfig, drop_duplicate_chunks
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    read_sorted_rows,
)
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    configured,
    in_order,
    get_executed_plan,
)


def lines(start_seed: int, count: int) -> list[str]:
    return [generate_text(seed, 6) for seed in range(start_seed, start_seed + count)]


@pytest.mark.parametrize("settings", [(2, 1, 50), (3, 2, 1), (1, 1, None)])
def test_deduplication_matches_sequential_pass_in_id_order(spark, settings):
    rng = Random(settings[0])
    line_pool = ["", " \r", "é", "a", "A", "a\r", "b c"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(60))) for _ in range(200)]
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        rows = collect_sorted_by_id(
            drop_duplicate_chunks(documents(spark, texts), ChunkingConfig(*settings))
        )
    expected = brute_force.remove_duplicate_chunks(texts, *settings)
    assert [row.text for row in rows] == list(expected) != texts
    for row, text in zip(rows, texts):
        assert row.n_removed_bytes == len(text.encode()) - len(row.text.encode())
        assert not row.text or row.n_removed_lines == text.count("\n") - row.text.count(
            "\n"
        )


@pytest.mark.parametrize(
    "passage", [lines(0, 40), lines(0, 2), [generate_text(0, 51)]], ids=len
)
def test_removes_entire_duplicate_passage_at_any_offset(spark, passage):
    unique_lines = [
        (lines(100 * n, n - 1), lines(100 * n + 50, 3)) for n in range(1, 12)
    ]
    texts = ["\n".join([*before, *passage, *after]) for before, after in unique_lines]
    first_row, *later_rows = collect_sorted_by_id(
        drop_duplicate_chunks(documents(spark, texts))
    )
    assert first_row.text == texts[0]
    for row, (before, after) in zip(later_rows, unique_lines[1:]):
        assert row.text.split("\n") == before + after and row.n_removed_lines == len(
            passage
        )


def test_removes_shared_passage_from_documents_with_exact_duplicates(spark):
    unique_lines = [(lines(100 * n, 4), lines(100 * n + 50, 4)) for n in range(1, 9)]
    texts = [
        "\n".join([*before, *lines(0, 3), *after]) for before, after in unique_lines
    ]
    rows = collect_sorted_by_id(drop_duplicate_chunks(documents(spark, texts * 2)))
    without_passage = ["\n".join(before + after) for before, after in unique_lines]
    assert [row.text for row in rows] == [
        texts[0],
        *without_passage[1:],
        *[""] * len(texts),
    ]


def test_keeps_isolated_short_duplicate_line(spark):
    texts = [
        "\n".join([*lines(10 * n, 2), "", generate_text(999, 50), ""]) for n in range(5)
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(drop_duplicate_chunks(documents(spark, texts)))
    ] == texts


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0).cast("long"))
    rows = collect_sorted_by_id(
        drop_duplicate_chunks(documents(spark, ["a\nb", "c\nd", "c\nd"]))
    )
    assert [row.text for row in rows] == ["a\nb", "c\nd", ""]


def test_edge_case_rows_are_unchanged_except_duplicate_with_null_id(spark):
    expected = [row[:2] for row in make_edge_case_rows()]
    expected[7] = (None, "")
    rows = drop_duplicate_chunks(make_edge_case_documents(spark)).collect()
    assert in_order(row[:2] for row in rows) == in_order(expected)
    assert drop_duplicate_chunks(documents(spark, [])).collect() == []


def test_corpus_is_shuffled_once(spark, medium_dir):
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        result = queries.texts_without_repeats(spark, medium_dir)
        assert get_executed_plan(result).count(" AS lines#") == 1
    expected = brute_force.remove_duplicate_chunks(
        doc["text"] for doc in read_sorted_rows(medium_dir)
    )
    assert [row.text for row in collect_sorted_by_id(result)] == list(expected)
