from hashlib import sha256
from random import Random

import duckdb
import pytest

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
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

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("window, filter_bits", [(13, 1 << 28), (4, 64)])
def test_contamination_matches_brute_force(spark, monkeypatch, window, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    random = Random(window)

    def make_text(n_words: int) -> str:
        tokens = random.choices(["a", "A", "b", "É"], [4, 4, 8, 1], k=n_words)
        return "".join(token + random.choice([" ", "_", ".\n"]) for token in tokens)

    items = [
        (item_id, make_text(n_words))
        for item_id, n_words in enumerate([0, 7, 9, 12, 13, 14, 40, 90])
    ]
    items += [(None, "É b É"), (8, None), (9, "é"), items[6], (6, "a " * 20)]
    texts = [make_text(random.randrange(200)) for _ in range(60)] + [
        text for _, text in items
    ]
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        docs_df = documents(spark, texts).repartition(3)
        actual = collect_sorted_by_id(
            find_contamination(docs_df, frame(spark, ITEMS_SCHEMA, items), window)
        )
    expected = brute_force.contamination(texts, items, window)
    for row, (n_words, hits, item_ids) in zip(actual, expected, strict=True):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hits),
            sorted(item_ids),
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            hits
        )
        assert not hits & {span.end for span in row.spans}


def test_threshold_is_five_percent_and_ngrams_do_not_span_documents(spark):
    item = generate_text(1, 13)
    fragments = item.split(" ", 1)
    texts = [
        f"{generate_text(2, 247)} {item.upper()}",
        f"{generate_text(2, 248)} {item}",
        *fragments,
    ]
    clean_df = drop_contaminated(
        documents(spark, texts).coalesce(1), frame(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert [row.doc_id for row in collect_sorted_by_id(clean_df)] == [1, 2, 3]


def test_matching_many_items_with_shared_prompt_is_not_quadratic(spark):
    prompt = generate_text(1, 14)
    items = [(item_id, f"{prompt} q{item_id}") for item_id in range(20_000)]
    docs_df = documents(spark, ["\n".join(text for _, text in items)])
    [row] = find_contamination(docs_df, frame(spark, ITEMS_SCHEMA, items)).collect()
    assert row.spans == [(0, 300_000)] and row.item_ids == list(range(20_000))


def test_edge_case_rows_are_filtered_independently(spark):
    docs_df = make_edge_case_documents(spark)
    items = [(1, generate_text(40, 30)), (2, "la " * 13), (3, generate_text(0, 5))]
    reference = brute_force.contamination(
        [row[1] for row in make_edge_case_rows()], items
    )
    expected = [
        row for row, (_, hits, _) in zip(make_edge_case_rows(), reference) if not hits
    ]
    clean_df = drop_contaminated(docs_df, frame(spark, ITEMS_SCHEMA, items))
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df.select(*docs_df.columns[:4])) == in_order(expected)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b"]), frame(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


def test_contamination_report_matches_brute_force_and_duckdb(spark, medium_dir):
    items = [tuple(item.values()) for item in read_sorted_rows(medium_dir, "benchmark")]
    expected = brute_force.contamination(
        [doc["text"] for doc in read_sorted_rows(medium_dir)], items
    )
    rows = collect_sorted_by_id(queries.benchmark_contamination(spark, medium_dir))
    for row, (n_words, hits, item_ids) in zip(rows, expected, strict=True):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        assert row[1:] == (
            n_words,
            len(hits),
            len(item_ids),
            digest,
            bool(hits) and 20 * len(hits) >= n_words,
        )
    assert any(row.contaminated for row in rows)
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{medium_dir}/{name}.parquet'"
        )
    assert (
        sorted(connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()) == rows
    )
