import math
import re
import string
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    QualityRules,
    drop_low_quality_documents,
    evaluate_quality,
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
from tests.support import in_order, get_executed_plan


def compute_hash_buckets(text: str, num_buckets: int) -> list[int]:
    punctuation = re.escape(string.punctuation)
    tokens = re.findall(f"[^ {punctuation}]+|[{punctuation}]+", text)
    unigram_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    next_tokens = [*tokens[1:], ""]
    bigram_hashes = [
        xxhash.xxh64_intdigest(token.encode(), seed)
        for seed, token in zip(unigram_hashes, next_tokens)
    ]
    return [value % num_buckets for value in unigram_hashes + bigram_hashes]


def test_text_statistics_match_brute_force(spark):
    rng = Random(6)
    fragments = ["a ", "a ", "a\n", "é#\t", "\n", " \r\n", "<\U0001f600> ", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    repeated_phrase = generate_text(1, 9)
    texts += [
        f"{repeated_phrase} {generate_text(2, word_count)} {repeated_phrase}"
        for word_count in (41, 42)
    ] + [generate_text(3, 19), generate_text(3, 20)]
    rows = collect_sorted_by_id(
        evaluate_quality(documents(spark, texts), documents(spark, []))
    )
    assert [row[1:7] for row in rows] == list(map(brute_force.text_statistics, texts))
    assert [row.kept for row in rows[-4:]] == [False, True, False, True]
    assert {row.score for row in rows} == {0}


@pytest.mark.parametrize("copies", [1, 2000])
def test_scores_equal_mean_log_ratio_of_target_and_raw_multinomials(spark, copies):
    texts = [
        "the cat sat. the end",
        "the dog sat.",
        "buy!!! now!!! buy",
        "é",
        "the dog sat.",
    ]
    trusted_texts = ["the cat sat.", "a bird sat"] * copies
    raw_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in compute_hash_buckets(text, 64))
        for corpus in (texts, trusted_texts)
    )

    def compute_log_ratio(bucket: int) -> float:
        raw_prob = raw_counts[bucket] / raw_counts.total()
        target_prob = target_counts[bucket] / target_counts.total()
        smoothing = max(0.05, 1024 / (1024 + target_counts.total()))
        return math.log(
            ((1 - smoothing) * target_prob + smoothing * raw_prob) / raw_prob
        )

    expected = [
        np.mean(list(map(compute_log_ratio, compute_hash_buckets(text, 64))))
        for text in texts
    ]
    rules = QualityRules(
        min_words=1, buckets=64, min_score=round(float(expected[1]), 9)
    )
    rows = collect_sorted_by_id(
        evaluate_quality(
            documents(spark, texts), documents(spark, trusted_texts), rules
        )
    )
    assert [row.score for row in rows] == pytest.approx(expected)
    assert [row.kept for row in rows] == [score >= expected[1] for score in expected]


def test_evaluation_returns_one_row_per_edge_case_row(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (row[0], *brute_force.text_statistics(row[1])) for row in make_edge_case_rows()
    ]
    assert in_order(
        row[:7] for row in evaluate_quality(docs, docs).collect()
    ) == in_order(expected)
    assert evaluate_quality(documents(spark, []), docs).collect() == []
    filtered_df = drop_low_quality_documents(docs, docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        4: 4,
        None: 2,
        2**63 - 1: 1,
    }


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_predictions_match_labels_on_held_out_documents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sorted_rows(data_dir, "labels")
    }
    docs = queries.read_corpus_table(spark, data_dir)
    trusted_df = docs.where(
        docs.doc_id.isin(
            [doc_id for doc_id, label in labels.items() if label and doc_id % 2]
        )
    )
    rows = (
        evaluate_quality(docs, trusted_df)
        .where("NOT base_failed AND doc_id % 2 = 0")
        .collect()
    )
    high_quality_preds, low_quality_preds = (
        [row.kept for row in rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean(high_quality_preds) >= 0.98 and sum(low_quality_preds) <= 0.15 * len(
        low_quality_preds
    )


def test_quality_report_uses_no_python_udfs(spark, small_dir):
    report = queries.quality_verdicts(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report))
    expected = [
        brute_force.text_statistics(doc["text"]) for doc in read_sorted_rows(small_dir)
    ]
    assert [row[1:7] for row in collect_sorted_by_id(report)] == expected
