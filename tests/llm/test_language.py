import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    UNKNOWN_LANGUAGE_ODDS,
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tallyhouse.llm.segmentations import Lattice, PieceTrie
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_sorted_rows,
)
from tests.support import frame, in_order, rows_of, write_rows

SENTENCES = {
    "en": "The weather is nice and the children are playing with their friends",
    "de": "Das Wetter ist schön und die Kinder spielen mit ihren Freunden",
    "ru": "Погода хорошая и дети играют со своими друзьями",
}


def iter_segmentations(word: bytes, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [word[:end], *rest] for rest in iter_segmentations(word[end:], pieces)
            )


def test_lattice_likelihoods_and_expected_counts_match_brute_force():
    trie = PieceTrie(
        [b" a", b"ab", b"bab", b" abab", b"aa", "é".encode(), b"b ", b"\xa9b"]
    )
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(trie.pieces)))
    piece_probs = dict(zip(trie.pieces, probabilities))
    words = ["abab", "a", "aaaaaaa", "ébabé", "q"]
    word_counts = np.array([3, 1, 2, 5, 7])
    log_likelihoods, expected = [], Counter()
    for word, count in zip(words, word_counts):
        segmentations = list(iter_segmentations(f" {word}".encode(), piece_probs))
        segmentation_probs = [
            math.prod(map(piece_probs.get, segmentation))
            for segmentation in segmentations
        ]
        log_likelihoods.append(math.log(sum(segmentation_probs)))
        for segmentation, prob in zip(segmentations, segmentation_probs):
            for piece in segmentation:
                expected[piece] += count * prob / sum(segmentation_probs)
    lattice = Lattice(pa.array(words), trie)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        log_likelihoods
    )
    piece_counts = lattice.expected_counts(np.log(probabilities), word_counts)
    assert piece_counts == pytest.approx([expected[piece] for piece in trie.pieces])


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    rows = collect_sorted_by_id(queries.document_languages(spark, medium_dir))
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    pairs = zip(rows, read_sorted_rows(medium_dir), strict=True)
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [doc_id for doc_id in range(40) if crc32(b"%d" % doc_id) % 5 == 0]
    labels = ["de" if doc_id in held_out_ids else "en" for doc_id in range(40)]
    rows = [(doc_id, SENTENCES[lang], lang, "a") for doc_id, lang in enumerate(labels)]
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert held_out_ids and {row.lang_pred for row in predictions} == {"en"}


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    sentences = SENTENCES | {"uk": SENTENCES["ru"]}
    train_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, text, lang, "a") for lang, text in sentences.items()],
    )
    model = fit_languages(train_df, iterations=2)
    mixed_text = "the friends " * 5000 + "die Freunde " * 15_000
    texts = ["THEY PLAY!!", "Ein Kind spielt", "друзья", mixed_text, "42 \u0301", None]
    predictions = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model)
    )
    assert [row.lang_pred for row in predictions] == [
        "en",
        "de",
        "ru",
        "de",
        "und",
        "und",
    ]
    assert [row.score for row in predictions[2:]] == pytest.approx(
        [0.5, 1, 0, 0], abs=0.01
    )
    filtered_df = filter_by_language_score(
        documents(spark, texts), model, min_score=0.6
    )
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [0, 1, 3]


def test_rejects_languages_not_seen_in_training(spark):
    train_rows = [(1, SENTENCES[lang], lang, "a") for lang in ("en", "de")]
    model = fit_languages(frame(spark, DOCUMENTS_SCHEMA, train_rows), iterations=2)
    finnish = "Sää on kaunis ja lapset leikkivät ystäviensä kanssa"
    docs_df = documents(
        spark, [SENTENCES["ru"], finnish, SENTENCES["en"] + " Иван" * 100, "Kinder"]
    )
    predictions = collect_sorted_by_id(
        identify_languages(docs_df, model, UNKNOWN_LANGUAGE_ODDS)
    )
    assert {row.lang_pred for row in predictions} <= {"en", "de"}
    assert [row.score for row in predictions] == pytest.approx([0, 0, 1, 1], abs=0.01)
    filtered_df = filter_by_language_score(
        docs_df, model, unlearned_odds=UNKNOWN_LANGUAGE_ODDS
    )
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [2, 3]


def test_filter_keeps_edge_case_rows_containing_letters(spark):
    docs_df = make_edge_case_documents(spark)
    filtered_df = filter_by_language_score(
        docs_df, fit_languages(docs_df, sample_size=4, iterations=1)
    )
    expected = [
        row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    ]
    assert filtered_df.columns == docs_df.columns
    assert in_order(row[:4] for row in filtered_df.collect()) == in_order(expected)


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_languages(documents(spark, []))
    assert rows_of(identify_languages(documents(spark, ["word"]), model)) == [
        (0, "und", 0.0)
    ]
    assert rows_of(identify_languages(documents(spark, []), model)) == []
