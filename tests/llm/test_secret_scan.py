"""All credentials in these tests are fake."""

import string
from hashlib import sha256
from random import Random

from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_sorted_rows,
)
from tests.support import in_order, write_rows


def find_high_entropy_spans(spark, texts) -> list[list[str]]:
    rows = collect_sorted_by_id(scan_secrets(documents(spark, texts)))
    return [
        [text[span.start : span.end] for span in row.spans if span.kind == "random"]
        for text, row in zip(texts, rows)
    ]


def test_detects_known_patterns_at_correct_code_point_offsets(spark):
    rng = Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "\u017fecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ]
    fragments += [
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "\U0001f511",
        "x.y",
        "token=",
        "AKIA" + "7" * 16,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    rows = collect_sorted_by_id(scan_secrets(documents(spark, texts)))
    actual = [
        [tuple(span) for span in row.spans if span.kind != "random"] for row in rows
    ]
    assert actual == list(map(brute_force.known_secrets, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_high_entropy_keys_without_known_pattern(spark):
    rng = Random(1)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits + "-_",
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64)))
        for alphabet in alphabets * 100
    ]
    actual = find_high_entropy_spans(spark, [f"é use {key} here" for key in keys])
    assert sum(spans == [key] for spans, key in zip(actual, keys)) >= 0.97 * len(keys)


def test_words_digests_and_identifiers_are_not_flagged_as_high_entropy(spark):
    texts = [
        "internationalization Donaudampfschifffahrtsgesellschaft COUNTERREVOLUTIONARIES",
        "getElementsByTagNameInDocument AbstractSingletonProxyFactoryBean MAX_RETRY_COUNT_PER_HOST",
        "/usr/local/lib/python3/site-packages 2014-07-09T12-32-25Z 47955229359612134795522935",
        "123e4567-e89b-12d3-a456-426614174000 orders/123E4567-E89B-12D3-A456-426614174000",
        "D41D8CD98F00B204E9800998ECF8427E 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU= checksum: 1B2M2Y8AsgTpgAmY7PhCfg==",
        "data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAEAAAABCAYAAAAfFcSJ",
        "-" * 5000 + " " + "ab/" * 5000,
    ]
    assert find_high_entropy_spans(spark, texts) == [[]] * len(texts)


def test_redaction_merges_overlapping_secrets(spark):
    texts = [f'é token = "{"0f" * 20}" and q8Zr2LmX9vTb4KpW7sYd3NhC6gJa.', None]
    texts.append(f"Zq8{'3e5cb3f9' * 3}XvT4KpW7")
    redacted = [
        row.text
        for row in collect_sorted_by_id(redact_secrets(documents(spark, texts)))
    ]
    assert redacted == ['é token = "[SECRET]" and [SECRET].', None, "[SECRET]"]


def test_finds_no_secrets_in_edge_case_rows_or_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert [row.spans for row in scan_secrets(docs).collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert in_order(row[:4] for row in redact_secrets(docs).collect()) == in_order(
        make_edge_case_rows()
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_findings_match_brute_force(spark, medium_dir):
    rows = collect_sorted_by_id(queries.secret_findings(spark, medium_dir))
    for doc, row in zip(read_sorted_rows(medium_dir), rows, strict=True):
        spans = brute_force.known_secrets(doc["text"], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = map([span[0] for span in spans].count, ("assign", "access", "hex"))
        assert row[1:5] == (*counts, sha256(serialized_spans.encode()).hexdigest())
        assert row.n_random or row.spans == serialized_spans
    assert any(row.spans for row in rows) and sum(row.n_random for row in rows) <= 1


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        '\U0001f511 "Api_Key" : "abc.def"': (1, 0, 0, "assign:3:22"),
        f"token={'0f' * 12} passwd=short": (1, 0, 1, "assign:0:30,hex:6:30"),
        f"my_secret: AKIA{'7' * 16}": (1, 1, 0, "assign:3:31,access:11:31"),
        None: (0, 0, 0, ""),
    }
    write_rows(
        tmp_path / "documents.parquet",
        "doc_id bigint, text string",
        enumerate(expected),
    )
    assert [
        row[1:6]
        for row in collect_sorted_by_id(queries.secret_findings(spark, str(tmp_path)))
    ] == [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected.values()
    ]
