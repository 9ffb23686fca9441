"""Compare the log operators with sequential reference implementations on synthetic log lines."""

import re
from itertools import groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators import blocks, search
from tallyhouse.operators.blocks import BlockRule
from tallyhouse.operators.entries import assemble_entries
from tallyhouse.queries.incidents import PARSE_LOG_ENTRIES_SQL
from tallyhouse.queries.search import SEARCH_MANY_TERMS_SQL, SEARCH_NEARBY_LINES_SQL
from tallyhouse.sources.tables import read_table, read_tables
from tests.awkward import STARS
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_matches_sql,
    configured,
    frame,
    make_numbered_lines,
    rows_of,
)

ERROR_HEADER = "ERROR db exception"
APP_LOG = [
    "INFO db up db ready",
    "INFO DB idle",
    "ERROR cache exception",
    "error db Exception: timeout",
    STARS,
    "ERROR db exception nested",
    STARS,
    STARS + STARS,
    "at db.connect",
    STARS,
    "WARN db slow",
    "ERROR db exception late",
    "tail",
]


def compute_expected_blocks(rows: list[tuple], rule: BlockRule) -> list[tuple]:
    expected = []
    for path, lines in groupby(sorted(rows), lambda row: row[0]):
        block_bodies = {}
        start = None
        for _, line_no, line in lines:
            is_open = (
                start is not None
                and sum(block_bodies[start].values()) < rule.delimiters
            )
            if is_open and line_no <= start + rule.max_lines:
                block_bodies[start][line_no] = rule.delimiter in line
            elif rule.text in line and re.search("(?is)error.*exception", line):
                start, block_bodies[line_no] = line_no, {}
        for block_start, body in block_bodies.items():
            expected.append(
                (
                    path,
                    block_start,
                    max(body, default=block_start),
                    len(body),
                    sum(body.values()),
                )
            )
    return expected


def compute_chunked_blocks(
    spark, rows: list[tuple], rule: BlockRule, chunk_lines: int
) -> list[tuple]:
    marked_df = blocks.mark_lines(frame(spark, "log_lines", rows), rule)
    blocks_df = blocks.find_blocks(marked_df, rule, chunk_lines)
    return rows_of(
        blocks.block_extents(blocks.with_block(marked_df, blocks_df, "inner"))
    )


@pytest.fixture
def example(spark):
    rows = (
        make_numbered_lines("app.log", APP_LOG)
        + make_numbered_lines("other.log", ["db one"])
        + make_numbered_lines("none", ["x"])
    )
    return frame(spark, "log_lines", rows)


def test_search_returns_matches_with_block_context(example):
    listing = rows_of(search.search_with_context(example, BlockRule("db"), "<", ">"))
    assert [n for _, n, kind, _ in listing if kind == "match"] == [1, 4, 11, 12, 1]
    assert [n for _, n, kind, _ in listing if kind == "context"] == [
        5,
        6,
        7,
        8,
        9,
        10,
        13,
    ]
    assert listing[0][3] == "INFO <db> up <db> ready"


def test_hits_inside_blocks_are_not_counted_as_matches(example):
    counts = search.count_matches_per_file(example, BlockRule("db"))
    assert rows_of(counts) == [("app.log", 4, 6), ("other.log", 1, 1)]
    assert rows_of(search.sum_file_counts(counts)) == [(5, 7)]


def test_headers_require_search_text_and_error_before_exception(spark):
    lines = [
        "db ErRoR\rEXCEPTION",
        "dberrorexception",
        "db exception error",
        "DB error exception",
    ]
    lines += ["db error exceptıon", "db " + "error " * 50_000]
    headers = search.find_error_headers(
        frame(spark, "log_lines", make_numbered_lines("f", lines)), BlockRule("db")
    )
    assert [line_no for _, line_no, _ in rows_of(headers)] == [1, 2]


def test_empty_search_text_is_rejected(example):
    with pytest.raises(ValueError, match="empty"):
        search.search_lines(example, "")
    with pytest.raises(ValueError, match="empty"):
        BlockRule("")


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 1000), st.integers(1, 12), st.integers(1, 4), st.integers(1, 30))
def test_blocks_are_independent_of_chunk_size(
    spark, seed, max_lines, delimiters, chunk_lines
):
    rng, rows = Random(seed), []
    candidate_lines = [ERROR_HEADER, STARS, ERROR_HEADER + STARS, STARS[1:], "db", ""]
    for file_index in range(40):
        weights = [rng.random() ** 3 for _ in candidate_lines]
        for line_no in rng.sample(range(1, 120), rng.randrange(120)):
            rows.append(
                (f"file {file_index}", line_no, *rng.choices(candidate_lines, weights))
            )
    rule = BlockRule("db", max_lines=max_lines, delimiters=delimiters)
    assert compute_chunked_blocks(
        spark, rows, rule, chunk_lines
    ) == compute_expected_blocks(rows, rule)


def test_header_only_file_yields_consecutive_blocks_across_chunks(spark):
    rows = make_numbered_lines("outage", [ERROR_HEADER] * 5000)
    rule = BlockRule("db")
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        actual = compute_chunked_blocks(spark, rows, rule, 256)
    assert [start for _, start, *_ in actual] == list(range(1, 5001, 201))


@pytest.mark.parametrize("slice_lines", [1, 5])
def test_entries_are_independent_of_slice_size(spark, awkward_dir, slice_lines):
    entries = assemble_entries(read_table(spark, awkward_dir, "log_lines"), slice_lines)
    assert_matches_sql(entries, awkward_dir, PARSE_LOG_ENTRIES_SQL)


def test_nearby_lines_are_independent_of_slice_size(spark, awkward_dir):
    nearby_lines = search.find_nearby_lines(
        read_table(spark, awkward_dir, "log_lines"), "timeout", slice_lines=4
    )
    assert_matches_sql(nearby_lines, awkward_dir, SEARCH_NEARBY_LINES_SQL)


def test_term_counts_are_correct_across_multiple_scans(spark, awkward_dir):
    counts = search.term_counts(
        *read_tables(spark, awkward_dir, "log_lines", "search_terms"), 2
    )
    assert_matches_sql(counts, awkward_dir, SEARCH_MANY_TERMS_SQL)
