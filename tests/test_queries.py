"""Check each query against the reference SQL defined in its module."""

import sys

import pytest

from tallyhouse.queries import discover_queries
from tests.support import FORCE_SHUFFLE_SETTINGS, assert_matches_sql, configured

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def test_only_estimates_and_predictions_lack_reference_sql():
    modules = {QUERIES[name].__module__ for name in QUERIES.keys() - STATEMENTS.keys()}
    assert modules == {"tallyhouse.queries.estimates", "tallyhouse.queries.predictions"}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_small_dataset(spark, small_dir, name):
    assert (
        assert_matches_sql(QUERIES[name](spark, small_dir), small_dir, STATEMENTS[name])
        > 0
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_forced_shuffle(spark, awkward_dir, name):
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        result_df = QUERIES[name](spark, awkward_dir)
        assert assert_matches_sql(result_df, awkward_dir, STATEMENTS[name]) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, empty_dir, STATEMENTS[name])
    elif name == "revenue_forecast":
        assert [tuple(row)[1:] for row in result_df.collect()] == [(0.0, 0.0, 0.0)] * 28
    else:
        assert result_df.collect() == []
