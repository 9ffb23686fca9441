"""Test order histories under skew, where one order has too many updates for a single task."""

from functools import partial

import pytest

from tallyhouse.operators import changes as operators
from tallyhouse.plans.ordering import scan_groups
from tallyhouse.queries import changes
from tests.support import FORCE_SHUFFLE_SETTINGS, assert_matches_sql, configured


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(operators, "scan_groups", partial(scan_groups, group_rows=4))
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        yield


def test_status_periods_span_slice_boundaries(spark, awkward_dir):
    history = changes.order_status_history(spark, awkward_dir)
    assert_matches_sql(history, awkward_dir, changes.ORDER_STATUS_HISTORY_SQL)


def test_resolves_status_at_error_time_across_slice_boundaries(spark, awkward_dir):
    statuses = changes.order_status_at_error(spark, awkward_dir)
    assert_matches_sql(statuses, awkward_dir, changes.ORDER_STATUS_AT_ERROR_SQL)
