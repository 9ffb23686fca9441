"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from tallyhouse.operators.entries import assemble_entries
from tallyhouse.queries import estimates, orders, products, quality, revenue, search
from tallyhouse.sources.tables import read_table
from tests.support import FORCE_SHUFFLE_SETTINGS, configured, get_executed_plan


@pytest.fixture
def plan(spark, small_dir):
    def get_plan(query) -> str:
        with configured(
            spark,
            FORCE_SHUFFLE_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"},
        ):
            return get_executed_plan(query(spark, small_dir))

    return get_plan


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


def test_plain_search_filter_is_pushed_down_to_scan(plan):
    plan_text = plan(search.search_lines)
    assert "StringContains(line,db)" in plan_text and count_shuffles(plan_text) == 0


def test_context_search_partitions_by_composite_key(plan):
    keys = re.findall(r"hashpartitioning\((.*), 8\)", plan(search.search_with_context))
    assert keys and all("," in key for key in keys)


def test_context_search_avoids_shuffle_with_few_blocks(spark, small_dir):
    assert (
        count_shuffles(get_executed_plan(search.search_with_context(spark, small_dir)))
        == 0
    )


def test_assemble_entries_scans_once_and_reuses_exchange(plan):
    plan_text = plan(
        lambda spark, data_dir: assemble_entries(
            read_table(spark, data_dir, "log_lines")
        )
    )
    assert plan_text.count("FileScan") == 1 and "ReusedExchange" in plan_text


def test_export_line_is_split_once(plan):
    plan_text = plan(orders.count_by_period_status)
    assert plan_text.count("split(") == 1 and count_shuffles(plan_text) == 1


def test_period_totals_use_single_scan_and_no_window(plan):
    plan_text = plan(orders.join_period_totals)
    assert plan_text.count("FileScan") == 1 and "Window" not in plan_text


def test_revenue_shuffles_each_table_once_and_prunes_item_columns(plan):
    plan_text = plan(revenue.preview_top)
    assert count_shuffles(plan_text) == 3 and "TakeOrderedAndProject" in plan_text
    assert "struct<order_item_order_id:bigint,order_item_subtotal:double>" in plan_text


def test_rollup_shuffles_once_after_exploding_grouping_sets(plan):
    post_explode_plan = plan(revenue.revenue_rollup).split("Generate")[0]
    assert count_shuffles(post_explode_plan) == 1


def test_integrity_checks_scan_amounts_separately_and_avoid_sort(plan):
    plan_text = plan(quality.order_item_integrity)
    [amount_scan_schema] = re.findall(r"ReadSchema: .*order_item_subtotal.*", plan_text)
    assert (
        "order_id" not in amount_scan_schema and "product_id" not in amount_scan_schema
    )
    assert (
        "Sort" not in plan_text and plan_text.count("ReadSchema: struct<order_id:") == 1
    )


def test_top_products_apply_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan(products.top_products_per_day))


def test_sketches_are_paired_in_parallel_after_final_shuffle(spark, small_dir):
    pairs_df = estimates.approx_category_overlap(spark, small_dir)
    assert (
        get_executed_plan(pairs_df).split("Exchange")[0].count("Generate explode") == 2
    )
    assert pairs_df.selectExpr("spark_partition_id()").distinct().count() > 1
