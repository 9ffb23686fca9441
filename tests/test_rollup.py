"""Tests for partitioning and skew handling in the revenue rollup, using synthetic data."""

from itertools import product

import pytest

from tallyhouse.operators import revenue
from tallyhouse.operators.records import deduplicate_items
from tallyhouse.plans.skew import find_hot_keys
from tallyhouse.queries.revenue import REVENUE_ROLLUP_SQL, revenue_rollup
from tallyhouse.sources.tables import read_tables
from tests.awkward import write_empty_tables
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_matches_sql,
    configured,
    frame,
    measure_max_task_shuffle_rows,
    get_executed_plan,
    rows_of,
    write_rows,
)

MS_PER_DAY = 86_400_000


def item(item_id, order_id, amount) -> tuple:
    return (item_id, order_id, 1, 1, amount, amount)


def write_order_tables(data_dir, orders, items) -> str:
    write_empty_tables(data_dir)
    write_rows(data_dir / "order_records.parquet", "order_records", orders)
    write_rows(data_dir / "order_items.parquet", "order_items", items)
    return str(data_dir)


def test_find_hot_keys_returns_frequent_non_null_keys(spark):
    hot_key_cases = "CASE WHEN id % 5 = 0 THEN -1 WHEN id % 5 = 1 THEN NULL WHEN id % 900 = 2 THEN -2"
    skewed_df = spark.range(200_000).selectExpr(f"{hot_key_cases} ELSE id END AS key")
    assert sorted(find_hot_keys(skewed_df, "key")) == [-2, -1]
    assert find_hot_keys(skewed_df.filter("key IS NULL"), "key") == []


@pytest.mark.parametrize("large_orders", [None, [], [1], [1, 2, 9]])
def test_sales_are_independent_of_hot_order_keys(spark, large_orders):
    orders_df = frame(
        spark, "order_records", [(key, 0, 7, "A") for key in (1, 1, 2, 3, None)]
    )
    rows = [item(10, 1, 2.0)] * 3 + [
        item(11, 1, 2.0),
        item(12, 2, None),
        item(13, None, 5.0),
    ]
    items_df = frame(
        spark, "order_items", rows + [item(14, 9, 5.0)] + [item(None, 1, 0.5)] * 2
    )
    sales_df = revenue.build_sales(orders_df, items_df, "left", large_orders).select(
        "order_id", "cents", "lines"
    )
    assert rows_of(sales_df) == [(None, 0, 0), (1, 450, 3), (2, 0, 1), (3, 0, 0)]
    assert rows_of(deduplicate_items(items_df, by_order=True)) == rows_of(
        deduplicate_items(items_df)
    )


@pytest.mark.parametrize("busy_customers", [None, [], [7], [7, 8, 99]])
def test_rollup_is_independent_of_hot_customer_keys(spark, tmp_path, busy_customers):
    dates_ms = [
        None,
        0,
        0,
        MS_PER_DAY,
        30 * MS_PER_DAY,
        31 * MS_PER_DAY,
        365 * MS_PER_DAY,
    ]
    rows = [
        *product(dates_ms, [7, 8, None], ["A", "", None]),
        (None, 9, "A"),
        (MS_PER_DAY, 10, "B"),
    ]
    orders = [(n, *row) for n, row in enumerate(rows)]
    items = [item(n, n, 0.1) for n in range(len(rows)) if n % 5]
    data_dir = write_order_tables(tmp_path, orders * 2, items * 2)
    sales_df = revenue.build_sales(
        *read_tables(spark, data_dir, "order_records", "order_items")
    )
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        assert_matches_sql(
            revenue.roll_up_revenue(sales_df, busy_customers),
            data_dir,
            REVENUE_ROLLUP_SQL,
        )


def test_rollup_avoids_extra_shuffles_without_skew(spark, tmp_path):
    orders = [(n, n % 400 * MS_PER_DAY, n, "A") for n in range(2000)]
    data_dir = write_order_tables(
        tmp_path, orders, [item(n, n % 2000, 1.0) for n in range(6000)]
    )
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        plan_text = get_executed_plan(revenue_rollup(spark, data_dir))
    assert plan_text.count("hashpartitioning(item_id") == 0
    assert plan_text.count("hashpartitioning(order_customer_id") == 1


def test_rollup_distributes_hot_order_and_customer_keys_across_tasks(spark, tmp_path):
    orders = [
        (n, n % 100 * MS_PER_DAY, [7, None, n][n % 3], "A") for n in range(30_000)
    ]
    items = [item(n, n if n < 30_000 else [5, None][n % 2], 1.0) for n in range(50_000)]
    data_dir = write_order_tables(tmp_path, orders, items)
    with configured(
        spark, FORCE_SHUFFLE_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        report_df = revenue_rollup(spark, data_dir)
        assert measure_max_task_shuffle_rows(spark, report_df.collect) < 5000
    assert_matches_sql(report_df, data_dir, REVENUE_ROLLUP_SQL)
