"""Verify that approximate queries match exact results within their documented error bounds."""

import math

import pytest

from tallyhouse.operators.sketches import estimate_best_sellers
from tallyhouse.queries import estimates
from tallyhouse.queries.sql_parts import CATALOGUE_CTE, SALES_CTE
from tests.support import run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"""
        WITH {SALES_CTE}, periods AS (
            SELECT *, unnest(['day', 'month', 'year']) AS grain,
                   left(order_day::VARCHAR, unnest([10, 7, 4])) AS period
            FROM sold WHERE order_day IS NOT NULL
        )
        SELECT grain, period, count(DISTINCT order_id), count(DISTINCT order_customer_id),
               count(DISTINCT order_item_product_id)
        FROM periods GROUP BY ALL"""
    exact_counts = {row[:2]: row[2:] for row in run_sql(data_dir, query).fetchall()}
    actual = estimates.approx_period_distincts(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact_counts)
    for row in actual:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = f"""
        WITH {SALES_CTE}, amounts AS (
            SELECT order_id, strftime(order_day, '%Y-%m') AS period, sum(amount)::DOUBLE AS amount
            FROM sold WHERE order_day IS NOT NULL GROUP BY ALL
        )
        SELECT period, list(amount ORDER BY amount) FROM amounts GROUP BY period"""
    amounts_by_month = dict(run_sql(data_dir, query).fetchall())
    actual = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (m, p) for m in sorted(amounts_by_month) for p in (50, 90, 99)
    ]
    for period, percentile, count, value in actual:
        min_rank = math.floor((percentile - 0.5) * count / 100)
        max_rank = math.ceil((percentile + 0.5) * count / 100)
        assert (
            count == len(amounts_by_month[period])
            and value in amounts_by_month[period][max(min_rank - 1, 0) : max_rank]
        )


def test_best_sellers_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    """Product 0 accounts for 10% of rows, product 1 exactly 0.1%, product 2 just under 0.08%."""
    product_id_expr = (
        "if(id % 10 = 0, 0, if(id % 1000 = 1, 1, if(id % 1260 = 2, 2, id)))"
    )
    other_columns = ["id", "order_id", "quantity", "subtotal", "product_price"]
    items = spark.range(1_000_000, numPartitions=8).selectExpr(
        f"{product_id_expr} AS order_item_product_id",
        *(f"1 AS order_item_{name}" for name in other_columns),
    )
    actual = estimate_best_sellers(items).collect()
    assert {row.product_id: row.est_lines for row in actual} == pytest.approx(
        {0: 100_000, 1: 1000}, abs=200
    )
    assert {row.total_lines for row in actual} == {1_000_000}


def test_best_sellers_count_all_rows_with_non_null_product_id(spark, data_dir):
    query = """
        SELECT order_item_product_id, count(*) FROM order_items
        WHERE order_item_product_id IS NOT NULL GROUP BY ALL"""
    exact_counts = dict(run_sql(data_dir, query).fetchall())
    total = sum(exact_counts.values())
    actual = estimates.approx_best_sellers(spark, data_dir).collect()
    assert {row.product_id for row in actual} >= {
        p for p, n in exact_counts.items() if n * 1000 >= total
    }
    for product_id, estimate, total_lines in actual:
        assert total_lines == total and exact_counts[product_id] >= 0.0008 * total
        assert abs(estimate - exact_counts[product_id]) <= math.ceil(0.0002 * total)


def test_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    query = f"""
        WITH {SALES_CTE}, {CATALOGUE_CTE}
        SELECT product_cat_id, list(DISTINCT order_customer_id)
        FROM sold JOIN catalogue ON product_id = order_item_product_id
        WHERE product_cat_id IS NOT NULL AND order_customer_id IS NOT NULL GROUP BY ALL"""
    buyers = {
        category: set(ids) for category, ids in run_sql(data_dir, query).fetchall()
    }
    actual = estimates.approx_category_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (a, b) for a in buyers for b in buyers if a < b
    )
    for a, b, union_size, intersection_size in actual:
        exact_sizes = len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact_sizes, abs=max(2, 0.05 * exact_sizes[0])
        )
        assert 0 <= intersection_size <= union_size
