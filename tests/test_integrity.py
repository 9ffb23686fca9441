"""Tests for the data integrity checks, using synthetic orders, items and products."""

import pytest

from tallyhouse.operators.quality import find_integrity_violations
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    configured,
    frame,
    measure_max_task_shuffle_rows,
    rows_of,
)


def collect_violations(spark, order_ids, items, product_ids) -> list[tuple]:
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        return rows_of(
            find_integrity_violations(
                frame(spark, "order_id bigint", zip(order_ids)),
                frame(spark, "order_items", items),
                frame(spark, "product_id bigint", zip(product_ids)),
            )
        )


def test_null_keys_never_match_and_violation_counts_include_duplicates(spark):
    items = [(10, 1, 5, 2, 4.0, 2.0), *[(11, None, None, None, 1.0, 1.0)] * 2]
    items += [(12, 9, 6, 2, 4.01, 2.0)] * 3
    assert collect_violations(spark, [1, 1, 2, 2, 2, None], items, [5, 5, 7, None]) == [
        ("missing_amount", 11, 2),
        ("no_items", None, 1),
        ("no_items", 2, 3),
        ("no_order", 11, 2),
        ("no_order", 12, 3),
        ("no_product", 11, 2),
        ("no_product", 12, 3),
        ("repeated_item", 11, 2),
        ("repeated_item", 12, 3),
        ("repeated_order", 1, 2),
        ("repeated_order", 2, 3),
        ("wrong_subtotal", 12, 3),
    ]


def test_rows_are_unmatched_when_related_table_is_empty(spark):
    assert collect_violations(spark, [1], [], [5]) == [("no_items", 1, 1)]
    orphan_violations = collect_violations(spark, [], [(10, 1, 5, 2, 4.0, 2.0)], [])
    assert orphan_violations == [("no_order", 10, 1), ("no_product", 10, 1)]


@pytest.mark.parametrize("strays", [0, 1])
def test_skewed_join_keys_are_not_shuffled_to_a_single_task(spark, strays):
    item = frame(spark, "order_items", [(0, 1, 5, 2, 4.0, 2.0)]).drop("order_item_id")
    items = (
        spark.range(16_000, numPartitions=16)
        .toDF("order_item_id")
        .join(item.hint("broadcast"))
    )
    items = items.union(frame(spark, "order_items", [(-1, 9, 6, 2, 4.0, 2.0)] * strays))
    orders = spark.range(1, 2).toDF("order_id")
    products = spark.range(5, 6).toDF("product_id")
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with configured(spark, FORCE_SHUFFLE_SETTINGS | skew_join_settings):
        violations = find_integrity_violations(orders, items, products)
        assert measure_max_task_shuffle_rows(spark, violations.collect) < 4000
    assert rows_of(violations) == [("no_order", -1, 1), ("no_product", -1, 1)] * strays
