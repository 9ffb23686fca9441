"""Check order, revenue and price reports against hand-computed results on small synthetic inputs."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.operators import changes, orders, prices, revenue
from tests.support import frame, rows_of

JULY_29, DAY = 1375070400000, 86_400_000


def test_nested_statuses_are_sorted_by_count_then_name(spark):
    rows = [
        (date(2013, 7, 25), status) for status in ("CLOSED", "COMPLETE", "COMPLETE")
    ]
    rows += [(date(2014, 7, 1), "COMPLETE"), (date(2014, 7, 24), "CLOSED")]
    orders_df = frame(spark, "order_date date, order_status string", rows)
    nested_df = orders.nest_statuses(
        orders.count_orders_by_period_status(orders_df, "month")
    )
    assert orders.sort_by_period_desc(nested_df).collect() == [
        ("2014-07", 2, [("CLOSED", 1), ("COMPLETE", 1)], 1),
        ("2013-07", 3, [("COMPLETE", 2), ("CLOSED", 1)], 2),
    ]


def test_sales_count_duplicates_only_when_built_with_duplicates(spark):
    orders_df = frame(spark, "order_records", [(1, JULY_29, 7, "A")] * 2)
    items_df = frame(
        spark, "order_items", [(1, 1, 1, 3, 59.970000000000006, 19.99)] * 3
    )
    day = date(2013, 7, 29)
    assert rows_of(revenue.daily_report(revenue.build_sales(orders_df, items_df))) == [
        (day, "A", 59.97, 1, 1)
    ]
    with_duplicates_df = revenue.instant_report(
        revenue.build_sales_with_duplicates(orders_df, items_df)
    )
    assert rows_of(with_duplicates_df) == [(JULY_29, "A", 359.82, 6, 1, 1)]


def test_decimal_revenue_does_not_overflow_above_100_million(spark):
    orders_df = frame(
        spark, "order_records", [(1, JULY_29, 7, "A"), (2, JULY_29 + DAY, 7, "A")]
    )
    items_df = frame(
        spark,
        "order_items",
        [(n, 1 + n % 2, 1, 1, 999999999.99, 1.0) for n in range(5)],
    )
    assert revenue.compute_daily_report_with_sql(
        revenue.order_lines(orders_df, items_df)
    ).collect() == [
        (date(2013, 7, 30), "A", Decimal("1999999999.98"), 1),
        (date(2013, 7, 29), "A", Decimal("2999999999.97"), 1),
    ]


def test_price_statistics_match_across_partition_counts_and_in_sql(spark):
    rows = [
        (1, 2, 10),
        (2, 2, 99.99),
        (2, 2, 99.99),
        (3, 2, 100),
        (5, 4, -5),
        (6, 4, -0.01),
    ]
    products_df = frame(
        spark, "product_id bigint, product_cat_id bigint, product_price float", rows
    )
    expected = [(2, 99.99, 2, 69.99, 10.0), (4, -0.01, 2, -2.51, -5.0)]
    for num_partitions in (1, 7):
        statistics = prices.price_statistics(
            products_df.repartition(num_partitions)
        ).collect()
        assert [row[:5] for row in statistics] == expected
    sql_statistics = prices.compute_price_statistics_with_sql(products_df).collect()
    assert [tuple(map(float, row)) for row in sql_statistics] == expected


def test_backlog_update_takes_precedence_over_later_dated_order_record(spark):
    orders_df = frame(
        spark, "order_records", [(1, JULY_29 + DAY, 7, "NEW"), (2, JULY_29, 7, "NEW")]
    )
    noon = datetime(2013, 7, 29, 12)
    next_noon = datetime(2013, 7, 30, 12)
    updates = [
        (1, 1, 0, 7, "HELD", noon, noon),
        (2, 2, 0, 7, None, next_noon, next_noon),
    ]
    assert rows_of(
        changes.daily_backlog(orders_df, frame(spark, "order_updates", updates))
    ) == [
        (noon.date(), "HELD", 1, 2),
        (noon.date(), "NEW", 1, 2),
        (next_noon.date(), None, 1, 2),
        (next_noon.date(), "HELD", 1, 2),
    ]
