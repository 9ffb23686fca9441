"""Test queries against hand-calculated results on a small synthetic retail dataset."""

from datetime import UTC, date, datetime

import pytest

from tallyhouse.queries import discover_queries
from tallyhouse.queries.orders import monthly_status_report
from tests.awkward import STARS
from tests.support import assert_same_rows, make_numbered_lines, write_rows

JAN_25 = date(2014, 1, 25)
JAN_31 = date(2014, 1, 31)
FEB_1 = date(2014, 2, 1)


def ms(day: date, hour: int = 12) -> int:
    return (
        int(datetime(day.year, day.month, day.day, hour, tzinfo=UTC).timestamp()) * 1000
    )


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2014, 7, 1, hour, minute)


def make_log_line(hour: int, minute: int, body: str) -> str:
    return f"{at(hour, minute).isoformat(' ', 'milliseconds')} {body}"


def make_change_record(
    change_id: int, order: int, status: str | None, hour: int
) -> tuple:
    return change_id, order, 0, 7, status, at(hour), at(23 - hour)


# Orders 1 to 4 have totals of 30.00, 5.01, -10.00 and 7.00. Order 5 has no items.
INPUT_TABLES = {
    "order_records": [
        *[(1, ms(JAN_25), 7, "A")] * 2,
        (2, ms(JAN_31), 8, "A"),
        (3, ms(FEB_1, 6), 7, "A"),
        (4, None, None, None),
        (5, ms(JAN_31), 8, "B"),
    ],
    "order_items": [
        (10, 1, 1, 2, 20.0, 10.0),
        (11, 1, 2, 1, 10.0, 10.0),
        *[(12, 2, 1, 1, 5.005, 5.01)] * 2,
        (13, 3, 1, -1, -10.0, 10.0),
        (14, 4, 99, 1, 7.0, 6.0),
        (15, 9, 2, None, None, 1.0),
    ],
    "product_records": [
        *[(1, 1, "ball", "", 10.0, "")] * 2,
        (2, 1, "net", "", 101.0, ""),
        (3, 1, "bat", "", 10.0, ""),
        (4, 1, "cap", "", 9.0, ""),
        (5, 1, "pin", "", 0.0, ""),
        (6, 1, "bag", "", 99.99, ""),
        (7, None, "box", "", 100.0, ""),
        (8, None, "tag", "", None, ""),
    ],
    "order_updates": [
        make_change_record(4, 1, "NEW", 8),
        *[make_change_record(3, 1, "NEW", 9)] * 2,
        make_change_record(1, 1, None, 10),
        make_change_record(2, 1, "DONE", 10),
        make_change_record(5, 2, "NEW", 12),
        make_change_record(6, 2, None, 15),
    ],
    "order_text": [
        *make_numbered_lines(
            "a", ["1,2014-01-25 00:00:00.0,7,B", "2,2014-01-31,9,a,gift", "", "x,,1,A"]
        ),
        *make_numbered_lines(
            "b",
            ["1,2014-01-25,7,A", "3,2014-01-31,7,A", "4,null,0,null", "6,2014-02,1,A"],
        ),
    ],
    "product_text": make_numbered_lines(
        "p", ["1|1|||1e1|", "2|1|||NaN|", "3|1|||1||more"]
    ),
    "log_lines": [
        *make_numbered_lines(
            "f",
            [
                make_log_line(
                    10, 0, "ERROR [db] req=a1 order=1 PoolException took=30ms"
                ),
                "\tat shop.Pool.take(line 3)",
                *[STARS] * 4,
                make_log_line(10, 5, "INFO [db] req=a1 timeout took=10ms"),
                make_log_line(11, 0, "ERROR [db] order=2 an exception"),
            ],
        ),
        ("g", 3, "timeout"),
        ("g", 4, make_log_line(10, 30, "ERROR [db] req=a1 order=1 PoolException")),
        ("g", 6, "\tat shop.Pool.take(line 9)"),
        ("g", 10, make_log_line(10, 59, "ERROR [cart] req=b2 order=77 timeout")),
    ],
    "log_files": [("b", "é\n"), ("a", "é\n"), ("c", "é"), ("d", ""), ("e", "")],
}

EXPECTED_RESULTS = {
    "revenue_rollup": [
        ("all", "all", True, None, 32.01, 4, 2),
        ("all", "all", False, "A", 25.01, 3, 2),
        ("all", "all", False, None, 7.0, 1, 0),
        *(
            (
                grain,
                period,
                is_all_statuses,
                None if is_all_statuses else status,
                *measures,
            )
            for is_all_statuses in (False, True)
            for grain, period, status, *measures in [
                ("day", "2014-01-25", "A", 30.0, 1, 1),
                ("day", "2014-01-31", "A", 5.01, 1, 1),
                ("day", "2014-02-01", "A", -10.0, 1, 1),
                ("month", "2014-01", "A", 35.01, 2, 2),
                ("month", "2014-02", "A", -10.0, 1, 1),
                ("year", "2014", "A", 25.01, 3, 2),
                *(
                    (grain, "unknown", None, 7.0, 1, 0)
                    for grain in ("day", "month", "year")
                ),
            ]
        ),
    ],
    "revenue_running_totals": [
        (JAN_25, "A", 30.0, 30.0, 30.0, 0.0),
        (JAN_31, "A", 5.01, 35.01, 35.01, 0.0),
        (FEB_1, "A", -10.0, -4.99, -10.0, 30.0),
    ],
    "daily_revenue_by_zone": [
        (zone, *row)
        for zone, order_3_date in [
            ("UTC", FEB_1),
            ("America/New_York", FEB_1),
            ("America/Los_Angeles", JAN_31),
        ]
        for row in [(None, None, 7.0, 1), (JAN_25, "A", 60.0, 1)]
        + (
            [(JAN_31, "A", 10.02, 1), (FEB_1, "A", -10.0, 1)]
            if order_3_date == FEB_1
            else [(JAN_31, "A", 0.02, 2)]
        )
    ],
    "category_revenue_monthly": [
        ("2014-01", 1, 35.01, 4, 2, 25.01),
        ("2014-02", 1, -10.0, -1, 1, -10.0),
        (None, None, 7.0, 1, 1, 0.0),
    ],
    "top_products_per_day": [
        (JAN_25, 1, 1, "ball", 20.0),
        (JAN_25, 2, 2, "net", 10.0),
        (JAN_31, 1, 1, "ball", 5.01),
        (FEB_1, 1, 1, "ball", -10.0),
    ],
    "product_revenue_share": [
        (1, 15.01, 1, 15.01, 1501 / 3201),
        (2, 10.0, 2, 25.01, 2501 / 3201),
        (99, 7.0, 3, 32.01, 1.0),
    ],
    "top_priced_per_category": [
        (6, 1, "bag", 99.99, 1),
        (1, 1, "ball", 10.0, 2),
        (3, 1, "bat", 10.0, 2),
        (4, 1, "cap", 9.0, 3),
    ],
    "category_price_outliers": [
        (2, 1, 101.0, 10.0, 6, "too_high"),
        (5, 1, 0.0, 10.0, 6, "not_positive"),
    ],
    "customer_order_summary": [
        (7, 2, 20.0, 30.0, JAN_25, FEB_1, 7),
        (8, 2, 5.01, 5.01, JAN_31, JAN_31, None),
    ],
    "customer_cohort_retention": [("2014-01", 0, 2, 2, 1.0), ("2014-01", 1, 1, 2, 0.5)],
    "status_mix_by_month": [
        ("2014-01", "A", 2, 3, 2 / 3, 2),
        ("2014-01", "B", 1, 3, 1 / 3, 1),
        ("2014-02", "A", 1, 1, 1.0, -1),
        ("2014-02", "B", 0, 1, 0.0, -1),
    ],
    "sort_within_group": [
        ("2014-01", "A", 2, 1),
        ("2014-01", "B", 1, 2),
        ("2014-01", "a", 1, 3),
        ("2014-02", "A", 1, 1),
        ("null", "null", 1, 1),
    ],
    "order_status_history": [
        (1, 1, "NEW", at(8), at(10), None, 2),
        (1, 2, None, at(10), at(10), "DONE", 1),
        (1, 3, "DONE", at(10), None, None, 1),
        (2, 1, "NEW", at(12), at(15), None, 1),
        (2, 2, None, at(15), None, None, 1),
    ],
    "status_transitions": [("NEW", None, 2, 7200), (None, "DONE", 1, 0)],
    "order_status_at_error": [
        ("f", 1, at(10), 1, "DONE", "update", None),
        ("f", 8, at(11), 2, "A", "record", "NEW"),
        ("g", 4, at(10, 30), 1, "DONE", "update", None),
        ("g", 10, at(10, 59), 77, None, "unknown", None),
    ],
    "order_exports_reconcile": [
        (2, "differs", False, True, True),
        (3, "differs", True, False, False),
        (4, "differs", False, True, False),
        (5, "records_only", None, None, None),
        (6, "text_only", None, None, None),
    ],
    "order_item_integrity": [
        ("repeated_order", 1, 2),
        ("no_items", 5, 1),
        ("repeated_item", 12, 2),
        ("no_product", 14, 1),
        ("wrong_subtotal", 14, 1),
        ("no_order", 15, 1),
        ("missing_amount", 15, 1),
    ],
    "validate_text_exports": [
        ("orders", "a", 4, 1, 1, 1, 3, False),
        ("orders", "b", 4, 0, 0, 0, None, True),
        ("products", "p", 3, 0, 1, 1, 2, False),
    ],
    "lost_log_lines": [("g", 1, 2, 2), ("g", 5, 5, 1), ("g", 7, 9, 3)],
    "copied_log_files": [("b", "a", 3)],
    "error_signatures": [
        ("PoolException", "shop.Pool.take", 2, 2, "f", 1),
        (None, None, 1, 1, "f", 8),
    ],
    "error_rate_hourly": [
        (at(10), "db", 3, 2, 2 / 3, 30),
        (at(11), "db", 1, 1, 1.0, None),
        (at(10), "cart", 1, 1, 1.0, None),
    ],
    "error_order_revenue": [
        (date(2014, 7, 1), "db", 3, 2, 0, 35.01),
        (date(2014, 7, 1), "cart", 1, 1, 1, 0.0),
    ],
    "request_summaries": [
        ("a1", at(10), at(10, 30), 3, 2, 2, 30),
        ("b2", at(10, 59), at(10, 59), 1, 1, 1, None),
    ],
    "parse_log_entries": [
        (
            *(
                "f",
                1,
                at(10),
                "ERROR",
                "db",
                "req=a1 order=1 PoolException took=30ms",
                5,
            ),
            "\n".join(["\tat shop.Pool.take(line 3)", *[STARS] * 4]),
        ),
        ("f", 7, at(10, 5), "INFO", "db", "req=a1 timeout took=10ms", 0, None),
        ("f", 8, at(11), "ERROR", "db", "order=2 an exception", 0, None),
        ("g", 3, None, None, None, "timeout", 0, None),
        (
            *("g", 4, at(10, 30), "ERROR", "db", "req=a1 order=1 PoolException", 1),
            "\tat shop.Pool.take(line 9)",
        ),
        ("g", 10, at(10, 59), "ERROR", "cart", "req=b2 order=77 timeout", 0, None),
    ],
    "search_nearby_lines": [
        *(("f", line_number, 1, "context", STARS) for line_number in (4, 5, 6)),
        (
            "f",
            7,
            1,
            "match",
            make_log_line(10, 5, "INFO [db] req=a1 timeout took=10ms"),
        ),
        ("f", 8, 1, "context", make_log_line(11, 0, "ERROR [db] order=2 an exception")),
        ("g", 3, 1, "match", "timeout"),
        (
            "g",
            4,
            1,
            "context",
            make_log_line(10, 30, "ERROR [db] req=a1 order=1 PoolException"),
        ),
        ("g", 6, 2, "context", "\tat shop.Pool.take(line 9)"),
        (
            "g",
            10,
            3,
            "match",
            make_log_line(10, 59, "ERROR [cart] req=b2 order=77 timeout"),
        ),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shop")
    for table_name, rows in INPUT_TABLES.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, shop_dir, name):
    assert_same_rows(
        discover_queries()[name](spark, shop_dir).collect(), EXPECTED_RESULTS[name]
    )


def test_monthly_status_report_filters_by_month(spark, shop_dir):
    [row] = monthly_status_report(spark, shop_dir, "-01").collect()
    assert (row.period, row.total, row.position) == ("2014-01", 4, 1)
